"""Approximate metrics within their bounds, matching against a brute force, denial model."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revcycle.operators import denial_model, linkage
from revcycle.plans import analytics as q
from revcycle.plans import claims_kpis

from .conftest import duck_for


def test_patient_volume_within_two_percent(spark, tables_dir):
    exact = claims_kpis.kpi_patient_volume(spark, tables_dir).first()[0]
    approx = q.approx_patient_volume(spark, tables_dir).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_patients_by_provider_within_five_percent(spark, tables_dir):
    exact = dict(
        duck_for(tables_dir)
        .execute(
            """SELECT providerid, count(DISTINCT patientid) FROM (
                 SELECT providerid, patientid FROM hospital_a_claims
                 UNION ALL SELECT providerid, patientid FROM hospital_b_claims)
               WHERE providerid IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    got = dict(q.approx_patients_by_provider(spark, tables_dir).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_one_percent_of_rank(spark, tables_dir):
    from revcycle.operators.cleaning import clean_claims
    from revcycle.sources.tables import hospital_claims

    c = clean_claims(hospital_claims(spark, tables_dir))
    days = F.datediff("paid_date", "claim_date")
    sample = c.where((F.col("paid_amount") > 0) & days.isNotNull()).select("source_hospital", days.alias("d"))
    by = {}
    for h, d in sample.collect():
        by.setdefault(h, []).append(d)
    for row in q.approx_days_to_pay_quantiles(spark, tables_dir).collect():
        values = sorted(by[row.source_hospital])
        n = len(values)
        assert row.paid_rows == n
        for p, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _brute_force_groups(records):
    """Union-find over every pair: the definition, quadratic on purpose."""
    parent = {r["id"]: r["id"] for r in records}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def digits(s):
        return "".join(ch for ch in (s or "") if ch.isdigit())

    for i, a in enumerate(records):
        for b in records[i + 1 :]:
            sa, sb = digits(a["ssn"]), digits(b["ssn"])
            pa, pb = digits(a["phone"]), digits(b["phone"])
            la = (a["last"] or "").strip(" ").lower()
            lb = (b["last"] or "").strip(" ").lower()
            link = (len(sa) >= 9 and sa == sb and a["dob"] is not None and a["dob"] == b["dob"]) or (
                len(pa) >= 10 and pa == pb and la != "" and la == lb
            )
            if link:
                ra, rb = find(a["id"]), find(b["id"])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {r["id"]: find(r["id"]) for r in records}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {k: (g, sizes[g]) for k, g in groups.items()}


def test_matching_equals_brute_force(spark, tables_dir):
    pats = q.extract.extract_patients(q.extract.parquet_readers(spark, tables_dir, "patients")).frame
    recs = [
        {"id": r.unified_patient_id, "ssn": r.ssn, "phone": r.phonenumber, "last": r.lastname, "dob": r.dateofbirth}
        for r in pats.select("unified_patient_id", "ssn", "phonenumber", "lastname", "dateofbirth").collect()
    ]
    want = _brute_force_groups(recs)
    got = {r[0]: (r[1], r[2]) for r in q.match_patients_across_hospitals(spark, tables_dir).collect()}
    assert got == want


def test_matching_chains_links(spark):
    # Made-up records: A-1 and B-1 share an SSN, B-1 and B-2 a phone and last name.
    rows = [
        ("A-1", "000-11-2222", "5550001111", "Lee", "1980-01-01"),
        ("B-1", "000112222", "(555) 999-0000", " LEE", "1980-01-01"),
        ("B-2", None, "555-999-0000", "lee", None),
        ("B-3", "000-11-2222", "123", "Kim", "1990-01-01"),
    ]
    df = spark.createDataFrame(rows, "unified_patient_id string, ssn string, phonenumber string, lastname string, dob string")
    df = df.withColumn("dateofbirth", F.to_date("dob"))
    got = {r[0]: (r[1], r[2]) for r in linkage.connected_groups(df, linkage.identifier_edges(df)).collect()}
    assert got == {"A-1": ("A-1", 3), "B-1": ("A-1", 3), "B-2": ("A-1", 3), "B-3": ("B-3", 1)}


def test_matching_collapses_a_long_chain(spark):
    # Made-up records forming one path of 240 links: neighbours alternately share
    # a phone and last name, or an SSN and birth date.
    n = 241
    rows = [
        (f"R{i:04d}", f"{(i + 1) // 2:09d}", f"{5550000000 + i // 2}", "Chain", "1970-05-05")
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "unified_patient_id string, ssn string, phonenumber string, lastname string, dob string")
    df = df.withColumn("dateofbirth", F.to_date("dob"))
    got = {r[0]: (r[1], r[2]) for r in linkage.connected_groups(df, linkage.identifier_edges(df)).collect()}
    assert got == {f"R{i:04d}": ("R0000", n) for i in range(n)}


def test_denial_model_learns_a_planted_signal(spark):
    # Made-up claims: denials follow the payer type, so a held-out split must be well ranked.
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        payer = rnd.choice(["Commercial", "Medicare", "Self-pay"])
        denied = rnd.random() < (0.8 if payer == "Self-pay" else 0.05)
        rows.append(("hospital_a", f"C{i}", "denied" if denied else "approved", float(denied), payer,
                     "Commercial", "Insurance", rnd.random() * 5, float(rnd.randint(0, 30)), 1.0, 5.0))
    cols = ("source_hospital string, claimid string, status string, label double, payortype string, "
            "line_of_business string, amount_type string, log_amount double, service_to_claim_days double, "
            "lines double, log_lines_billed double")
    feats = spark.createDataFrame(rows, cols)
    fitted = denial_model.train(feats)
    assert fitted.test_auc is not None and fitted.test_auc > 0.85
    scored = denial_model.score(fitted.model, feats.limit(10)).collect()
    assert all(0.0 <= r.denial_probability <= 1.0 for r in scored)


def test_denial_job_scores_every_pending_claim(spark, sf_small):
    from revcycle.operators.latest import latest_raw_claims
    from revcycle.sources.tables import hospital_claims

    latest = latest_raw_claims(hospital_claims(spark, sf_small))
    pending = latest.where(F.lower(F.trim("claimstatus")) == "pending").count()
    out = q.claim_denial_model(spark, sf_small)
    assert out.count() == pending
