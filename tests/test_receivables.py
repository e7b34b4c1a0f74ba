"""Remittances, forecasts, de-identified claims and master records against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from revcycle.operators import deidentify, linkage, receivables
from revcycle.plans import analytics, star_history
from revcycle.plans import receivables as jobs
from revcycle.sources import tables


def day(text):
    return dt.date.fromisoformat(text)


def test_every_claim_is_reconciled(spark):
    submissions = spark.createDataFrame([(1, 100.0), (2, 50.0), (3, None), (4, 10.0)], "submission_id bigint, billed_amount double")
    remittances = spark.createDataFrame(
        [
            (1, 60.005, [(" late ", 20.0), ("LATE", 10.0), ("CODE", 9.99)]),
            (2, 20.0, [("B", 5.0), ("a", 5.0), (None, 7.0), (" ", 8.0), ("C", None), None]),
            (2, None, None),
            (3, 1.0, []),
            (9, 3.0, [("X", 1.0)]),
        ],
        "submission_id bigint, paid_amount double, adjustments array<struct<reason_code string, amount double>>",
    )
    got = {r[0]: tuple(r[1:]) for r in receivables.reconcile(submissions, remittances).collect()}
    assert got == {
        1: (1, D("60.01"), D("39.99"), D("0.00"), "balanced", "LATE"),
        2: (2, D("20.00"), D("25.00"), D("5.00"), "unbalanced", "A"),
        3: (1, D("1.00"), D("0.00"), None, "no billed amount", None),
        4: (0, D("0.00"), D("0.00"), D("10.00"), "no remittance", None),
        9: (1, D("3.00"), D("1.00"), None, "unknown claim", "X"),
    }


def test_remittances_sum_to_the_total(spark, sf_small):
    paid = jobs.reconcile_remittances(spark, sf_small).agg(F.sum("paid")).first()[0]
    assert paid == tables.read_table(spark, sf_small, "remittances").agg(F.sum(F.col("paid_amount").cast("decimal(18,2)"))).first()[0]


def test_forecast_grows_young_months_like_older_ones(spark):
    rows = [
        ("h", "2024-01-05", "2024-01-20", 100.0),
        ("h", "2024-01-06", "2024-02-01", 50.0),  # January grows by 1.5 in its first month
        ("h", "2024-01-07", "2024-03-01", 30.0),  # and by 1.2 in its second
        ("h", "2024-02-05", "2024-01-31", 200.0),  # paid before service: counts from the start
        ("h", "2024-02-06", "2024-03-31", 200.0),
        ("h", "2024-03-05", "2024-03-06", 10.0),
        ("h", "2024-03-05", "2024-04-01", 999.0),  # not known yet
        ("h", "2024-04-01", "2024-04-01", 999.0),
        ("only", "2024-03-05", None, 5.0),
    ]
    lines = spark.createDataFrame([(h, day(s), p and day(p), a) for h, s, p, a in rows], "source_hospital string, servicedate date, paiddate date, paidamount double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in receivables.forecast_payments(lines, day("2024-03-31")).collect()}
    first = (150 + 400) / (100 + 200)
    assert got == {
        ("h", "2024-01"): (D("180.00"), 180.0),
        ("h", "2024-02"): (D("400.00"), pytest.approx(400 * 1.2)),
        ("h", "2024-03"): (D("10.00"), pytest.approx(10 * first * 1.2)),
        ("only", "2024-03"): (D("0.00"), 0.0),
    }


def test_token_is_a_keyed_hash(spark):
    for secret in ("short", "long" * 40):
        got = spark.range(1).select(deidentify.keyed_token(secret, F.lit("a|Pä1"))).first()[0]
        assert got == hmac.new(secret.encode(), "a|Pä1".encode(), hashlib.sha256).hexdigest()


def test_claims_lose_their_identifiers(spark, tables_dir):
    claims = tables.hospital_claims(spark, tables_dir)
    rows = jobs.deidentified_claims(spark, tables_dir, "made-up secret")
    assert rows.count() == claims.count()
    patients = claims.where("patientid is not null").select("source_hospital", "patientid").distinct().count()
    assert rows.where("patient_token is not null").select("patient_token").distinct().count() == patients
    assert rows.where("age > 90 or age < 0").isEmpty()
    with pytest.raises(ValueError):
        deidentify.deidentify_claims(claims, claims, "")


def test_master_record_takes_the_freshest_known_values(spark):
    layout = "unified_patient_id string, source_hospital string, modifieddate date, dateofbirth date, " + ", ".join(
        f"{c} string" for c in linkage.MASTER_COLUMNS if c != "dateofbirth"
    )
    rest = [None] * 7
    people = spark.createDataFrame(
        [
            ("A-1", "a", day("2024-01-01"), day("1990-01-01"), "Old", "Kept", *rest),
            ("B-1", "b", day("2024-05-01"), None, "New", "  ", *rest),
            ("B-2", "b", day("2024-05-01"), None, "Tied", None, *rest),
        ],
        layout,
    )
    groups = spark.createDataFrame([("A-1", "A-1"), ("B-1", "A-1"), ("B-2", "A-1")], "unified_patient_id string, group_id string")
    r = linkage.master_records(people, groups).first()
    assert (r.person_id, r.record_count, r.hospital_count, r.firstname, r.lastname, r.dateofbirth, r.ssn) == ("A-1", 3, 2, "New", "Kept", day("1990-01-01"), None)


def test_every_patient_row_has_one_person(spark, tables_dir):
    total = analytics.patient_master_record(spark, tables_dir).agg(F.sum("record_count")).first()[0]
    assert total == tables.hospital_patients_raw(spark, tables_dir).count()


def test_facts_point_to_the_version_on_their_date(spark, tables_dir):
    got = star_history.build_star_with_patient_history(spark, tables_dir)
    facts = tables.hospital_transactions(spark, tables_dir).count() + tables.hospital_claims(spark, tables_dir).count()
    assert got.count() == facts
    # The insurer of the latest load on or before the fact's date, taken straight from the snapshots.
    loads = tables.read_table(spark, tables_dir, "hospital_patient_snapshots").groupBy("source_hospital", "patientid", "load_date").agg(
        F.min(F.struct("firstname", "lastname", "gender", "dateofbirth", "insurance"))["insurance"].alias("i")
    )
    by_patient = {}
    for r in loads.collect():
        by_patient.setdefault((r.source_hospital, r.patientid), []).append((r.load_date, r.i))
    for r in got.collect():
        seen = [x for x in by_patient.get((r.source_hospital, r.patientid), []) if r.fact_date and x[0] <= r.fact_date]
        assert (r.patient_version is None) == (not seen)
        assert r.insurance == (max(seen, key=lambda x: x[0])[1] if seen else None)
