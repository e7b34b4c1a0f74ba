"""Hot keys: one key holding a third of the rows keeps results whole and exact.

The plans are the same whatever the data; these tests pin down that a hot key
is reduced map-side before a shuffle (latest record, repeated rows) and that
adaptive execution splits a hot partition of a shuffle join (dimension lookup).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from revcycle.operators.dedupe import greatest_per_key, repeated_rows
from revcycle.operators.joins import lookup_key

ROWS = 30_000


@contextmanager
def settings(spark, **conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot(col):
    """'HOT' for every third row, else one of 997 ordinary keys."""
    return F.when(col % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (col % 997).cast("string")))


def test_hot_key_lookup_is_split_and_keeps_every_row(spark):
    fact = spark.range(ROWS).select(F.col("id").alias("line"), _hot(F.col("id")).alias("patient"))
    dim = spark.range(998).select(
        F.when(F.col("id") == 997, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias(
            "patient"
        ),
        (F.col("id") + 1).alias("patient_key"),
    )
    # Small thresholds so that the hot partition of these few rows counts as skewed.
    with settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    ):
        out = lookup_key(fact, dim, [("patient", "patient")], "patient_key")
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert len(rows) == ROWS
    for r in rows:
        want = 998 if r.patient == "HOT" else int(r.patient[1:]) + 1
        assert r.patient_key == want


def test_latest_record_with_a_hot_key_is_exact_and_partial(spark):
    df = spark.range(ROWS).select(
        _hot(F.col("id")).alias("claimid"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") * 7919 % 365).cast("int")).alias("modified"),
        (F.col("id") % 101).cast("double").alias("paid"),
    )
    got = greatest_per_key(df, ["claimid"], [F.col("modified")])
    want = {}
    for r in df.collect():
        best = want.get(r.claimid)
        if best is None or (r.modified, r.paid) > best:
            want[r.claimid] = (r.modified, r.paid)
    assert {r.claimid: (r.modified, r.paid) for r in got.collect()} == want
    assert "partial_max" in got._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_with_a_hot_copy_group(spark):
    # Every third row is the same row; the others are distinct.
    df = spark.range(ROWS).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"),
        F.lit("x").alias("tag"),
    )
    repeated = repeated_rows(df)
    assert [tuple(r) for r in repeated.collect()] == [(-1, "x", ROWS // 3)]
    assert "partial_count" in repeated._jdf.queryExecution().executedPlan().toString()


def test_claim_fact_numbers_a_group_of_copies_in_landed_order(spark):
    from revcycle.operators import star

    # Made-up landed claims: every third row is a copy of one claim row.
    raw = spark.range(ROWS).select(
        F.lit("hospital_a").alias("source_hospital"),
        F.when(F.col("id") % 3 == 0, F.lit("C-HOT")).otherwise(F.concat(F.lit("C"), F.col("id").cast("string"))).alias(
            "claimid"
        ),
        F.lit("P1").alias("patientid"),
        F.lit("D1").alias("providerid"),
        F.lit(99213).cast("bigint").alias("procedurecode"),
        F.lit(100).cast("decimal(18,2)").alias("claim_amount"),
        F.lit(80).cast("decimal(18,2)").alias("paid_amount"),
        F.lit("Approved").alias("claim_status"),
        F.lit("2024-05-01").cast("date").alias("claim_date"),
        F.lit("2024-05-20").cast("date").alias("modified_date"),
        F.lit("2024-05-10").cast("date").alias("paid_date"),
    )
    cleaned = star.with_landed_position(raw)
    dims = star.StarDims(
        spark.createDataFrame([("A-P1", 1)], "unified_patient_id string, patient_key bigint"),
        spark.createDataFrame([("D1", 1)], "providerid string, provider_key bigint"),
        spark.createDataFrame([("99213", 1)], "procedurecode string, procedure_key bigint"),
    )
    fact = star.fact_claims_rows(cleaned, dims)
    assert star.LANDED_POSITION not in fact.columns
    rows = fact.select("claim_key", "claimid").collect()
    assert sorted(r.claim_key for r in rows) == list(range(1, ROWS + 1))
    hot = sorted(r.claim_key for r in rows if r.claimid == "C-HOT")
    assert len(hot) == ROWS // 3
    assert hot == list(range(hot[0], hot[0] + len(hot)))  # the copies take consecutive keys


def test_landed_positions_repeat_on_a_second_scan(spark, sf_small):
    from revcycle.operators.star import LANDED_POSITION, with_landed_position
    from revcycle.sources.tables import hospital_claims

    def positions():
        tagged = with_landed_position(hospital_claims(spark, sf_small))
        return sorted((r[0], r[1], r[2]) for r in tagged.select(LANDED_POSITION, "source_hospital", "claimid").collect())

    first = positions()
    assert len({p for p, _, _ in first}) == len(first)  # one position per landed row
    assert positions() == first


def test_hot_patient_is_split_in_audits_and_version_lookups(spark, tmp_path):
    from revcycle.operators import audit, scd2

    keys = spark.range(997).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("patientid")).union(spark.sql("SELECT 'HOT'"))
    keys.select(F.concat(F.lit("A-"), "patientid").alias("__key")).write.parquet(str(tmp_path / "keys"))
    keys.selectExpr("patientid", "1 AS version", "'x' AS insurance", "DATE'2020-01-01' AS effective_date", "CAST(NULL AS DATE) AS expiry_date").write.parquet(
        str(tmp_path / "history")
    )
    lines = spark.range(ROWS).select(
        F.lit("hospital_a").alias("source_hospital"), F.col("id").cast("string").alias("transactionid"), _hot(F.col("id")).alias("patientid"), F.lit("2024-01-01").cast("date").alias("day")
    )
    with settings(
        spark,
        **{
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    ):
        known = spark.read.parquet(str(tmp_path / "keys"))
        orphans = audit._orphans(lines, audit._probe(audit.PATIENT_KEY, False), known)
        flagged = audit._flag(lines, audit._probe(audit.PATIENT_KEY, False), known, "missing")
        dated = scd2.attach_version(lines, spark.read.parquet(str(tmp_path / "history")), "day")
        for df, rows in ((orphans, 0), (flagged, ROWS), (dated, ROWS)):
            assert len(df.collect()) == rows
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
