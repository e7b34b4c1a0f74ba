"""Claim and service-line reports against the DuckDB SQL that states their result."""

from __future__ import annotations

import pytest

from revcycle.plans import claims_reports as q

from .conftest import assert_same_rows, duck_for

CASES = [
    (q.revenue_by_hospital, q.REVENUE_BY_HOSPITAL_SQL, False),
    (q.payer_mix_monthly, q.PAYER_MIX_MONTHLY_SQL, False),
    (q.denial_rate_by_provider, q.DENIAL_RATE_BY_PROVIDER_SQL, False),
    (q.monthly_claims_trend, q.MONTHLY_CLAIMS_TREND_SQL, False),
    (q.specialty_revenue, q.SPECIALTY_REVENUE_SQL, False),
    (q.top_procedures_by_revenue, q.TOP_PROCEDURES_BY_REVENUE_SQL, True),
    (q.duplicate_claim_rows, q.DUPLICATE_CLAIM_ROWS_SQL, False),
    (q.cross_hospital_id_collisions, q.CROSS_HOSPITAL_ID_COLLISIONS_SQL, False),
    (q.provider_npi_duplicates, q.PROVIDER_NPI_DUPLICATES_SQL, False),
    (q.claim_transaction_match, q.CLAIM_TRANSACTION_MATCH_SQL, False),
    (q.ar_aging, q.AR_AGING_SQL, False),
    (q.patient_balance_summary, q.PATIENT_BALANCE_SUMMARY_SQL, False),
    (q.upsert_latest_claims, q.UPSERT_LATEST_CLAIMS_SQL, False),
    (q.late_lines_by_service_month, q.LATE_LINES_BY_SERVICE_MONTH_SQL, False),
    (q.claim_submission_lag, q.CLAIM_SUBMISSION_LAG_SQL, False),
    (q.provider_productivity, q.PROVIDER_PRODUCTIVITY_SQL, False),
    (q.payer_scorecard, q.PAYER_SCORECARD_SQL, False),
    (q.denial_drivers, q.DENIAL_DRIVERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, tables_dir, job, sql, ordered):
    df = job(spark, tables_dir)
    assert_same_rows(df, duck_for(tables_dir).execute(sql).fetchall(), ordered=ordered)


def test_upsert_is_idempotent_and_order_free(spark, sf_small, tmp_path):
    from revcycle.sources.tables import hospital_claims

    raw = hospital_claims(spark, sf_small)
    target = str(tmp_path / "latest")
    # Apply the rows in two halves, then everything again: the result equals one merge.
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    q.merge_latest_claims(spark, target, second)
    q.merge_latest_claims(spark, target, first)
    again = q.merge_latest_claims(spark, target, raw)
    once = q.merge_latest_claims(spark, str(tmp_path / "once"), raw)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_specialty_lines_sum_to_transactions(spark, sf_small):
    from revcycle.sources.tables import hospital_transactions

    total = hospital_transactions(spark, sf_small).count()
    assert sum(r["lines"] for r in q.specialty_revenue(spark, sf_small).collect()) == total


def test_submission_lag_counts_each_claim_once(spark):
    from pyspark.sql import functions as F

    from revcycle.operators.reports import submission_lag_by_service_month

    # Made-up claim rows: C1 landed twice (the later record is filed 40 days
    # after service), C2 is dated before its service, C3 has an unreadable date.
    rows = [
        ("hospital_a", "C1", "2024-03-01", "2024-03-05", "2024-03-06"),
        ("hospital_a", "C1", "2024-03-01", "04/10/2024", "2024-04-11"),
        ("hospital_a", "C2", "2024-03-20", "2024-03-18", "2024-03-21"),
        ("hospital_a", "C3", "2024-03-02", "not a date", "2024-03-03"),
        ("hospital_b", "C1", "02/29/2024", "2024-02-29", None),
    ]
    raw = spark.createDataFrame(
        rows, "source_hospital string, claimid string, servicedate string, claimdate string, modifieddate string"
    )
    # The latest record per claim here is simply the one modified last.
    latest = raw.groupBy("source_hospital", "claimid").agg(
        F.max(F.struct(F.to_date(F.col("modifieddate")).alias("m"), "servicedate", "claimdate")).alias("w")
    ).select("source_hospital", "claimid", "w.servicedate", "w.claimdate")
    got = {(r.source_hospital, r.service_month): tuple(r)[2:] for r in submission_lag_by_service_month(latest).collect()}
    assert got == {
        ("hospital_a", "2024-03"): (2, 19.0, 1, 1, 40),
        ("hospital_b", "2024-02"): (1, 0.0, 0, 0, 0),
    }
