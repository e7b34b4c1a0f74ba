"""Claim KPIs against the DuckDB SQL that states their result, on the small and the odd tables."""

from __future__ import annotations

import pytest

from revcycle.plans import claims_kpis as q

from .conftest import assert_same_rows, duck_for

CASES = [
    (q.kpi_total_revenue, q.TOTAL_REVENUE_SQL, False),
    (q.kpi_revenue_by_provider, q.REVENUE_BY_PROVIDER_SQL, True),
    (q.kpi_monthly_revenue, q.MONTHLY_REVENUE_SQL, True),
    (q.kpi_approval_denial, q.APPROVAL_DENIAL_SQL, False),
    (q.kpi_processing_days, q.PROCESSING_DAYS_SQL, False),
    (q.kpi_patient_volume, q.PATIENT_VOLUME_SQL, False),
    (q.kpi_days_in_ar, q.DAYS_IN_AR_SQL, False),
    (q.kpi_collection_rate, q.COLLECTION_RATE_SQL, False),
    (q.kpi_write_off, q.WRITE_OFF_SQL, False),
    (q.kpi_scorecard, q.SCORECARD_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, tables_dir, job, sql, ordered):
    df = job(spark, tables_dir)
    assert_same_rows(df, duck_for(tables_dir).execute(sql).fetchall(), ordered=ordered)


def test_revenue_laws(spark, sf_small):
    total = q.kpi_total_revenue(spark, sf_small).first()[0]
    by_provider = sum(r[1] or 0 for r in q.kpi_revenue_by_provider(spark, sf_small).collect())
    by_month = sum(r[1] or 0 for r in q.kpi_monthly_revenue(spark, sf_small).collect())
    assert by_provider == total == by_month


def test_scorecard_schema(spark, sf_small):
    df = q.kpi_scorecard(spark, sf_small)
    assert df.columns == [
        "total_revenue",
        "approved_claims",
        "denied_claims",
        "total_claims",
        "approval_rate_percent",
        "denial_rate_percent",
        "avg_processing_days",
        "total_patients",
        "avg_days_in_ar",
        "collection_rate_percent",
        "total_write_off",
    ]
    assert str(df.schema["total_revenue"].dataType) == "DecimalType(38,2)"
