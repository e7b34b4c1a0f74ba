"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, scans pruned."""

from __future__ import annotations

import pytest

from revcycle.operators import keys
from revcycle.plans import analytics, audits, claims_kpis, claims_reports, history, staging
from revcycle.sources import tables

READ_ONLY_JOBS = [
    claims_kpis.kpi_scorecard,
    claims_kpis.kpi_revenue_by_provider,
    claims_kpis.kpi_monthly_revenue,
    claims_reports.revenue_by_hospital,
    claims_reports.payer_mix_monthly,
    claims_reports.specialty_revenue,
    claims_reports.top_procedures_by_revenue,
    claims_reports.claim_transaction_match,
    claims_reports.ar_aging,
    claims_reports.patient_balance_summary,
    claims_reports.duplicate_claim_rows,
    claims_reports.cross_hospital_id_collisions,
    claims_reports.late_lines_by_service_month,
    claims_reports.claim_submission_lag,
    claims_reports.provider_productivity,
    claims_reports.payer_scorecard,
    claims_reports.denial_drivers,
    staging.patient_mix_by_age_band,
    audits.audit_txn_null_keys,
    audits.audit_claim_null_keys,
    audits.audit_claim_orphan_patient,
    audits.audit_column_constraints,
    history.claims_with_patient_version,
    history.patient_version_as_of,
    history.kpi_insurance_mix,
    history.history_changes_by_load,
    analytics.approx_patients_by_provider,
    analytics.approx_days_to_pay_quantiles,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_slow_operators(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(claims_kpis.kpi_total_revenue(spark, sf_small))
    assert "ReadSchema: struct<PaidAmount:double>" in plan
    assert "ReadSchema: struct<paidamount:double>" in plan


def test_distributed_keys_use_range_shuffle(spark, sf_small):
    txn = tables.hospital_transactions(spark, sf_small)
    plan = _plan(keys.assign_keys(txn, ["source_hospital", "transactionid"], "k"))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_latest_record_combines_before_the_shuffle(spark, sf_small):
    plan = _plan(claims_reports.patient_balance_summary(spark, sf_small))
    assert "partial_max" in plan


def test_date_range_reaches_the_scan(spark, sf_small):
    from revcycle.sources import extract

    ex = extract.extract_transactions(
        extract.parquet_readers(spark, sf_small, "transactions"), start="2024-01-01", end="2024-03-31"
    )
    plan = _plan(ex.frame)
    assert "PushedFilters: [IsNotNull(PaidDate), GreaterThanOrEqual(PaidDate,2024-01-01)" in plan
