"""Claim and patient KPIs over cleaned claims and current patients.

The scalar claim KPIs are each split into partial aggregates (sums and counts)
and a final expression. A single KPI runs its own partials; the scorecard runs
all partials in one aggregate, so one scan of the claims serves every figure.
All partials except the distinct patient count are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as fd
from ..functions import money as fm


def _partials() -> dict[str, Column]:
    paid, billed, status = F.col("paid_amount"), F.col("claim_amount"), F.col("claim_status")
    approved = status == "Approved"
    processing = F.when(
        approved, fd.days_between(F.col("modified_date"), F.col("claim_date"))
    )
    in_ar = F.when(paid > 0, fd.days_between(F.col("paid_date"), F.col("claim_date")))
    write_off = F.when(paid < billed, billed - paid)
    return {
        "_paid_sum": fm.sum_money(paid),
        "_billed_sum": fm.sum_money(billed),
        "_approved": F.count_if(approved),
        "_denied": F.count_if(status == "Denied"),
        "_rows": F.count(F.lit(1)),
        "_proc_sum": F.sum(processing.cast("bigint")),
        "_proc_n": F.count(processing),
        "_ar_sum": F.sum(in_ar.cast("bigint")),
        "_ar_n": F.count(in_ar),
        "_write_off": fm.sum_money(write_off),
        "_patients": F.count_distinct(F.col("patientid")),
    }


def _finals() -> dict[str, Column]:
    return {
        "total_revenue": F.col("_paid_sum"),
        "approved_claims": F.col("_approved"),
        "denied_claims": F.col("_denied"),
        "total_claims": F.col("_rows"),
        "approval_rate_percent": fm.count_percent(F.col("_approved"), F.col("_rows")),
        "denial_rate_percent": fm.count_percent(F.col("_denied"), F.col("_rows")),
        "avg_processing_days": fm.mean_half_up(F.col("_proc_sum"), F.col("_proc_n")),
        "total_patients": F.col("_patients"),
        "avg_days_in_ar": fm.mean_half_up(F.col("_ar_sum"), F.col("_ar_n")),
        "collection_rate_percent": fm.percent_half_up(F.col("_paid_sum"), F.col("_billed_sum")),
        "total_write_off": F.col("_write_off"),
    }


# Which partials each final figure needs.
_NEEDS = {
    "total_revenue": ["_paid_sum"],
    "approved_claims": ["_approved"],
    "denied_claims": ["_denied"],
    "total_claims": ["_rows"],
    "approval_rate_percent": ["_approved", "_rows"],
    "denial_rate_percent": ["_denied", "_rows"],
    "avg_processing_days": ["_proc_sum", "_proc_n"],
    "total_patients": ["_patients"],
    "avg_days_in_ar": ["_ar_sum", "_ar_n"],
    "collection_rate_percent": ["_paid_sum", "_billed_sum"],
    "total_write_off": ["_write_off"],
}

SCORECARD_COLUMNS = tuple(_NEEDS)


def scalar_kpis(claims: DataFrame, names=SCORECARD_COLUMNS) -> DataFrame:
    """One row with the named scalar KPIs, computed in a single aggregate."""
    partials = _partials()
    needed = sorted({p for n in names for p in _NEEDS[n]})
    agg = claims.agg(*[partials[p].alias(p) for p in needed])
    finals = _finals()
    return agg.select(*[finals[n].alias(n) for n in names])


def total_revenue(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["total_revenue"])


def approval_denial(claims: DataFrame) -> DataFrame:
    return scalar_kpis(
        claims,
        [
            "approved_claims",
            "denied_claims",
            "total_claims",
            "approval_rate_percent",
            "denial_rate_percent",
        ],
    )


def processing_days(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["avg_processing_days"])


def patient_volume(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["total_patients"])


def days_in_ar(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["avg_days_in_ar"])


def collection_rate(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["collection_rate_percent"])


def write_off(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, ["total_write_off"])


def scorecard(claims: DataFrame) -> DataFrame:
    return scalar_kpis(claims, SCORECARD_COLUMNS)


def revenue_by_provider(claims: DataFrame) -> DataFrame:
    """Paid revenue per provider ID (null its own group), largest first."""
    return (
        claims.groupBy("providerid")
        .agg(fm.sum_money(F.col("paid_amount")).alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("providerid"))
    )


def monthly_revenue(claims: DataFrame) -> DataFrame:
    """Paid revenue per claim month; undated claims form the null month."""
    return (
        claims.groupBy(fd.month_label(F.col("claim_date")).alias("month"))
        .agg(fm.sum_money(F.col("paid_amount")).alias("monthly_revenue"))
        .orderBy(F.asc_nulls_first("month"))
    )


def gender_mix(current_patients: DataFrame) -> DataFrame:
    """Current patients per gender; null is its own group."""
    return current_patients.groupBy("gender").agg(F.count(F.lit(1)).alias("patient_count"))


def insurance_mix(current_patients: DataFrame) -> DataFrame:
    """Current patients per insurer with each insurer's share of all current patients.

    The grand total is a window over the already aggregated rows (one per
    insurer), so the single-partition window never sees patient-level data.
    """
    counts = current_patients.groupBy("insurance").agg(
        F.count(F.lit(1)).alias("patient_count")
    )
    total = F.sum("patient_count").over(_everything())
    return counts.select(
        "insurance",
        "patient_count",
        fm.count_percent(F.col("patient_count"), total).alias("percentage"),
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy()
