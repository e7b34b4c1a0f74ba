"""Grouped revenue, payer, provider and reconciliation reports.

Fact-sized inputs are aggregated before any join, so joins see one row per
group instead of one per line, and a provider or patient that carries a large
share of the lines is reduced by the map-side partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates as fd
from ..functions import money as fm
from .joins import broadcast_if_small
from .latest import CLAIM_KEY, latest_rank


def _claim_sums():
    return [
        fm.sum_money("claim_amount").alias("billed"),
        fm.sum_money("paid_amount").alias("paid"),
    ]


def revenue_by_hospital(claims: DataFrame) -> DataFrame:
    """Claim rows, billed, paid and collection rate per hospital."""
    agg = claims.groupBy("source_hospital").agg(
        F.count(F.lit(1)).alias("claim_rows"), *_claim_sums()
    )
    return agg.withColumn(
        "collection_rate_percent", fm.percent_half_up(F.col("paid"), F.col("billed"))
    )


def payer_mix_monthly(claims: DataFrame) -> DataFrame:
    """Claim rows, billed and paid per claim month and payer type."""
    return claims.groupBy(
        fd.month_label(F.col("claim_date")).alias("month"), "payortype"
    ).agg(F.count(F.lit(1)).alias("claim_rows"), *_claim_sums())


def denial_rate_by_provider(claims: DataFrame) -> DataFrame:
    """Claim rows, exact 'Denied' rows and denial rate per provider ID."""
    agg = claims.groupBy("providerid").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("claim_status") == "Denied").alias("denied_claims"),
    )
    return agg.withColumn(
        "denial_rate_percent",
        fm.count_percent(F.col("denied_claims"), F.col("total_claims")),
    )


def monthly_claims_trend(claims: DataFrame) -> DataFrame:
    """Monthly claim volume, approvals, denials, amounts and collection rate."""
    status = F.col("claim_status")
    agg = claims.groupBy(fd.month_label(F.col("claim_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(status == "Approved").alias("approved"),
        F.count_if(status == "Denied").alias("denied"),
        *_claim_sums(),
    )
    return agg.withColumn(
        "collection_rate_percent", fm.percent_half_up(F.col("paid"), F.col("billed"))
    )


def specialty_revenue(transactions: DataFrame, providers: DataFrame) -> DataFrame:
    """Lines, billed and paid per hospital and provider specialty.

    Lines are first summed per (hospital, provider); only those sums meet the
    provider list. A provider ID listed twice keeps its smallest specialty, so
    no line is counted twice.
    """
    per_provider = transactions.groupBy("source_hospital", "providerid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(fm.cents("amount")).alias("billed"),
        F.sum(fm.cents("paidamount")).alias("paid"),
    )
    specialty = providers.groupBy("providerid").agg(
        F.min("specialization").alias("specialty")
    )
    joined = per_provider.join(broadcast_if_small(specialty), "providerid", "left")
    return joined.groupBy("source_hospital", "specialty").agg(
        F.sum("lines").alias("lines"),
        F.sum("billed").cast("decimal(38,2)").alias("billed"),
        F.sum("paid").cast("decimal(38,2)").alias("paid"),
    )


def top_procedures_by_revenue(
    transactions: DataFrame, codes: DataFrame, k: int = 10
) -> DataFrame:
    """The k procedure codes with the most paid revenue, with their description.

    The top k is taken from the per-code aggregate (Spark plans the ordered
    limit as a per-partition top-k), and only those k rows meet the code list.
    """
    per_code = transactions.groupBy("procedurecode").agg(
        fm.sum_money(fm.cents("paidamount")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_code.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("procedurecode")).limit(k)
    described = codes.where(F.col("description").isNotNull()).groupBy("code").agg(
        F.min("description").alias("description")
    )
    ranked = top.join(
        described, top["procedurecode"] == described["code"], "left"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("procedurecode"))
        ),
    )
    return ranked.select(
        F.col("rank").cast("int"), "procedurecode", "description", "revenue", "lines"
    ).orderBy("rank")


def duplicate_rows(raw: DataFrame, key: str = "claimid") -> DataFrame:
    """Rows repeated identically (null equal to null) within each source."""
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select("source_hospital", key, "copies")


def cross_hospital_collisions(patients_a: DataFrame, patients_b: DataFrame) -> DataFrame:
    """Bare patient IDs present at both hospitals, with both birth dates and SSN match."""
    a = patients_a.select(
        F.col("patientid"), F.col("dateofbirth").alias("a_dob"), F.col("ssn").alias("a_ssn")
    )
    b = patients_b.select(
        F.col("patientid"), F.col("dateofbirth").alias("b_dob"), F.col("ssn").alias("b_ssn")
    )
    digits_a = F.regexp_replace("a_ssn", r"[^0-9]", "")
    digits_b = F.regexp_replace("b_ssn", r"[^0-9]", "")
    same = F.coalesce(
        F.col("a_ssn").isNotNull() & F.col("b_ssn").isNotNull() & (digits_a == digits_b),
        F.lit(False),
    )
    return a.join(b, "patientid", "inner").select(
        "patientid", "a_dob", "b_dob", same.alias("same_ssn")
    )


def npi_duplicates(providers: DataFrame) -> DataFrame:
    """NPIs held by more than one provider row, with their sorted provider IDs."""
    return (
        providers.where(F.col("npi").isNotNull())
        .groupBy("npi")
        .agg(
            F.count(F.lit(1)).alias("provider_count"),
            F.array_join(F.array_sort(F.collect_list("providerid")), ",").alias("providerids"),
        )
        .where(F.col("provider_count") > 1)
    )


def claim_transaction_match(raw_claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Claim rows versus service lines per (hospital, claim ID).

    Both sides are aggregated to one row per key first; the latest claim amount
    rides along in the same aggregate as a max over the latest-record ranking.
    The full outer join then matches keys null-safely.
    """
    rank = latest_rank()
    claims = raw_claims.groupBy(*CLAIM_KEY).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.max(F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)], fm.cents("claimamount").alias("amt"))).alias("latest"),
    )
    lines = transactions.groupBy("source_hospital", "claimid").agg(
        F.count(F.lit(1)).alias("line_count"),
        fm.sum_money(fm.cents("amount")).alias("lines_billed"),
    )
    c, t = claims.alias("c"), lines.alias("t")
    cond = (F.col("c.source_hospital") == F.col("t.source_hospital")) & F.col(
        "c.claimid"
    ).eqNullSafe(F.col("t.claimid"))
    joined = c.join(t, cond, "full_outer")
    return joined.select(
        F.coalesce("c.source_hospital", "t.source_hospital").alias("source_hospital"),
        F.when(F.col("c.source_hospital").isNotNull(), F.col("c.claimid"))
        .otherwise(F.col("t.claimid"))
        .alias("claimid"),
        F.coalesce("c.claim_rows", F.lit(0)).cast("bigint").alias("claim_rows"),
        F.coalesce("t.line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("t.lines_billed").alias("lines_billed"),
        F.col("c.latest.amt").alias("latest_claim_amount"),
    )


AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"))


def ar_aging(latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Open latest claims and their billed amounts per hospital and age bucket."""
    age = F.datediff(F.lit(as_of), F.col("claim_date"))
    bucket = F.when(age <= AGING_BUCKETS[0][0], AGING_BUCKETS[0][1])
    for limit, label in AGING_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, label)
    bucket = bucket.otherwise("120+")
    open_claims = latest.where(
        F.col("paid_amount").isNull()
        & F.col("claim_date").isNotNull()
        & (F.col("claim_date") <= F.lit(as_of))
    )
    return open_claims.groupBy("source_hospital", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("open_claims"),
        fm.sum_money("claim_amount").alias("open_billed"),
    )


def patient_balances(latest: DataFrame) -> DataFrame:
    """Claims, billed, paid and outstanding balance per hospital and patient."""
    billed, paid = F.col("claim_amount"), F.col("paid_amount")
    owed = F.when(billed.isNotNull() & paid.isNotNull() & (paid < billed), billed - paid)
    return latest.groupBy("source_hospital", "patientid").agg(
        F.count(F.lit(1)).alias("claims"),
        fm.sum_money(billed).alias("billed"),
        fm.sum_money(paid).alias("paid"),
        F.coalesce(fm.sum_money(owed), F.lit(0).cast("decimal(38,2)")).alias("balance"),
    )


def late_lines_by_service_month(transactions: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Service lines recorded long after service, per hospital and service month.

    A line is late when its insert date is more than ``late_after_days`` after
    its service date; such lines are what a stream with that lateness bound
    would drop. Reports every line, the late ones, their billed cents and the
    longest recording lag.
    """
    lag_days = F.datediff(F.col("insertdate"), F.col("servicedate"))
    late = lag_days > late_after_days
    return transactions.groupBy(
        "source_hospital", fd.month_label(F.col("servicedate")).alias("service_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        fm.sum_money(F.when(late, fm.cents("amount"))).alias("late_billed"),
        F.max(lag_days).alias("max_lag_days"),
    )


def submission_lag_by_service_month(latest_raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Days from service to claim per hospital and service month (charge lag).

    Runs over one landed row per claim (its latest record), so a claim landed
    several times counts once. Claims whose service or claim date does not parse
    are left out. Reports the claims, their mean lag (half-up, 2 places), those
    filed more than ``late_after_days`` after service, those dated before their
    service, and the longest lag.
    """
    service = fd.parse_date_text("servicedate")
    claimed = fd.parse_date_text("claimdate")
    dated = latest_raw.select(
        "source_hospital", service.alias("service_date"), claimed.alias("claim_date")
    ).where(F.col("service_date").isNotNull() & F.col("claim_date").isNotNull())
    lag = F.datediff(F.col("claim_date"), F.col("service_date"))
    per_month = dated.groupBy(
        "source_hospital", fd.month_label(F.col("service_date")).alias("service_month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(lag.cast("bigint")).alias("__lag_total"),
        F.count_if(lag > late_after_days).alias("late_claims"),
        F.count_if(lag < 0).alias("claims_before_service"),
        F.max(lag).alias("max_lag_days"),
    )
    return per_month.select(
        "source_hospital",
        "service_month",
        "claims",
        fm.mean_half_up(F.col("__lag_total"), F.col("claims")).alias("avg_lag_days"),
        "late_claims",
        "claims_before_service",
        "max_lag_days",
    )


def provider_productivity(transactions: DataFrame) -> DataFrame:
    """Service lines, encounters, patients, billed and paid per provider and month.

    Grouped by hospital, provider and service month (``yyyy-MM`` of the service
    date); encounters and patients are exact distinct counts of non-null IDs. The
    distinct counts are planned as a two-level aggregate keyed by the distinct
    value too, so a provider with a very large share of the lines is spread over
    many tasks before its counts are summed.
    """
    return transactions.groupBy(
        "source_hospital", "providerid", fd.month_label(F.col("servicedate")).alias("service_month")
    ).agg(
        F.count(F.lit(1)).alias("service_lines"),
        F.count_distinct("encounterid").alias("encounters"),
        F.count_distinct("patientid").alias("patients"),
        fm.sum_money(fm.cents("amount")).alias("billed"),
        fm.sum_money(fm.cents("paidamount")).alias("paid"),
    )


def payer_scorecard(latest: DataFrame) -> DataFrame:
    """How each payer type pays, per hospital, over one record per claim.

    ``latest`` holds each claim's latest record in cleaned form with its
    ``payortype``. Reports claims, exact 'Denied' claims and their share,
    billed and paid sums, the collection rate (paid over billed, half-up), and
    the mean days from claim to payment over claims paid more than zero with
    both dates known (half-up, 2 places).
    """
    days = F.datediff(F.col("paid_date"), F.col("claim_date"))
    paid_days = F.when(
        (F.col("paid_amount") > 0) & F.col("paid_date").isNotNull() & F.col("claim_date").isNotNull(),
        days.cast("bigint"),
    )
    per_payer = latest.groupBy("source_hospital", "payortype").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("claim_status") == "Denied").alias("denied_claims"),
        fm.sum_money("claim_amount").alias("billed"),
        fm.sum_money("paid_amount").alias("paid"),
        F.sum(paid_days).alias("__days"),
        F.count(paid_days).alias("__paid_claims"),
    )
    return per_payer.select(
        "source_hospital",
        "payortype",
        "claims",
        "denied_claims",
        fm.count_percent(F.col("denied_claims"), F.col("claims")).alias("denial_rate_percent"),
        "billed",
        "paid",
        fm.percent_half_up(F.col("paid"), F.col("billed")).alias("collection_rate_percent"),
        fm.mean_half_up(F.col("__days"), F.col("__paid_claims")).alias("avg_days_to_pay"),
    )


def denial_drivers(latest: DataFrame) -> DataFrame:
    """Denials per payer type and procedure code, over one record per claim.

    ``latest`` holds each claim's latest record in cleaned form with its
    ``payortype``. Reports claims, exact 'Denied' claims, their share (half-up,
    2 places) and the billed amount of the denied claims, so the code and payer
    pairs that lose the most money to denials stand out.
    """
    denied = F.col("claim_status") == "Denied"
    per_pair = latest.groupBy("payortype", "procedurecode").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(denied).alias("denied_claims"),
        fm.sum_money(F.when(denied, F.col("claim_amount"))).alias("denied_billed"),
    )
    return per_pair.select(
        "payortype",
        "procedurecode",
        "claims",
        "denied_claims",
        fm.count_percent(F.col("denied_claims"), F.col("claims")).alias("denial_rate_percent"),
        "denied_billed",
    )
