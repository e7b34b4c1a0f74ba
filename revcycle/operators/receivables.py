"""What payers have paid and will pay: remittance posting and payment forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates as fd
from ..functions import money as fm
from ..schemas import MONEY_SUM

UNKNOWN_CLAIM = "unknown claim"


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def main_reasons(remittances: DataFrame) -> DataFrame:
    """``submission_id, main_reason``: the adjustment code that withheld the most from each claim.

    Codes count trimmed and in upper case; entries without a code or an amount are passed
    over, and equal totals go to the first code in binary order.
    """
    entries = remittances.select("submission_id", F.explode("adjustments").alias("entry")).select(
        "submission_id", F.upper(F.trim("entry.reason_code")).alias("code"), fm.cents("entry.amount").alias("amount")
    )
    totals = (
        entries.where((F.col("code") != "") & F.col("amount").isNotNull())
        .groupBy("submission_id", "code")
        .agg(fm.sum_money("amount").alias("total"))
    )
    first = F.min(F.struct((-F.col("total")).alias("order"), F.col("code")))
    return totals.groupBy("submission_id").agg(first["code"].alias("main_reason"))


def reconcile(submissions: DataFrame, remittances: DataFrame) -> DataFrame:
    """One row per submitted or remitted claim: what was paid, what was adjusted and what is left.

    Remittances are summed per claim before they meet the submissions, so a claim with very
    many of them is reduced map-side.
    """
    amounts = F.transform(F.coalesce("adjustments", F.array()), lambda e: F.coalesce(fm.cents(e["amount"]), F.lit(0)).cast(MONEY_SUM))
    adjusted = F.aggregate(amounts, F.lit(0).cast(MONEY_SUM), lambda total, a: (total + a).cast(MONEY_SUM))
    posted = (
        remittances.select("submission_id", fm.cents("paid_amount").alias("paid"), adjusted.alias("adjusted"))
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("remittance_count"), fm.sum_money("paid").alias("paid"), fm.sum_money("adjusted").alias("adjusted"))
    )
    billed = submissions.select("submission_id", fm.cents("billed_amount").alias("billed"), F.lit(True).alias("known"))
    joined = billed.join(posted, "submission_id", "full").join(main_reasons(remittances), "submission_id", "left")
    rows = joined.withColumns(
        {
            "remittance_count": F.coalesce("remittance_count", F.lit(0)).cast("bigint"),
            "paid": _or_zero(F.col("paid")),
            "adjusted": _or_zero(F.col("adjusted")),
        }
    ).withColumn("difference", (F.col("billed") - F.col("paid") - F.col("adjusted")).cast(MONEY_SUM))
    result = (
        F.when(F.col("known").isNull(), UNKNOWN_CLAIM)
        .when(F.col("remittance_count") == 0, "no remittance")
        .when(F.col("billed").isNull(), "no billed amount")
        .when(F.col("difference") == 0, "balanced")
        .otherwise("unbalanced")
    )
    return rows.select("submission_id", "remittance_count", "paid", "adjusted", "difference", result.alias("result"), "main_reason")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def forecast_payments(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """What each hospital's service months will finally be paid, by the chain-ladder method.

    Payments known on ``as_of`` (a month's last day) are summed by months since the service
    month. The growth from one age to the next, over all months old enough to show it,
    carries younger months on to the age of the hospital's oldest. Lines are reduced to one
    row per service month and payment age first, so all later steps are as small as the
    calendar.
    """
    day = F.lit(as_of)
    now = as_of.year * 12 + as_of.month
    month = _month_number(F.col("servicedate"))
    delay = F.greatest(F.lit(0), _month_number(F.col("paiddate")) - month)
    known = F.col("paiddate") <= day
    paid = (
        lines.where(F.col("servicedate") <= day)
        .groupBy("source_hospital", fd.month_label(F.col("servicedate")).alias("service_month"), (F.lit(now) - month).alias("age"), F.when(known, delay).alias("delay"))
        .agg(fm.sum_money(F.when(known, fm.cents("paidamount"))).alias("paid"))
    )
    months = paid.select("source_hospital", "service_month", "age").distinct()
    ages = months.withColumn("delay", F.explode(F.sequence(F.lit(0), F.col("age"))))
    of_month = Window.partitionBy("source_hospital", "service_month").orderBy("delay")
    developed = (
        ages.join(paid.drop("age"), ["source_hospital", "service_month", "delay"], "left")
        .withColumn("so_far", _or_zero(F.sum("paid").over(of_month)))
        .withColumn("next", F.lead("so_far").over(of_month))
    )
    before, after = F.sum("so_far").cast("double"), F.sum("next").cast("double")
    growth = (
        developed.where(F.col("next").isNotNull())
        .groupBy("source_hospital", "delay")
        .agg(F.when(before > 0, after / before).otherwise(1.0).alias("growth"))
        .groupBy("source_hospital")
        .agg(F.sort_array(F.collect_list(F.struct("delay", "growth"))).alias("steps"))
    )
    latest = developed.where(F.col("delay") == F.col("age"))
    ahead = F.filter(F.coalesce("steps", F.array()), lambda s: s["delay"] >= F.col("age"))
    expected = F.aggregate(ahead, F.col("so_far").cast("double"), lambda total, s: total * s["growth"])
    return latest.join(growth, "source_hospital", "left").select(
        "source_hospital", "service_month", F.col("so_far").alias("paid_to_date"), expected.alias("expected_total")
    )


def roll_forward(submissions: DataFrame, remittances: DataFrame) -> DataFrame:
    """What payers owe each hospital, carried from month to month.

    Charges count in the month in which a claim was sent; payments and adjustments in that
    of the remittance, if it names a claim that was sent. Months without any have a row too.
    """
    nothing = F.lit(0).cast(MONEY_SUM)
    first_of = lambda day: F.trunc(day, "month").alias("first")
    charges = submissions.groupBy("source_hospital", first_of("submitted_date")).agg(fm.sum_money(fm.cents("billed_amount")).alias("charges"))
    adjusted = F.aggregate("adjustments", nothing, lambda total, a: (total + F.coalesce(fm.cents(a["amount"]), F.lit(0))).cast(MONEY_SUM))
    answers = remittances.groupBy("submission_id", first_of("remittance_date")).agg(fm.sum_money(fm.cents("paid_amount")).alias("payments"), fm.sum_money(adjusted).alias("adjustments"))
    answers = answers.join(submissions.select("submission_id", "source_hospital"), "submission_id")
    answers = answers.groupBy("source_hospital", "first").agg(fm.sum_money("payments").alias("payments"), fm.sum_money("adjustments").alias("adjustments"))
    moved = charges.join(answers, ["source_hospital", "first"], "full")
    months = moved.groupBy("source_hospital").agg(F.explode(F.sequence(F.min("first"), F.max("first"), F.expr("interval 1 month"))).alias("first"))
    amounts = {c: _or_zero(F.col(c)) for c in ("charges", "payments", "adjustments")}
    rows = months.join(moved, ["source_hospital", "first"], "left").withColumns(amounts)
    change = F.col("charges") - F.col("payments") - F.col("adjustments")
    so_far = Window.partitionBy("source_hospital").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(change.cast(MONEY_SUM)).over(so_far).cast(MONEY_SUM)
    rows = rows.withColumn("closing", closing).withColumn("opening", (F.col("closing") - change).cast(MONEY_SUM))
    return rows.select("source_hospital", F.date_format("first", "yyyy-MM").alias("month"), "opening", "charges", "payments", "adjustments", "closing")
