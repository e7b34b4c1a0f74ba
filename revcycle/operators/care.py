"""Episodes of care: inpatient stays, and what follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import cents, sum_money

PATIENT = ["source_hospital", "patientid"]
DAYS_AFTER = 30


def care_episodes(lines: DataFrame, days_after: int = DAYS_AFTER) -> DataFrame:
    """Each inpatient stay with what was billed in the days after it and whether the patient came back.

    Lines of a patient are one stay if the days they cover overlap or follow each other. Lines are
    summed up by patient and day first, so a patient with very many lines has no more
    rows in the windows than there are days.
    """
    billed = lines.withColumn("cents", cents("amount"))
    inpatient = billed.where(F.lower(F.trim("visittype")) == "inpatient")
    covered = inpatient.groupBy(*PATIENT, F.least("visitdate", "servicedate").alias("first"), F.greatest("visitdate", "servicedate").alias("last"))
    covered = covered.agg(F.count("*").alias("lines"), sum_money("cents").alias("billed"))
    in_order = Window.partitionBy(*PATIENT).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.datediff("first", reached) > 1)
    stays = covered.withColumn("begins", begins.cast("int")).withColumn("stay", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    stays = stays.groupBy(*PATIENT, "stay").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"), F.sum("lines").alias("lines"), sum_money("billed").alias("billed")
    )
    following = F.lead("start_date").over(Window.partitionBy(*PATIENT).orderBy("stay"))
    stays = stays.withColumn("readmitted", F.coalesce(F.datediff(following, "end_date") <= days_after, F.lit(False)))
    daily = billed.groupBy(*PATIENT, F.col("servicedate").alias("end_date")).agg(sum_money("cents").alias("on_day"))
    days = stays.unionByName(daily, allowMissingColumns=True).withColumn("day", F.unix_date("end_date"))
    after = Window.partitionBy(*PATIENT).orderBy("day").rangeBetween(1, days_after)
    days = days.withColumn("billed_after", F.coalesce(F.sum("on_day").over(after), F.lit(0)).cast("decimal(38,2)"))
    return days.where("stay is not null").select(*PATIENT, "start_date", "end_date", "lines", "billed", "billed_after", "readmitted")
