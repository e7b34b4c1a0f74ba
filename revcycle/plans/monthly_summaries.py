"""Questions answered from small monthly summaries instead of the transactions.

A summary is a sketch: of a month's patients (theta, which knows unions and intersections) or
of its amounts (KLL, which knows the share of values up to any amount). New transactions
are summed up by the day on which they were recorded and added to the stored summaries; those
recorded earlier are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from ..sources.runs import Runs
from .staging import warehouse_for

MONTH = ["source_hospital", "month"]
PATIENT_BITS = 15  # of a patient sketch's size; about 0.6% standard error
AMOUNT_DETAIL = 4096  # of an amount sketch's size; shares are off by less than 0.1%
GRID = 1000  # amounts that stand for a month when two are compared
MEASURES = {"Amount": "amount", "PaidAmount": "paidamount"}


def new_lines(runs: Runs, transactions: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Transactions recorded after those that the summaries hold, and the last day of recording.

    Days are taken whole: a day's transactions must all be there when it is summed up.
    """
    completed = runs.completed()
    held = dt.date.fromisoformat(completed[-1]["recorded"]) if completed else None
    rows = transactions if held is None else transactions.where(F.col("insertdate") > F.lit(held))
    return rows.withColumn("month", F.date_format("servicedate", "yyyy-MM")), rows.agg(F.max("insertdate")).first()[0]


def add_patients(runs: Runs, transactions: DataFrame) -> bool:
    """Bring the patient summaries up to date; false if nothing was recorded since."""
    rows, last = new_lines(runs, transactions)
    if last is None:
        return False
    sketches = rows.groupBy(*MONTH).agg(F.theta_sketch_agg("patientid", PATIENT_BITS).alias("patients"))
    runs.complete(recorded=last.isoformat(), months_rows=runs.write("months", sketches))
    return True


def returning(runs: Runs) -> DataFrame:
    """For each two months of a hospital, the earlier one's patients and how many came back in the later one."""
    stored = runs.read("months", "source_hospital string, month string, patients binary")
    months = stored.groupBy(*MONTH).agg(F.theta_union_agg("patients", PATIENT_BITS).alias("patients"))
    later = months.select("source_hospital", F.col("month").alias("later_month"), F.col("patients").alias("others"))
    pairs = months.join(later, "source_hospital").where("month < later_month")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select(*MONTH, "later_month", size("patients").alias("patients"), size(F.theta_intersection("patients", "others")).alias("returned"))


def returning_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's patients come back in each later month, per hospital."""
    runs = Runs(spark, warehouse_for(spark, base_dir).root + "/patients_by_month")
    add_patients(runs, tables.hospital_transactions(spark, base_dir))
    return returning(runs)


def add_amounts(runs: Runs, transactions: DataFrame) -> bool:
    """Bring the amount summaries up to date; false if nothing was recorded since."""
    rows, last = new_lines(runs, transactions)
    if last is None:
        return False
    sketches = [part for name, c in MEASURES.items() for part in (F.count("*").alias(f"{name}_lines"), F.kll_sketch_agg_double(c, AMOUNT_DETAIL).alias(name))]
    wide = rows.groupBy(*MONTH).agg(*sketches)
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_lines").alias("lines"), F.col(m).alias("amounts")) for m in MEASURES]))
    runs.complete(recorded=last.isoformat(), months_rows=runs.write("months", wide.select(*MONTH, measures.alias("m")).select(*MONTH, "m.*")))
    return True


def largest_gaps(pairs: DataFrame, keys: list[str], one: str, other: str) -> DataFrame:
    """``keys, distance``: the largest difference, over all amounts, between the shares of two sketches' values up to it.

    Each side stands for ``GRID`` amounts of equal weight. Going up through the amounts of both,
    the difference is the sum of the weights passed, those of the other side taken away.
    """
    ranks = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    sides = [pairs.select(*keys, F.explode(F.kll_sketch_get_quantile_double(c, ranks)).alias("x"), F.lit(w).alias("w")) for c, w in ((one, 1), (other, -1))]
    steps = sides[0].union(sides[1]).groupBy(*keys, "x").agg(F.sum("w").alias("w"))
    passed = F.sum("w").over(Window.partitionBy(*keys).orderBy("x"))
    return steps.withColumn("gap", F.abs(passed) / GRID).groupBy(*keys).agg(F.max("gap").alias("distance"))


def drift(runs: Runs, tolerance: float = 0.02) -> DataFrame:
    """Each month's amounts against those of all the hospital's earlier months together."""
    stored = runs.read("months", "source_hospital string, month string, measure string, lines bigint, amounts binary")
    months = stored.groupBy(*MONTH, "measure").agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("amounts", AMOUNT_DETAIL).alias("amounts"))
    before = Window.partitionBy("source_hospital", "measure").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = months.withColumns({"m": F.sum("lines").over(before), "earlier": F.kll_merge_agg_double("amounts", AMOUNT_DETAIL).over(before)})
    distances = largest_gaps(compared.where("m is not null"), [*MONTH, "measure", "lines", "m"], "amounts", "earlier")
    limit = tolerance + 2 * F.sqrt(1 / F.col("lines") + 1 / F.col("m"))
    return distances.select("source_hospital", "measure", "month", "lines", "distance", (F.col("distance") > limit).alias("drifted"))


def amount_drift_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose billed or paid amounts are spread differently from earlier ones, per hospital."""
    runs = Runs(spark, warehouse_for(spark, base_dir).root + "/amounts_by_month")
    add_amounts(runs, tables.hospital_transactions(spark, base_dir))
    return drift(runs)
