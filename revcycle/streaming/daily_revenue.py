"""Paid revenue per hospital and paid date, maintained from a stream of service lines.

Two variants:

* :func:`start_totals` keeps every day open: the running totals live in the
  streaming state store (one entry per hospital and day, a table bounded by the
  calendar) and each trigger writes the whole result as a new table version, so
  late lines always count and a restart neither loses nor double-counts them.
* :func:`start_finalized` closes days early. A line is late when it was recorded more than
  ``lateness_days`` after its service, and late lines are never counted. A service day's
  totals are emitted once, when the watermark shows that all its other lines have arrived,
  and its state is then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import money as fm
from ..sources import versioned
from .sinks import Changelog

DAILY = T.StructType(
    [
        T.StructField("source_hospital", T.StringType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("paid_revenue", T.DecimalType(38, 2)),
    ]
)


STATE_PARTITIONS = 8


def _start(spark: SparkSession, writer, available_now: bool, processing_time: str | None):
    """Start a stream whose state is in a few parts, however many the session's shuffles have.

    Lines are summed before they are shuffled, so each part gets and keeps one entry per hospital
    and open day at most, and every part costs each batch some files.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()  # the stream keeps the settings it starts with
    finally:
        spark.conf.set(key, before)


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines and paid revenue per (hospital, paid date) over paid lines."""
    return (
        lines.where(F.col("paiddate").isNotNull())
        .groupBy("source_hospital", F.col("paiddate").alias("paid_date"))
        .agg(F.count(F.lit(1)).alias("lines"), fm.sum_money(fm.cents("paidamount")).alias("paid_revenue"))
    )


def start_totals(lines: DataFrame, target_root: str, checkpoint: str, available_now: bool = True, processing_time=None):
    """Maintain complete daily totals; each trigger writes a new table version."""
    store = versioned.table(lines.sparkSession, f"{target_root}/daily")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch)

    writer = (
        daily_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _start(lines.sparkSession, writer, available_now, processing_time)


def read_totals(spark: SparkSession, target_root: str) -> DataFrame:
    return versioned.table(spark, f"{target_root}/daily").read(schema=DAILY)


FINALIZED = T.StructType([T.StructField("source_hospital", T.StringType()), T.StructField("service_date", T.DateType()), *DAILY.fields[2:]])


def finalized_totals(lines: DataFrame, lateness_days: int = 30, arrival_days: int = 31) -> DataFrame:
    """Totals per hospital and service day, emitted once no line that is on time can follow.

    Lines arrive in order of their insert date, give or take ``arrival_days`` (the span of one
    landed file, say), so the watermark trails the newest service date by both bounds.
    """
    on_time = lines.where(F.datediff("insertdate", "servicedate") <= lateness_days)
    # Grouping on the watermarked day itself (not a time window) keeps each group
    # on its calendar date whatever the session time zone.
    return (
        on_time.withColumn("event_time", F.col("servicedate").cast("timestamp"))
        .withWatermark("event_time", f"{lateness_days + arrival_days} days")
        .groupBy("source_hospital", "event_time", F.col("servicedate").alias("service_date"))
        .agg(F.count(F.lit(1)).alias("lines"), fm.sum_money(fm.cents("paidamount")).alias("paid_revenue"))
        .select("source_hospital", "service_date", "lines", "paid_revenue")
    )


def start_finalized(
    lines: DataFrame,
    target_root: str,
    checkpoint: str,
    lateness_days: int = 30,
    arrival_days: int = 31,
    available_now: bool = True,
    processing_time=None,
):
    """Append each finalized day once; replays are removed when reading."""
    log = Changelog(lines.sparkSession, f"{target_root}/finalized")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    writer = (
        finalized_totals(lines, lateness_days, arrival_days)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _start(lines.sparkSession, writer, available_now, processing_time)


def read_finalized(spark: SparkSession, target_root: str) -> DataFrame:
    """Finalized days; a day written twice by a replayed batch appears once."""
    rows = Changelog(spark, f"{target_root}/finalized").read(FINALIZED)
    return rows.dropDuplicates(["source_hospital", "service_date"])
