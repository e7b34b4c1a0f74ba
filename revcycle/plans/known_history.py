"""Patient history with two times: when details were valid, and when they were known.

Snapshot loads may arrive late. A late load can split a version or join two, so what was believed
before is kept with the time in which it was known. The observations of all loads are kept
too, since a load without changes also says when details still held.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import scd2
from ..operators.dedupe import greatest_per_key
from ..sources import tables
from ..sources.runs import Runs
from .staging import warehouse_for

PATIENT = ["source_hospital", "patientid"]
TRACKED = list(schemas.TRACKED_COLUMNS)
DETAILS = "firstname string, lastname string, gender string, dateofbirth date, insurance string"
OBSERVATIONS = f"load_date date, source_hospital string, patientid string, {DETAILS}"
VERSIONS = f"run int, source_hospital string, patientid string, {DETAILS}, effective_date date, expiry_date date, known_from date, known_until date"
VERSION = [*PATIENT, *TRACKED, "effective_date", "expiry_date"]
MERGE_AFTER = 12  # runs after which the next one writes the merged state

RECEIVED_LATE = {dt.date(2023, 7, 1): dt.date(2024, 2, 15)}


def versions_of(observations: DataFrame) -> DataFrame:
    """Every version that the observations give, in order of their load dates."""
    one = observations.select("load_date", F.struct(*PATIENT).alias("patient"), *TRACKED)
    history = scd2.history_from_snapshots(one, key="patient", with_keys=False)
    return history.select("patient.*", *TRACKED, "effective_date", "expiry_date")


class KnownHistory:
    """A stored history under ``root`` that takes loads in the order in which they are received."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.runs = spark, Runs(spark, root)

    def observations(self) -> DataFrame:
        return self.runs.read("observations", OBSERVATIONS)

    def read(self) -> DataFrame:
        """All versions with the time in which each was known; ``known_until`` is null for those that still are."""
        latest = greatest_per_key(self.runs.read("versions", VERSIONS), [*VERSION, "known_from"], [F.col("run")])
        return latest.where("known_until is null or known_from < known_until")

    def receive(self, loads: DataFrame, day: dt.date) -> bool:
        """Take the loads that arrived on ``day``; false if a completed run has taken that day's.

        Only patients in these loads are worked on again.
        """
        completed = self.runs.completed()
        if completed and day <= dt.date.fromisoformat(completed[-1]["received"]):
            return False
        number = len(completed)
        folder = self.runs.write("observations", loads.select(*(name.split()[0] for name in OBSERVATIONS.split(", "))))
        new = self.spark.read.schema(OBSERVATIONS).parquet(folder)
        touched = new.select(*PATIENT).distinct()
        now = versions_of(self.observations().join(touched, PATIENT, "left_semi").unionByName(new))
        before = self.read().where("known_until is null").join(touched, PATIENT, "left_semi")
        both = before.select(*VERSION, "known_from", F.lit(False).alias("holds")).union(now.select(*VERSION, F.lit(None).cast("date"), F.lit(True)))
        compared = both.groupBy(*VERSION).agg(F.max("known_from").alias("known_from"), F.max("holds").alias("holds"))
        changed = compared.where(F.col("known_from").isNull() | ~F.col("holds"))
        today = F.lit(day)
        rows = changed.select(
            F.lit(number).alias("run"), *VERSION, F.coalesce("known_from", today).alias("known_from"), F.when(~F.col("holds"), today).alias("known_until")
        )
        self.runs.complete(received=day.isoformat(), observations_rows=folder, versions_rows=self.runs.write("versions", rows))
        if len(self.runs.folders("versions")) > MERGE_AFTER:
            merged = self.read().withColumn("run", F.lit(number)).select(*rows.columns)
            self.runs.complete(received=day.isoformat(), versions_state=self.runs.write("versions", merged))
        return True


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The versions as they were known on ``day``."""
    return history.where((F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))))


def patient_history_as_known(spark: SparkSession, base_dir: str, received: Mapping[dt.date, dt.date] = RECEIVED_LATE) -> DataFrame:
    """Every version of every patient with the time in which it was known.

    ``received`` gives the days on which loads arrived, where that isn't their own date.
    """
    snapshots = tables.read_table(spark, base_dir, "hospital_patient_snapshots")
    arrivals: dict[dt.date, list[dt.date]] = {}
    for (load,) in snapshots.select("load_date").distinct().collect():
        arrivals.setdefault(received.get(load, load), []).append(load)
    history = KnownHistory(spark, warehouse_for(spark, base_dir).root + "/known_history")
    for day in sorted(arrivals):
        history.receive(snapshots.where(F.col("load_date").isin(arrivals[day])), day)
    return history.read().select(*VERSION, "known_from", "known_until")
