"""The star kept current from changed rows only.

Each run takes the patients and transactions modified since the last completed one. New ones get
the next free keys; changed ones keep theirs. A transaction may come before its patient: its
fact then has no patient key until the run that brings the patient, which writes the fact again
with the key filled. What readers see is the latest row of each key over completed runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents
from ..functions.text import unified_patient_id
from ..operators.dedupe import greatest_per_key
from ..operators.joins import broadcast_if_small
from ..operators.keys import assign_keys
from ..sources import tables
from ..sources.runs import Runs
from ..streaming.incremental import monthly_cutoffs
from .staging import warehouse_for
from .streams import INCREMENTAL_FIRST, INCREMENTAL_LAST

PATIENTS = (
    "run int, patient_key bigint, unified_patient_id string, source_hospital string, patientid string, "
    "firstname string, lastname string, gender string, dateofbirth date, insurance string, modifieddate date"
)
FACTS = (
    "run int, transaction_key bigint, source_hospital string, transactionid string, unified_patient_id string, "
    "patient_key bigint, amount decimal(18,2), billed_amount decimal(18,2), modifieddate date"
)
FACT_KEY = ["source_hospital", "transactionid"]
MERGE_AFTER = 12  # runs after which the next one writes the merged state
BACKLOG_RUNS = 3  # runs at most in which cut-offs that have piled up are caught up with


class IncrementalStar:
    """Patients and transaction facts under ``root``, refreshed from one cut-off day to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.runs = spark, Runs(spark, root)

    def patients(self) -> DataFrame:
        return greatest_per_key(self.runs.read("patients", PATIENTS), ["unified_patient_id"], [F.col("run")])

    def facts(self) -> DataFrame:
        return greatest_per_key(self.runs.read("facts", FACTS), FACT_KEY, [F.col("run")])

    def last_cutoff(self) -> dt.date | None:
        completed = self.runs.completed()
        return dt.date.fromisoformat(completed[-1]["cutoff"]) if completed else None

    def _keyed(self, rows: DataFrame, known: DataFrame, on: list[str], key: str, taken: int) -> tuple[DataFrame, int]:
        """The rows with the keys they have, or the next free ones; and how many keys are then taken."""
        found = rows.join(known.select(*on, key), on, "left")
        new = assign_keys(found.where(F.col(key).isNull()).drop(key), on, key, start=taken + 1)
        return found.where(F.col(key).isNotNull()).unionByName(new), taken + new.count()

    def run(self, patients: DataFrame, transactions: DataFrame, cutoff: dt.date) -> bool:
        """Take all changes up to ``cutoff``; false if a completed run has done so."""
        completed = self.runs.completed()
        last = self.last_cutoff()
        if last and cutoff <= last:
            return False
        number = len(completed)
        keys = completed[-1] if completed else {"patient_keys": 0, "transaction_keys": 0}
        day = F.col("modifieddate")
        changed = (day <= F.lit(cutoff)) & (day > F.lit(last) if last else F.lit(True))

        known = self.patients()
        named = patients.where(changed & F.col("dateofbirth").isNotNull() & F.col("patientid").isNotNull())
        named = named.withColumn("unified_patient_id", unified_patient_id("source_hospital", "patientid"))
        named = greatest_per_key(named.select(*[c for c in known.columns if c not in ("run", "patient_key")]), ["unified_patient_id"], [day])
        rows, patient_keys = self._keyed(named, known, ["unified_patient_id"], "patient_key", keys["patient_keys"])
        patient_rows = self.runs.write("patients", rows.withColumn("run", F.lit(number)).select(*known.columns))
        arrived = self.spark.read.schema(PATIENTS).parquet(patient_rows).select("unified_patient_id", "patient_key")
        every = broadcast_if_small(known.select("unified_patient_id", "patient_key").union(arrived).distinct())

        facts = self.facts()
        lines = transactions.where(changed).select(
            *FACT_KEY,
            unified_patient_id("source_hospital", "patientid").alias("unified_patient_id"),
            cents("paidamount").alias("amount"),
            cents("amount").alias("billed_amount"),
            "modifieddate",
        )
        lines = greatest_per_key(lines, FACT_KEY, [day])
        keyed, transaction_keys = self._keyed(lines, facts, FACT_KEY, "transaction_key", keys["transaction_keys"])
        waiting = facts.where("patient_key is null").drop("run", "patient_key").join(lines.select(*FACT_KEY), FACT_KEY, "left_anti")
        resolved = waiting.join(broadcast_if_small(arrived), "unified_patient_id")
        fact_rows = keyed.join(every, "unified_patient_id", "left").unionByName(resolved).withColumn("run", F.lit(number))
        record = {"patients_rows": patient_rows, "facts_rows": self.runs.write("facts", fact_rows.select(*facts.columns))}
        self.runs.complete(cutoff=cutoff.isoformat(), patient_keys=patient_keys, transaction_keys=transaction_keys, **record)
        if len(self.runs.folders("facts")) > MERGE_AFTER:
            merged = {"patients_state": self.runs.write("patients", self.patients()), "facts_state": self.runs.write("facts", self.facts())}
            self.runs.complete(cutoff=cutoff.isoformat(), patient_keys=patient_keys, transaction_keys=transaction_keys, **merged)
        return True

    def refresh(self, patients: DataFrame, transactions: DataFrame, cutoffs: Sequence[dt.date], most: int = BACKLOG_RUNS) -> list[dt.date]:
        """Catch up with the cut-offs that no completed run has reached; returns those that runs ended at.

        Where runs end doesn't change the rows, so a backlog is taken in at most ``most`` runs.
        """
        last = self.last_cutoff()
        pending = sorted(c for c in set(cutoffs) if last is None or c > last)
        step = -(-len(pending) // most) or 1
        ends = pending[::-1][::step][::-1]
        return [c for c in ends if self.run(patients, transactions, c)]

    def read(self) -> DataFrame:
        """Every fact with the patient that its key names."""
        named = self.patients().select("patient_key", F.col("unified_patient_id").alias("named"))
        facts = self.facts().join(broadcast_if_small(named), "patient_key", "left")
        return facts.select(*FACT_KEY, F.col("named").alias("unified_patient_id"), "amount", "billed_amount")


def incremental_star_refresh(spark: SparkSession, base_dir: str, cutoffs: Sequence[dt.date] | None = None) -> DataFrame:
    """Transaction facts with their patients, kept current by monthly cut-offs."""
    star = IncrementalStar(spark, warehouse_for(spark, base_dir).root + "/incremental_star")
    days = cutoffs or monthly_cutoffs(INCREMENTAL_FIRST, INCREMENTAL_LAST)
    star.refresh(tables.hospital_patients_raw(spark, base_dir), tables.hospital_transactions(spark, base_dir), days)
    return star.read()


# The same rows in one pass over all changes up to the last cut-off.
INCREMENTAL_STAR_REFRESH_SQL = """WITH p AS (
  SELECT 'hospital_a' AS h, PatientID AS id FROM hospital_a_patients WHERE DOB IS NOT NULL AND ModifiedDate <= DATE '2025-07-01'
  UNION ALL SELECT 'hospital_b', ID FROM hospital_b_patients WHERE DOB IS NOT NULL AND ModifiedDate <= DATE '2025-07-01'),
t AS (
  SELECT 'hospital_a' AS h, TransactionID, PatientID, PaidAmount, Amount, ModifiedDate FROM hospital_a_transactions
  UNION ALL SELECT 'hospital_b', TransactionID, PatientID, PaidAmount, Amount, ModifiedDate FROM hospital_b_transactions)
SELECT t.h AS source_hospital, TransactionID AS transactionid,
       CASE WHEN p.id IS NOT NULL THEN upper(right(t.h, 1)) || '-' || p.id END AS unified_patient_id,
       CAST(PaidAmount AS DECIMAL(18,2)) AS amount, CAST(Amount AS DECIMAL(18,2)) AS billed_amount
FROM t LEFT JOIN p ON t.h = p.h AND t.PatientID = p.id WHERE ModifiedDate <= DATE '2025-07-01'"""
