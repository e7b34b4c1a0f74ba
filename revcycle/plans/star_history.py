"""The star on the versioned patient dimension: facts point to the details valid on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as fm
from ..operators import scd2
from ..operators.cleaning import clean_claims
from ..sources import tables
from .staging import warehouse_for

SHOWN = ("source_hospital", "record_id", "patientid", "fact_date", "patient_version", "insurance")


def _with_patient(rows: DataFrame) -> DataFrame:
    """Add the patient's full identity: the same ID may name another person in the other hospital."""
    return rows.withColumn("patient", F.struct("source_hospital", "patientid"))


def build_star_with_patient_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the patient versions and both facts with their version's key; return all fact rows.

    The tables are ``versioned_dim_patients``, ``versioned_fact_transactions`` and
    ``versioned_fact_claims``. A fact row without a version in effect has a null key.
    """
    wh = warehouse_for(spark, base_dir)
    snapshots = _with_patient(tables.read_table(spark, base_dir, "hospital_patient_snapshots"))
    versions = scd2.history_from_snapshots(snapshots, key="patient")
    wh.write("versioned_dim_patients", versions.select("patient_key", "patient.*", *versions.columns[2:]))
    history = _with_patient(wh.read("versioned_dim_patients")).withColumnRenamed("version", "patient_version")

    transactions = tables.hospital_transactions(spark, base_dir).select(
        "source_hospital",
        F.col("transactionid").alias("record_id"),
        "patientid",
        F.col("servicedate").alias("fact_date"),
        "providerid",
        "procedurecode",
        fm.cents("amount").alias("billed_amount"),
        fm.cents("paidamount").alias("paid_amount"),
    )
    claims = clean_claims(tables.hospital_claims(spark, base_dir)).select(
        "source_hospital",
        F.col("claimid").alias("record_id"),
        "patientid",
        F.col("claim_date").alias("fact_date"),
        "providerid",
        "procedurecode",
        F.col("claim_amount").alias("billed_amount"),
        "paid_amount",
        "claim_status",
    )
    shown = []
    for kind, rows in (("transaction", transactions), ("claim", claims)):
        name = f"versioned_fact_{kind}s"
        dated = scd2.attach_version(_with_patient(rows), history, "fact_date", "patient", ("patient_key", "patient_version", "insurance"))
        wh.write(name, dated.drop("patient"))
        shown.append(wh.read(name).select(F.lit(kind).alias("fact"), *SHOWN))
    return shown[0].unionByName(shown[1])
