"""Approximate metrics, cross-hospital patient matching and the denial model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates as fd
from ..operators import denial_model, linkage
from ..operators.cleaning import clean_claims
from ..operators.latest import latest_raw_claims
from ..sources import extract, tables
from .staging import extracted_patients, warehouse_for

# Relative standard deviation of the distinct-count sketches. The stated error
# bounds (2% overall, 5% per provider) lie four to five standard deviations out.
PATIENT_VOLUME_RSD = 0.005
PER_PROVIDER_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_patient_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct patient IDs with claims (HyperLogLog++)."""
    claims = tables.hospital_claims(spark, base_dir)
    return claims.agg(
        F.approx_count_distinct("patientid", PATIENT_VOLUME_RSD).cast("double").alias("approx_total_patients")
    )


def approx_patients_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct patients per provider; sketches merge map-side."""
    claims = tables.hospital_claims(spark, base_dir).where(F.col("providerid").isNotNull())
    return claims.groupBy("providerid").agg(
        F.approx_count_distinct("patientid", PER_PROVIDER_RSD).cast("double").alias("approx_patients")
    )


def approx_days_to_pay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of claim-to-payment days per hospital."""
    claims = clean_claims(tables.hospital_claims(spark, base_dir))
    days = fd.days_between(F.col("paid_date"), F.col("claim_date"))
    sample = claims.where((F.col("paid_amount") > 0) & days.isNotNull()).select(
        "source_hospital", days.alias("days")
    )
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return sample.groupBy("source_hospital").agg(
        F.count(F.lit(1)).alias("paid_rows"), q.alias("q")
    ).select(
        "source_hospital",
        "paid_rows",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def match_patients_across_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of patient records that chain through shared identifiers."""
    patients = extract.extract_patients(extract.parquet_readers(spark, base_dir, "patients"), strict=True).frame
    return linkage.connected_groups(patients, linkage.identifier_edges(patients))


def patient_master_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """One surviving record per person; ``patient_crosswalk`` maps every record to its person."""
    wh = warehouse_for(spark, base_dir)
    wh.write("patient_crosswalk", match_patients_across_hospitals(spark, base_dir))
    return linkage.master_records(extracted_patients(spark, base_dir).frame, wh.read("patient_crosswalk"))


def claim_denial_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on settled claims and score every pending claim's denial probability.

    The held-out area under ROC is attached to each scored row, so the result
    carries its own quality figure.
    """
    features = denial_model.claim_features(
        latest_raw_claims(tables.hospital_claims(spark, base_dir)),
        tables.hospital_transactions(spark, base_dir),
    ).checkpoint(eager=True)
    fitted = denial_model.train(features)
    pending = features.where(F.col("status") == "pending")
    return denial_model.score(fitted.model, pending).withColumn(
        "holdout_auc", F.lit(fitted.test_auc).cast("double")
    )

