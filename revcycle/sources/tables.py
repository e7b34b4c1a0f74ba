"""Readers for the raw hospital tables, conformed and tagged with their hospital.

Tables are Parquet folders or files named after the table under one base path.
Each reader is lazy: Catalyst prunes the columns a job never uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import conform as cf


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def _per_hospital(spark, base_dir, entity, columns, renames=None, keep_extra=False):
    frames = []
    for hospital in schemas.HOSPITALS:
        df = cf.normalize_headers(read_table(spark, base_dir, schemas.source_table(hospital, entity)))
        if renames:
            df = cf.rename_columns(df, renames)
        df = cf.conform(df, columns, keep_extra=keep_extra)
        frames.append(cf.tag_source(df, hospital))
    return cf.union_sources(frames)


def hospital_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed claim row of both hospitals, matched by lower-cased header.

    Repeated rows and repeated claim IDs are kept; ``source_hospital`` names the
    file's hospital.
    """
    return _per_hospital(spark, base_dir, "claims", schemas.CLAIM_COLUMNS)


def hospital_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every service line of both hospitals with lower-cased names and a source tag."""
    return _per_hospital(spark, base_dir, "transactions", schemas.TRANSACTION_COLUMNS)


def hospital_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every provider row of both hospitals with lower-cased names and a source tag."""
    return _per_hospital(spark, base_dir, "providers", schemas.PROVIDER_COLUMNS)


def hospital_patients_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both hospitals' patient rows on the shared layout, extra columns kept."""
    return _per_hospital(
        spark,
        base_dir,
        "patients",
        schemas.PATIENT_COLUMNS,
        renames=schemas.PATIENT_RENAMES,
        keep_extra=True,
    )


def procedure_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The procedure code list as (code, description)."""
    df = cf.normalize_headers(read_table(spark, base_dir, "cpt_codes"))
    return df.select(
        df["cpt_code"].cast("bigint").alias("code"),
        df["procedure_code_description"].alias("description"),
    )


def patient_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated patient extracts for history tracking."""
    df = cf.normalize_headers(read_table(spark, base_dir, "patient_snapshots"))
    return cf.conform(df, schemas.SNAPSHOT_COLUMNS)
