"""Publishing jobs: text exports of the star schema and catalog loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import scd2
from ..sources import jdbc, tables, text_files
from ..sources import warehouse as wh_ops
from .staging import DEFAULT_AS_OF, warehouse_for
from .star import star_set, write_star_schema


def _current_star(spark: SparkSession, base_dir: str, as_of: dt.date) -> dict[str, str]:
    """Paths of a star set built from the raw tables as they are now."""
    wh = warehouse_for(spark, base_dir)
    write_star_schema(spark, base_dir, wh, as_of)
    return star_set(wh)


def export_root(spark: SparkSession, base_dir: str) -> str:
    return warehouse_for(spark, base_dir).root + "/exports"


def export_star_tables(spark: SparkSession, star: Mapping[str, str], root: str) -> DataFrame:
    """Write each star table as headed text under ``root``/dim_outputs or fact_outputs.

    Each table gets a new version folder; the row counts are those read back.
    """
    rows = []
    for name, path in star.items():
        df = spark.read.schema(schemas.STAR_TABLES[name]).parquet(path)
        out = text_files.export_csv_version(
            spark, df, f"{root}/{schemas.STAR_FOLDERS[name]}/{name}"
        )
        rows.append((name, text_files.read_csv(spark, out, schemas.STAR_TABLES[name]).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def export_star_csv(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the six star tables as headed comma-separated text folders."""
    star = _current_star(spark, base_dir, as_of)
    return export_star_tables(spark, star, export_root(spark, base_dir))


def load_manifest(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Reload the six star tables of the current set into the catalog, past failures."""
    star = _current_star(spark, base_dir, as_of)
    return wh_ops.load_manifest(spark, star, schemas=schemas.STAR_TABLES)


def load_directory(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Export the current star and load every table folder under dim_outputs and fact_outputs, in name order."""
    root = export_root(spark, base_dir)
    folders = [f"{root}/dim_outputs", f"{root}/fact_outputs"]
    export_star_csv(spark, base_dir, as_of)
    return wh_ops.load_directory(spark, folders, fmt="csv", schemas=schemas.STAR_TABLES)


def publish_patient_history_jdbc(
    spark: SparkSession,
    base_dir: str,
    url: str,
    table: str = "dim_patients",
    properties: Mapping[str, str] | None = None,
    max_connections: int = 4,
) -> DataFrame:
    """Replace the patient history table of a relational database and read it back.

    The history is staged in full before the target changes; the swap is one
    transaction, so readers never see the table empty or half-written.
    """
    history = scd2.history_from_snapshots(tables.patient_snapshots(spark, base_dir))
    jdbc.replace_table_staged(spark, history, url, table, properties, max_connections)
    return jdbc.scan_jdbc(spark, url, table, properties)
