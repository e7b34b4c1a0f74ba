"""Streaming readers of landed hospital files.

Each hospital's files are read as their own stream with the declared layout of
that hospital's header, conformed by name and tagged with the hospital, and the
streams are unioned. New files in a folder are picked up on the next trigger
without a restart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..operators import conform as cf


def _stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def hospital_stream(
    spark: SparkSession,
    paths: Mapping[str, str],
    file_schemas: Mapping[str, T.StructType],
    columns,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Union of one conformed, tagged stream per hospital.

    ``paths`` maps hospital to a folder or glob of its landed files and
    ``file_schemas`` gives each hospital's file layout (its own header case).
    """
    frames = []
    for hospital, path in paths.items():
        raw = _stream(spark, path, file_schemas[hospital], max_files_per_trigger)
        frames.append(cf.tag_source(cf.conform(cf.normalize_headers(raw), columns), hospital))
    return cf.union_sources(frames)


def table_glob(base_dir: str, name: str) -> str:
    """A glob naming one raw table file or folder, usable as a stream path."""
    return f"{base_dir.rstrip('/')}/{name}.parq*"


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table as a stream, with its own columns."""
    return _stream(spark, table_glob(base_dir, name), spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema, None)


def claim_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All claim files of both hospitals under ``base_dir`` as one stream, also those that land later."""
    paths, layouts = {}, {}
    for h in schemas.HOSPITALS:
        name = schemas.source_table(h, "claims")
        paths[h] = f"{base_dir.rstrip('/')}/{h}*claims*.parq*"
        layouts[h] = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema
    return hospital_stream(spark, paths, layouts, schemas.CLAIM_COLUMNS, max_files_per_trigger)


def transaction_stream_from(
    spark: SparkSession, paths: Mapping[str, str], file_schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Transactions of each hospital's landing path as one stream."""
    layouts = {h: file_schema for h in paths}
    return hospital_stream(spark, paths, layouts, schemas.TRANSACTION_COLUMNS, max_files_per_trigger)


def transaction_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both hospitals' transaction tables under ``base_dir`` as one stream."""
    paths, layouts = {}, {}
    for h in schemas.HOSPITALS:
        name = schemas.source_table(h, "transactions")
        paths[h] = table_glob(base_dir, name)
        layouts[h] = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema
    return hospital_stream(spark, paths, layouts, schemas.TRANSACTION_COLUMNS, max_files_per_trigger)
