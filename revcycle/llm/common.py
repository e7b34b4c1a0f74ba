"""Steps that several text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.session import work_path


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back.

    A lost executor then costs a read, not a recomputation, and the rows that later
    steps see are the same however often they are read.
    """
    folder = new_folder(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return work_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_key(text: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes of a text with different seeds; equal pairs are taken as equal texts."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def crc_fold(column: str, modulus: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``modulus``: a fixed split of rows into folds."""
    return F.crc32(F.col(column).cast("string")) % modulus
