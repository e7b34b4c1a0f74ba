"""Headed comma-separated text in and out, lossless for the declared schema.

Written fields holding commas, quotes or line breaks are quoted with inner quotes
doubled; nulls are empty fields and empty text is a quoted empty field (``""``),
so reading back with the declared schema tells the two apart. Leading and
trailing spaces are kept on both sides. Dates are
yyyy-MM-dd and booleans true/false. Each export goes to a new version folder, so
earlier output stays readable until the new one has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import versioned
from .plain_text import spans_lines

# Stands for a quoted empty field while reading; it cannot occur in real text.
_EMPTY_MARK = "\u0001empty\u0001"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed text to a new folder ``path`` (never overwrites)."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed text written by :func:`write_csv` with its declared schema."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", spans_lines(spark, path))
        .option("dateFormat", "yyyy-MM-dd")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    fixes = {
        f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixes) if fixes else df


def export_csv_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version folder under ``root``; return its path."""
    _, path = versioned.table(spark, root).new_version_path()
    write_csv(df, path)
    return path


# Text tokens read as missing values, as spreadsheet-style exports write them.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The normalized (trimmed, lower-cased) header of one text file."""
    cols = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    return tuple(c.strip().lower() for c in cols)


def scan_csv(
    spark: SparkSession,
    paths: list[str],
    columns=None,
    infer_types: bool = False,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Read headed text files whose headers may differ in order or case.

    Files are grouped by their normalized header and each group is read in one
    scan, so a file with reordered columns never has its values read into the
    wrong columns. With ``columns`` (name, type) pairs every group is conformed to
    that layout; otherwise types are inferred when ``infer_types`` is set. Tokens
    in ``null_tokens`` become null. ``source_file`` names each row's file.
    """
    from ..operators import conform as cf

    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        groups.setdefault(file_header(spark, p), []).append(p)
    frames = []
    for _, members in sorted(groups.items()):
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", spans_lines(spark, *members))
            .option("inferSchema", infer_types)
            .csv(members)
        )
        df = cf.normalize_headers(df)
        df = df.withColumns(
            {
                f.name: F.when(F.col(f.name).isin(*null_tokens), F.lit(None)).otherwise(F.col(f.name))
                for f in df.schema.fields
                if isinstance(f.dataType, T.StringType)
            }
        )
        if columns is not None:
            df = cf.conform(df, columns)
        frames.append(df.withColumn("source_file", F.input_file_name()))
    return cf.union_sources(frames)
