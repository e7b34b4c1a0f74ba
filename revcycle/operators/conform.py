"""Conforming operators: header normalization, renames, declared layouts, unions.

Each is a narrow transformation (no shuffle). They fix the layout of a source
before any job reads values from it, so every later step can address columns by
their normalized names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A source lacks columns that a job requires."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source}: missing required columns {', '.join(missing)}")
        self.source = source
        self.missing = list(missing)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; inner spaces stay."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename through an alias map; columns not in the map pass through."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Names in ``required`` that the frame lacks, in the given order."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Iterable[str], source: str = "input") -> DataFrame:
    """Return the frame unchanged, or raise naming the required columns it lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def conform(
    df: DataFrame,
    columns: Sequence[tuple[str, T.DataType]],
    keep_extra: bool = False,
) -> DataFrame:
    """Project onto a declared layout: declared order and types, absent columns null.

    With ``keep_extra`` the source's other columns follow the declared ones.
    """
    have = set(df.columns)
    declared = [name for name, _ in columns]
    cols: list[Column] = [
        (F.col(name).cast(dtype) if name in have else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns
    ]
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def tag_source(df: DataFrame, name: str, column: str = "source_hospital") -> DataFrame:
    """Add a constant column naming the row's source."""
    return df.withColumn(column, F.lit(name))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of same-named columns (names compared after normalizing)."""
    seen: set[str] = set()
    keep: list[int] = []
    for i, name in enumerate(df.columns):
        key = name.strip().lower()
        if key not in seen:
            seen.add(key)
            keep.append(i)
    positional = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*positional)
    return renamed.select(*[F.col(positional[i]).alias(df.columns[i]) for i in keep])


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping repeats and null-filling absent columns."""
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def filter_date_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive range on a date column, applied only when both bounds are given."""
    if start is None or end is None:
        return df
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls with defaults; empty text is not null and stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
