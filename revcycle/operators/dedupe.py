"""Row selection per key: latest record, distinct rows, repeated rows.

Per-key selection is written as an aggregate of ``max(struct(rank..., payload...))``
rather than a ``row_number`` window. The aggregate is partially evaluated on the
map side, so a key that holds a large share of the rows is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank_alias(i: int) -> str:
    return f"__rank{i}"


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column],
    smallest: bool = False,
) -> DataFrame:
    """One row per key: the row greatest (or smallest) by ``rank``, then by every
    other column in frame order, nulls lowest. Returns the frame's own columns.

    Exact repeated rows are interchangeable, so the result is deterministic for any
    partitioning or row order.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[r.alias(_rank_alias(i)) for i, r in enumerate(rank)],
        *[F.col(c) for c in payload],
    )
    agg = F.min(packed) if smallest else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping compares nulls as equal, so rows differing only in where they hold
    nulls are told apart while identical rows with nulls are grouped.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
