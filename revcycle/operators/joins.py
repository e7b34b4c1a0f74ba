"""Join helpers: size-checked broadcasts and dimension key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimized plan (no job is run)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the planner's size estimate is within ``limit``.

    A side estimated larger is left to the planner: a shuffle join, which adaptive
    execution may still turn into a broadcast once the real size is known.
    """
    size = estimated_size_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key: str,
    out: str | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Attach ``dim[key]`` to each fact row by equality of the ``on`` column pairs.

    A left join: unmatched fact rows stay, with a null key. The dimension must be
    unique on its side of ``on``, so the fact's row count is unchanged.
    """
    out = out or key
    right = dim.select(*[F.col(d).alias(f"__d{i}") for i, (_, d) in enumerate(on)], F.col(key).alias(out))
    if broadcast:
        right = broadcast_if_small(right)
    cond = None
    for i, (f, _) in enumerate(on):
        c = fact[f] == right[f"__d{i}"]
        cond = c if cond is None else cond & c
    joined = fact.join(right, cond, "left")
    return joined.drop(*[f"__d{i}" for i in range(len(on))])
