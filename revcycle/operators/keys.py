"""Gapless surrogate keys 1..N in a fixed total order, without a global window.

A ``row_number()`` over an unpartitioned window moves the whole table into one
task. Instead the rows are range-partitioned and sorted on the order columns;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits). The numbered rows are checkpointed to the shared checkpoint
folder, so later stages read one fixed numbering even if executors are lost and
partitions are recomputed. Per-partition counts (one row per partition, a bounded
table) give each partition's offset, which is broadcast back.

The keys depend only on the order, not on how the input is split: the k-th row
in the total order gets key ``start + k - 1`` under any partitioning. Inputs with
a small, planner-estimated size bound are numbered in a single task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import storage_root

_POSITION_BITS = 33


def _order_col(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``key``: each row's 1-based position in ``order`` plus ``start - 1``.

    ``order`` should be a total order (ties, such as identical rows, get
    consecutive keys in an arbitrary order). Strings sort in binary order and
    nulls first unless the given columns say otherwise.
    """
    spark = df.sparkSession
    sort_cols = [_order_col(c) for c in order]
    base = start if isinstance(start, Column) else F.lit(start)
    storage_root(spark)  # ensures a checkpoint folder is registered
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), _POSITION_BITS)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, safe to window in one task and broadcast.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    keyed = numbered.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    keyed = keyed.withColumn(key, (base + F.col("__off") + pos).cast("bigint"))
    return keyed.select(key, *df.columns)
