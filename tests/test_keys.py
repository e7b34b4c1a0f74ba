"""Gapless keys: the distributed path equals the single-task path under any split."""

from __future__ import annotations

from pyspark.sql import functions as F

from revcycle.operators import keys
from revcycle.sources import tables


def _keys(df, parts=None):
    out = keys.assign_keys(df, ["source_hospital", "transactionid"], "k", num_partitions=parts)
    return {(r.source_hospital, r.transactionid): r.k for r in out.collect()}


def test_keys_do_not_depend_on_the_split(spark, sf_small):
    txn = tables.hospital_transactions(spark, sf_small).select("source_hospital", "transactionid")
    single = _keys(txn)
    assert sorted(single.values()) == list(range(1, len(single) + 1))
    for parts, split in ((3, 1), (7, 5), (16, 2)):
        resplit = txn.repartition(split, F.rand(parts))
        assert _keys(resplit, parts) == single


def test_start_offset_and_ties(spark):
    # Made-up rows: two identical rows must take consecutive keys.
    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", 2), (None, 3)], "name string, v int")
    out = keys.assign_keys(df, ["name", "v"], "k", start=10, num_partitions=3).orderBy("k").collect()
    assert [r.k for r in out] == [10, 11, 12, 13]
    assert [r.name for r in out] == [None, "a", "a", "b"]
