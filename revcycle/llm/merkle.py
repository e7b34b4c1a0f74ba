"""A tree of hashes over a table's rows, so that any row can be checked against one root.

Each row is a leaf. The leaves of a part (say, a source) stand in order of their key, and every
``FANOUT`` neighbours become one node, up to one node for the part; the parts' nodes give the
root in the same way. A row's proof is what stands beside it on every level: with it, the root
can be computed from the row alone.

A level is worked out by spreading the children of each parent over ``FANOUT`` columns.
Together they hash to the parent; without a row's own column they are its siblings. Neighbours
are brought together in blocks of ``FANOUT ** LEVELS`` leaves, so one shuffle and one sort serve
``LEVELS`` levels, no block is larger, and the next round has one row for each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.common import stored
from revcycle.operators.joins import broadcast_if_small
from revcycle.operators.keys import assign_keys

FANOUT = 3
LEVELS = 6  # worked out after each shuffle
BESIDE = "array<struct<before string, after string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat_ws("", *values), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with a proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's level up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """The rows with ``at``, their place from 0 in their tree, and ``n``, the rows of that tree."""
    placed = assign_keys(rows, [tree, *order], "at")
    trees = stored(placed.groupBy(F.col(tree).alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("n")))
    joined = placed.join(broadcast_if_small(trees), F.col(tree) == F.col("of"))
    return joined.select(*rows.columns, (F.col("at") - F.col("first")).alias("at"), "n")


def climb(nodes: DataFrame, largest: int) -> DataFrame:
    """Rows ``tree, at, n, node`` and others, with ``top`` (their tree's root) and ``proof`` up to it.

    ``largest`` is the highest ``n``. A tree of one node has that as its root.
    """
    size = FANOUT**LEVELS
    digits = [f"digit_{i}" for i in range(LEVELS)]
    at = F.col("at")
    rows = nodes.withColumn("block", F.floor(at / size).cast("long")).withColumn("inside", F.pmod(at, F.lit(size)))
    rows = rows.withColumns({d: F.floor(F.col("inside") / FANOUT**i) % FANOUT for i, d in enumerate(digits)})
    rows = rows.withColumn("top", F.col("node")).withColumn("proof", F.array().cast(BESIDE)).withColumn("left", F.col("n"))
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", *reversed(digits))
    slots = [f"slot_{i}" for i in range(FANOUT)]
    for i, own in enumerate(digits):
        parent = Window.partitionBy("tree", "block", *reversed(digits[i + 1 :]))
        rows = rows.withColumns({s: F.max(F.when(F.col(own) == k, F.col("top"))).over(parent) for k, s in enumerate(slots)})
        beside = F.struct(
            F.concat_ws("", *(F.when(F.col(own) > k, F.col(s)) for k, s in enumerate(slots))).alias("before"),
            F.concat_ws("", *(F.when(F.col(own) < k, F.col(s)) for k, s in enumerate(slots))).alias("after"),
        )
        more = F.col("left") > 1
        rows = rows.withColumns(
            {
                "proof": F.when(more, F.array_append("proof", beside)).otherwise(F.col("proof")),
                "top": F.when(more, digest(*map(F.col, slots))).otherwise(F.col("top")),
                "left": F.ceil(F.col("left") / FANOUT),
            }
        )
    kept = [c for c in nodes.columns if c not in ("at", "n", "node")]
    if largest <= size:
        return rows.select(*kept, "node", "top", "proof")
    rows = stored(rows.select(*kept, "node", "block", "inside", "left", "top", "proof"))
    blocks = rows.where("inside = 0").select("tree", F.col("block").alias("at"), F.col("left").alias("n"), F.col("top").alias("node"))
    above = stored(climb(blocks.withColumn("of", F.col("at")), -(-largest // size)))
    # These rows may be blocks themselves and have an ``of`` of their own.
    above = above.select(F.col("tree").alias("tree_above"), F.col("of").alias("block_above"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    joined = rows.join(broadcast_if_small(above), (F.col("tree") == F.col("tree_above")) & (F.col("block") == F.col("block_above")))
    return joined.select(*kept, "node", F.col("root").alias("top"), F.concat("proof", "rest").alias("proof"))


def build_manifest(leaves: DataFrame, key: str = "doc_id", part: str = "source", leaf: str = "leaf") -> DataFrame:
    """The rows with ``subroot`` (of their part), ``root`` (of all) and ``proof`` (siblings from the leaf to the root).

    ``leaf`` holds each row's digest (see ``leaf_digest``). Parts stand in order of their
    UTF-8 bytes, null first; leaves in order of their key, null first, and of their digests where
    keys repeat, so repeated rows are leaves each. Other columns stay; those named like results
    are replaced. An empty table gives an empty table.
    """
    others = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # A name that sorts like the part, with null before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*others).alias("row"))
    rows = stored(numbered(rows, "tree", ["key", "node"]))
    largest = rows.agg(F.max("n")).first()[0] or 0
    inner = stored(climb(rows.drop("key"), largest))
    parts = inner.groupBy("tree").agg(F.min("top").alias("node")).select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node")
    parts = stored(numbered(parts, "tree", ["part"]))
    outer = stored(climb(parts, parts.count()))
    outer = outer.select("part", F.col("top").alias("root"), F.col("proof").alias("rest"))
    joined = inner.join(broadcast_if_small(outer), F.col("tree") == F.col("part"))
    return joined.select("row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))
