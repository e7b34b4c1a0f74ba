"""Rows of another label that score almost as high as an anchor's positives.

Scores are inner products. With one more component, which makes all candidates equally long,
they depend only on the angle between anchor and candidate, so a ball of candidates bounds
the scores inside it. The candidates of each label are dealt into shards of bounded size,
and each shard becomes a cover tree: a node's children lie within half its radius of their
centres, which are at least that far apart, and rows without near company stay in the node.

A search goes down all trees level by level and leaves out nodes whose bounds miss the
window of scores that is asked for. Of what remains, each query takes the most promising
node first and ends when no other can hold a better row. Rows are compared exactly.

Anchors go to the trees in blocks of bounded size, so neither side has to fit a machine.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.common import stored
from revcycle.operators.joins import broadcast_if_small

SHARD_ROWS = 1 << 13  # about so many rows become one tree
COMPANY = 64  # rows of a child node at least
TOGETHER = 1 << 9  # queries that go down a tree at a time
BLOCK_QUERIES = 1 << 13  # queries that are sent to all trees at a time
EXACT = 2.0**52  # whole numbers below are exact in floating point
NONE = -(2**63)


def matrix(vectors: pa.Array | pd.Series, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows of equal length; missing components are 0."""
    lists = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors.tolist()
    rows = np.zeros((len(lists), max(map(len, lists), default=0) if width is None else width), np.int64)
    for row, numbers in zip(rows, lists):
        row[: len(numbers)] = numbers[: len(row)]
    return rows


def part_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down; no step is larger than the score."""
    return scores // 100 * percent + scores % 100 * percent // 100


class CoverTree:
    """Vectors of whole numbers in nodes, parents first; a node's own rows are those from ``start`` to ``end``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that the smaller id comes first among equal scores
        ids, vectors = ids[order], vectors[order]
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max())) or 1.0
        unit = np.column_stack([vectors, np.sqrt(squares.max() - squares)]) / self.norm
        self.parents, centres, reach, own = [], [], [], []
        waiting = [(-1, np.arange(len(ids)), np.pi)]
        for parent, rows, radius in waiting:
            centre = unit[rows].mean(axis=0)
            centre /= np.linalg.norm(centre) or 1.0
            reach.append(float(np.arccos(np.clip(unit[rows] @ centre, -1, 1)).max()))
            centres.append(centre)
            radius = min(radius, reach[-1]) / 2
            alone = []
            while len(rows) >= COMPANY and radius > 1e-6:
                near = unit[rows[:COMPANY]] @ unit[rows].T >= np.cos(radius)
                grouped = np.flatnonzero(near.sum(axis=1) >= COMPANY)
                first = int(grouped[0]) if len(grouped) else COMPANY
                alone.append(rows[:first])
                if len(grouped):
                    near = near[first].copy()
                    near[:first] = False
                    waiting.append((len(own), rows[near], radius))
                    rows = rows[~near]
                rows = rows[first:]
            own.append(np.sort(np.concatenate([*alone, rows])))
            self.parents.append(parent)
        self.centres, self.reach = np.array(centres), np.array(reach)
        self.end = np.cumsum([len(rows) for rows in own])
        self.start = self.end - [len(rows) for rows in own]
        self.ids, self.vectors = ids[np.concatenate(own)], vectors[np.concatenate(own)]

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that a query can have in a node, for all queries and nodes."""
        angle = np.arccos(np.clip(queries @ self.centres[:, :-1].T / np.maximum(norms, 1e-9)[:, None], -1, 1))
        size = (norms * self.norm)[:, None]
        slack = size * 1e-6 + 1e-3
        return size * np.cos(np.minimum(angle + self.reach, np.pi)) - slack, size * np.cos(np.maximum(angle - self.reach, 0)) + slack

    def best(self, queries: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best ``k`` rows that score from ``low`` to ``high`` and don't have its ``own`` id."""
        norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        kind = float if norms.max(initial=0) * self.norm < EXACT else np.int64
        table, asked = self.vectors.astype(kind), queries.astype(kind)
        least, most = self.bounds(queries.astype(float), norms)
        reached = (most >= low[:, None]) & (least <= high[:, None])
        for node, parent in enumerate(self.parents[1:], 1):
            reached[:, node] &= reached[:, parent]
        most[~reached] = -np.inf
        scores, ids = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        while len(active):
            nodes = most[active].argmax(axis=1)
            promise = most[active, nodes]
            going = (promise > -np.inf) & (promise >= scores[active, -1])
            active, nodes = active[going], nodes[going]
            for node in np.unique(nodes):
                asking, rows = active[nodes == node], slice(self.start[node], self.end[node])
                most[asking, node] = -np.inf
                found = asked[asking] @ table[rows].T
                fits = (found >= low[asking, None]) & (found <= high[asking, None]) & (self.ids[rows] != own[asking, None])
                found[~fits] = NONE
                for _ in range(min(k, found.shape[1])):
                    top = found.argmax(axis=1)[:, None]
                    some = np.take_along_axis(found, top, axis=1).astype(np.int64)
                    np.put_along_axis(found, top, NONE, axis=1)
                    both = np.hstack([scores[asking], some]), np.hstack([ids[asking], self.ids[rows][top]])
                    order = np.lexsort((both[1], ~both[0]), axis=1)[:, :k]
                    scores[asking], ids[asking] = (np.take_along_axis(x, order, axis=1) for x in both)
        return scores, ids


def whole_numbers(rows: DataFrame, anchor: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id, label, vector, anchor`` of the rows that can take part; components are ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return rows.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), numbers.alias("vector"), anchor.alias("anchor"))


def build_trees(rows: DataFrame) -> DataFrame:
    """``label, tree`` for shards of the stored ``rows``; a label has as many as its rows need."""
    kind = rows.schema["label"].dataType.simpleString()

    def build(part: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(part["id"].to_numpy(), matrix(part["vector"]))
        return pd.DataFrame({"label": part["label"][:1], "tree": [pickle.dumps(tree)]})

    numbered = rows.select("id", "label", "vector", F.monotonically_increasing_id().alias("place"))
    sizes = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards")))
    dealt = numbered.join(broadcast_if_small(sizes), "label").withColumn("shard", F.pmod(F.xxhash64("place"), "shards"))
    return stored(dealt.groupBy("label", "shard").applyInPandas(build, f"label {kind}, tree binary"))


def search(trees: DataFrame, queries: DataFrame, k: int, same_label: bool, percent: tuple[int, int] | None = None) -> DataFrame:
    """The best ``k`` rows for each query, of its own label or of all others.

    The stored ``queries`` have ``id, label, vector`` and other columns. Returns them without label and
    vector, with ``rank`` (from 1), ``found`` and ``score``. With ``percent``, only scores in this range of the query's
    column ``positive_score`` count.
    """
    names = [c for c in queries.columns if c not in ("label", "vector")]
    layout = queries.select(F.lit(0).alias("query"), *names, F.lit(0).cast("long").alias("found"), F.lit(0).cast("long").alias("score")).schema
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    numbered = queries.withColumn("block", F.monotonically_increasing_id() % blocks)
    result = None
    for block in range(blocks):
        asked = numbered.where(F.col("block") == block).drop("block").toArrow().combine_chunks()

        def descend(batches: Iterator[pa.RecordBatch], asked: pa.Table = asked) -> Iterator[pa.RecordBatch]:
            for label, body in ((row["label"], row["tree"]) for batch in batches for row in batch.to_pylist()):
                tree = pickle.loads(body)
                same = pc.equal(asked["label"], pa.scalar(label, asked["label"].type)).to_numpy()
                chosen = np.flatnonzero(same == same_label)
                for at in range(0, len(chosen), TOGETHER):
                    rows = chosen[at : at + TOGETHER]
                    part = asked.take(pa.array(rows)).combine_chunks()
                    low, high = np.full(len(rows), NONE + 1), np.full(len(rows), np.iinfo(np.int64).max)
                    if percent:
                        positive = part["positive_score"].to_numpy()
                        low, high = -part_of(-positive, percent[0]), part_of(positive, percent[1])
                    vectors = matrix(pa.concat_arrays(part["vector"].chunks), tree.vectors.shape[1])
                    scores, ids = tree.best(vectors, part["id"].to_numpy(), low, high, k)
                    of, place = np.nonzero(scores != NONE)
                    own = part.take(pa.array(of)).combine_chunks()
                    columns = [pa.array(rows[of].astype(np.int32)), *(own[c] for c in names), pa.array(ids[of, place]), pa.array(scores[of, place])]
                    yield from pa.Table.from_arrays(columns, ["query", *names, "found", "score"]).to_batches()

        order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
        best = trees.mapInArrow(descend, layout).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = stored(best.drop("query"))
        result = best if result is None else result.union(best)
    return result


def mine(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows where ``anchor`` holds. A row's score is the inner product of its and
    the anchor's components, each ``floor(scale * x)``. Positives are the best-scoring other rows of
    the anchor's label; a positive's negatives are the best of other labels whose scores
    are within ``percent`` of its own. The smaller id comes first among equal scores.

    Rows with a null key, label, vector or component, or a component that isn't finite,
    take no part. Shorter vectors have zeros at their end. Repeated rows count each, but an id is one
    anchor (the least of its rows), and rows with its id are none of its positives. Other
    columns are ignored, and an empty table gives no rows.
    """
    rows = stored(whole_numbers(rows, anchor, key, label, vector, scale))
    trees = build_trees(rows)
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("id", "row.label", "row.vector"))
    found = search(trees, anchors, positives, same_label=True)
    pairs = found.select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    found = search(trees, stored(anchors.join(pairs, "id")), negatives, same_label=False, percent=percent)
    return found.select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
