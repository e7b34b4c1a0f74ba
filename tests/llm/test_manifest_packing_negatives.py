"""The hash tree, packing of whole documents and hard negatives against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcycle.llm import hard_negatives, merkle

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from its level up."""
    beside, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, under in enumerate(leaves):
            first = i - i % 3
            for leaf in under:
                beside[leaf] += [n for j, n in enumerate(nodes[first : first + 3], first) if j != i]
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        leaves = [sum(leaves[i : i + 3], []) for i in range(0, len(leaves), 3)]
    return nodes[0], beside


def manifest(df):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    return merkle.build_manifest(df.withColumn("leaf", leaf))


# Parts of 2,200 rows (more than one block of leaves, twice), four, two and one; null and empty names and repeated rows.
ROWS = [(i, f"é{i}", "big") for i in range(2200)] + [(i, None, None) for i in range(4)] + [(5, "", ""), (5, "", ""), (None, "x", "one")]


def test_manifest_equals_brute_force(spark):
    rows = manifest(spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumns({"tree": F.lit("t"), "at": F.lit(1), "root": F.lit("r")}))
    checked = rows.select("*", merkle.root_from(F.col("leaf"), F.col("proof")).alias("again"), merkle.proof_digest(F.col("proof")).alias("digest")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = defaultdict(list)
    for doc_id, text, source in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        parts[source].append((doc_id, sha(field(doc_id), field(text))))
    order = sorted(parts, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([leaf for _, leaf in parts[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    want = [(i, leaf, trees[s][0], root, sha(*own, *top)) for s, top in zip(order, above) for (i, leaf), own in zip(parts[s], trees[s][1])]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, r.digest)) for r in checked)
    assert all(r.again == root and r.tree == "t" for r in checked)


def test_blocks_of_blocks_give_the_same_tree(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "x", "big" if i else None) for i in range(30)], "doc_id long, text string, source string")
    want = {tuple(r) for r in manifest(rows).select("doc_id", "subroot", "root", merkle.proof_digest(F.col("proof"))).collect()}
    monkeypatch.setattr(merkle, "LEVELS", 1)  # 29 rows then take four rounds
    assert {tuple(r) for r in manifest(rows).select("doc_id", "subroot", "root", merkle.proof_digest(F.col("proof"))).collect()} == want


def test_changed_rows_do_not_give_the_root(spark):
    rows = manifest(spark.createDataFrame([(1, "a", "s"), (2, "b", "s"), (3, "c", "t")], "doc_id long, text string, source string"))
    other = merkle.leaf_digest(F.col("doc_id"), F.lit("b"))
    assert {r.doc_id for r in rows.where(merkle.root_from(other, F.col("proof")) == F.col("root")).collect()} == {2}


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    one = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    assert manifest(one.limit(0)).count() == 0
    row = manifest(one).first()
    assert row.root == row.subroot == row.leaf and row.proof == []


def sequences_of(runs, room: int) -> dict[int, int]:
    """The tokens of each sequence, after a check that pieces follow each other without gaps or overlaps."""
    pieces, ranks = defaultdict(list), defaultdict(list)
    for size, rank, n, first, offset in runs:
        ranks[size] += range(rank, rank + n)
        for i in range(n):
            pieces[first + i].append((offset, size))
    assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
    for own in pieces.values():
        own.sort()
        assert [at for at, _ in own] == [sum(size for _, size in own[:i]) for i in range(len(own))]
    sizes = {s: sum(size for _, size in own) for s, own in pieces.items()}
    assert max(sizes.values(), default=0) <= room
    return sizes


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, own, a in usable:
        if anchor % 5 == 0:
            scored = sorted((-int(a @ v), i, label) for i, label, v in usable)
            for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
                fits = [s for s in scored if s[2] != own and -50 * p <= -100 * s[0] <= -95 * p]
                found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:3], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(6, 8))
    vectors = [*(centres[i % 6] + 0.05 * pick.normal(size=8) for i in range(400)), *pick.normal(size=(200, 8)) * 3, *[np.ones(8)] * 80]
    rows = [(i, v.tolist(), int(pick.integers(3))) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1005, [1.0] * 8, None), (1010, [1.0] * 7 + [None], 1), (1015, [1.0] * 7 + [float("nan")], 1), (1020, [1.0] * 7 + [float("-inf")], 1), (None, [1.0] * 8, 1), (1025, [0.0] * 8, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumns({"id": F.lit("x"), "tree": F.lit("y")})
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows + odd)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_beyond_exact_floating_point(spark):
    rows = [(0, [2.0**22, 1.0], 1), (1, [2.0**22, 0.0], 1), (2, [2.0**22 * 0.75, 3.0], 2), (3, [2.0**22 * 0.75, 2.0], 2)]
    found = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0)
    assert [(r.rank, r.negative_id) for r in found.orderBy("rank").collect()] == [(1, 2), (2, 3)]


def test_trees_keep_rows_within_their_bounds():
    pick = np.random.default_rng(1)
    vectors = np.repeat(pick.integers(-300, 300, size=(20, 6)), 100, axis=0) + pick.integers(-4, 5, size=(2000, 6))
    tree = hard_negatives.CoverTree(np.arange(2000), vectors)
    assert len(tree.parents) > 10 and sorted(tree.ids) == list(range(2000))
    queries = pick.integers(-300, 300, size=(30, 6))
    low, high = tree.bounds(queries.astype(float), np.linalg.norm(queries, axis=1))
    for node, (start, end) in enumerate(zip(tree.start, tree.end)):
        scores = queries @ tree.vectors[start:end].T
        assert (scores >= low[:, node, None]).all() and (scores <= high[:, node, None]).all()
