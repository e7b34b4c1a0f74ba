"""Near-duplicate documents by SimHash over word shingles, linked with BK-trees.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.
Two texts are linked when their fingerprints differ in few bits; documents that chains of
links join form one group.

BK-trees over all fingerprints would be searched almost whole (distances between unlike
texts crowd around 32 bits), so each tree holds one shard: fingerprints that agree on a
choice of bit blocks. Every pair within the radius agrees on at least one choice. Trees are
built where Spark's shuffle brings a shard's fingerprints together; nothing is broadcast,
as the number of fingerprints has no bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import stored
from revcycle.llm.components import connected_components
from revcycle.llm.fingerprints import table_keys

SEED = 42
BLOCKS = 6
TREE_SIZE = 2048  # fingerprints in one tree; larger shards are searched part against part
SHARD_ROWS = 50_000  # rows of many small shards that one task call handles together
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big", signed=True)


def shingle_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key, fingerprint`` (a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")


class BKTree:
    """Fingerprints by their Hamming distance to the parent; searched for many at once."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.root = self._grow(np.arange(len(values)))

    def _grow(self, members: np.ndarray) -> tuple[int, dict]:
        node, rest = int(members[0]), members[1:]
        apart = np.bitwise_count(self.values[rest] ^ self.values[node])
        return node, {int(d): self._grow(rest[apart == d]) for d in np.unique(apart)}

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node that any query is near to: the node and those queries' positions."""
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            (node, children), asked = todo.pop()
            apart = np.bitwise_count(queries[asked] ^ self.values[node]).astype(np.int16)
            if len(found := asked[apart <= radius]):
                yield node, found
            for edge, child in children.items():
                if len(onward := asked[np.abs(apart - edge) <= radius]):
                    todo.append((child, onward))


def spanning_links(values: np.ndarray, part: np.ndarray, cross: bool, radius: int) -> list[tuple[int, int]]:
    """Links that join what the radius joins, without the redundant ones (positions in ``values``).

    ``cross``: the values are two parts, and only links between them are wanted here.
    """
    group = np.arange(len(values))
    of_tree, of_queries = (np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min())) if cross else (group, group)
    links = []
    if not len(of_tree) or not len(of_queries):
        return links
    for node, found in BKTree(values[of_tree]).near(values[of_queries], radius):
        node = of_tree[node]
        for other in np.unique(group[of_queries[found]]):
            if other != group[node]:
                links.append((int(node), int(other)))
                group[group == other] = group[node]
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between ids of distinct ``fingerprint, id`` rows, enough to join all within the radius."""
    keys = fingerprints.withColumn("slot", F.explode(table_keys(F.col("fingerprint"), radius, max(BLOCKS, radius + 2))))
    keys = stored(keys.select("slot.table", "slot.bits", "fingerprint", "id"))
    sizes = keys.groupBy("table", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.struct(F.least("part", q).alias("p"), F.greatest("part", q).alias("q")))
    rows = keys.join(stored(sizes), ["table", "bits"]).withColumn("parts", parts).withColumn("part", own).withColumn("pair", F.explode(others))
    shards = max(1, keys.count() // SHARD_ROWS)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, _, p, q), shard in rows.groupby(["table", "bits", "p", "q"], sort=False):
            ids = shard["id"].to_numpy()
            values = shard["fingerprint"].to_numpy().view(np.uint64)
            found += [(ids[a], ids[b]) for a, b in spanning_links(values, shard["part"].to_numpy(), p != q, radius)]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    rows = rows.select("table", "bits", "pair.p", "pair.q", "part", "fingerprint", "id")
    shard = F.pmod(F.xxhash64("table", "bits", "p", "q"), F.lit(shards))
    return rows.groupBy(shard).applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` of every row.

    ``key`` is an integer id. The component is the smallest id that links reach, the row's own
    included; links join fingerprints that differ in at most ``radius`` bits. A text of fewer
    words than a shingle is one shingle; null, empty and white texts have fingerprint 0 and are
    linked like any others. Repeated rows are copies of each other. Rows with a null key are in
    the component of their fingerprint's other rows (null if there are none). Other columns are
    ignored, and an empty table gives an empty table.
    """
    prints = stored(shingle_fingerprints(docs, key, text, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("id")).where("id is not null"))
    joined = connected_components(fingerprint_links(distinct, radius))
    component = distinct.join(joined, distinct.id == joined.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(stored(component), "fingerprint", "left").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id names their group; rows with a null id stay."""
    kept = groups.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, F.col(key) == F.col("_kept"), "left").where(F.col("_kept").isNotNull() | F.col(key).isNull()).drop("_kept")
