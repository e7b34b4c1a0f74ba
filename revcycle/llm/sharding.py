"""Contiguous shards of near-equal size whose groups of equal texts stay whole.

The groups are laid in a fixed order (by the hash of their text) on a line as long as
the sum of their sizes. The smallest capacity with which a greedy walk covers the line
in the wanted number of shards is found by binary search, and the line is cut there.

Spark computes every size, position and slot. The search itself needs only where groups
end, and only near the cuts: it starts from at most ``CELLS`` summary cells and asks
Spark for finer ones where the answer still depends on them, so it stays exact while the
driver never holds more than a fixed number of positions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.common import stored, text_key, text_or_empty

CELLS = 1 << 15  # summary cells asked for at a time
BUCKETS = 1 << 12  # ranges of text hashes within which positions are summed
SALTS = 256  # parts of a group, so that no task holds all copies of one text
ROW_BYTES = 16  # what a row weighs beside its text


class GroupEnds:
    """Known ends of groups on the line, and between which of them others may lie."""

    def __init__(self, groups: DataFrame, total: int):
        self.groups, self.total = groups, total
        self.ends = [0]
        self.open: dict[int, int] = {}  # known end -> next known end, where others lie between
        self.learn([(0, total)])

    def learn(self, spans: list[tuple[int, int]]) -> None:
        """Ask Spark for the ends within the spans, at most about ``CELLS`` cells of them."""
        width = max(1, -(-sum(b - a for a, b in spans) // CELLS))
        inside = reduce(or_, (F.col("ends_at").between(a, b) for a, b in spans))
        cells = (
            self.groups.where(inside)
            .groupBy(F.expr(f"ends_at div {width}"))
            .agg(F.min("ends_at"), F.max("ends_at"), F.count_distinct("ends_at"))
            .collect()
        )
        self.open = {a: b for a, b in self.open.items() if not any(x <= a and b <= y for x, y in spans)}
        self.open |= {low: high for _, low, high, n in cells if n > 2}
        self.ends = sorted({*self.ends, *(end for _, low, high, _ in cells for end in (low, high))})

    def reach(self, limit: int, hopeful: bool) -> int:
        """The last group end up to ``limit``; the limit itself if one may lie there and ``hopeful``."""
        last = self.ends[bisect_right(self.ends, limit) - 1]
        return limit if hopeful and limit < self.open.get(last, 0) else last

    def walk(self, start: int, capacity: int, hopeful: bool = False) -> list[int]:
        """Greedy cuts after ``start``; they end early where no group end is in reach."""
        cuts = []
        while start < self.total and (end := self.reach(start + capacity, hopeful)) > start:
            cuts.append(start := end)
        return cuts

    def fits(self, start: int, capacity: int, shards: int, hopeful: bool = False) -> bool:
        cuts = self.walk(start, capacity, hopeful)
        return [start, *cuts][-1] == self.total and len(cuts) <= shards

    def smallest(self, shards: int, low: int, hopeful: bool) -> int:
        high = self.total
        while low < high:
            middle = (low + high) // 2
            if self.fits(0, middle, shards, hopeful):
                high = middle
            else:
                low = middle + 1
        return low

    def capacity(self, shards: int, largest: int) -> int:
        """The smallest capacity that covers all groups with ``shards`` shards."""
        low = max(largest, -(-self.total // shards))
        while True:
            low = self.smallest(shards, low, hopeful=True)
            high = self.smallest(shards, low, hopeful=False)
            if low == high:
                return low
            near, far = [0, *self.walk(0, low)], self.walk(0, high, hopeful=True)
            spans = []
            for i, end in enumerate(far, 1):
                start = near[min(i, len(near) - 1)]
                if met := [(a, b) for a, b in self.open.items() if a <= end and start <= b]:
                    spans.append((min(a for a, _ in met), max(b for _, b in met)))
            self.learn(spans)

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """Ends of the shards: near equal shares of what is left, none above the capacity."""
        start, found = 0, []
        for left in range(shards - 1, -1, -1):
            if start == self.total:
                break
            furthest = self.reach(start + capacity, hopeful=False)
            share = start + (self.total - start) // (left + 1)
            even = self.ends[bisect_left(self.ends, share)]
            start = even if even < furthest and self.fits(even, capacity, left) else furthest
            found.append(start)
        return found


def shard_documents(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard and a slot in it: ``key, size, text_crc32, shard, slot``.

    A row weighs its text's UTF-8 bytes plus 16. Rows with equal texts share a shard
    (null counts as the empty text); a group larger than an equal share fills a shard
    of its own. Slots count from 0 without gaps. Rows with equal or null keys are rows
    like any others, other columns are ignored, and an empty table gives an empty table.
    """
    body = text_or_empty(text)
    h1, h2 = text_key(body)
    rows = stored(
        docs.select(
            F.col(key),
            (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            h1.alias("h1"),
            h2.alias("h2"),
            F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt"),
        )
    )
    parts = rows.groupBy("h1", "h2", "salt").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    parts = parts.withColumn("bucket", F.shiftrightunsigned("h1", 64 - BUCKETS.bit_length() + 1))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("bucket")
        .agg(F.sum("bytes").alias("b"), F.sum("n").alias("m"))
        .select(
            "bucket",
            F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("m").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    by_group = Window.partitionBy("bucket").orderBy("h1", "h2")
    by_part = Window.partitionBy("bucket").orderBy("h1", "h2", "salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        parts.join(F.broadcast(offsets), "bucket").select(  # at most BUCKETS rows
            "h1",
            "h2",
            "salt",
            (F.col("bytes_before") + F.sum("bytes").over(by_group)).alias("ends_at"),
            (F.col("rows_before") + F.coalesce(F.sum("n").over(by_part), F.lit(0))).alias("first_row"),
            F.sum("bytes").over(Window.partitionBy("bucket", "h1", "h2")).alias("group_bytes"),
        )
    )
    total, largest = placed.agg(F.max("ends_at"), F.max("group_bytes")).first()
    cuts = []
    if total:
        ends = GroupEnds(placed, total)
        cuts = ends.cuts(shards, ends.capacity(shards, largest))
    shard = reduce(add, ((F.col("ends_at") > F.lit(c)).cast("int") for c in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard)
    starts = placed.groupBy("shard").agg(F.min("first_row").alias("shard_row"))  # one row a shard
    within = Window.partitionBy("h1", "h2", "salt").orderBy(key)
    return (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(placed, ["h1", "h2", "salt"])
        .join(F.broadcast(starts), "shard")
        .select(
            key,
            "size",
            "text_crc32",
            "shard",
            (F.col("first_row") + F.col("rank") - F.col("shard_row")).alias("slot"),
        )
    )
