"""Benchmark items that documents contain, exactly or with few edits.

A text of m characters and one within k edits of it share at least m + 1 - q - k*q of their
q-grams, all near one diagonal (the distance between a gram's places in the two). Shared
grams are counted in overlapping bands of diagonals; bands with enough of them are verified
by an alignment that stays within the band's width.

Documents and items are compared in lower case, with ASCII marks and white space as single
spaces between words, so layout and punctuation don't hide a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

GRAM = 10
SHORT_GRAM, SHORT_ITEM = 6, 20  # length of grams for items below so many letters, of which one edit could break all longer ones
HITS_AT_ONCE = 1 << 22  # places of grams that are counted at a time
EDITS = 0.06  # edits allowed for each character of an item
BLOCK_CHARS = 1 << 24  # characters of items that one pass over the documents looks for
SLOTS = 1 << 20  # of the table that finds a gram's places in items
MIX = np.uint64(0x9E3779B97F4A7C15)
MARKS_TO_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(MARKS_TO_SPACES).split())


def gram_codes(text: bytes, gram: int) -> np.ndarray:
    """A number for each run of ``gram`` bytes: from its first and its last eight, or all of them if they are fewer."""
    if len(text) < gram:
        return np.zeros(0, np.uint64)
    n = len(text) - gram + 1
    eights = np.ndarray((len(text) + 1,), "<u8", text + bytes(8), strides=(1,))
    if gram < 8:
        return (eights[:n] << np.uint64(64 - 8 * gram)) * MIX
    return (eights[:n] * MIX) ^ eights[gram - 8 :][:n]


def slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOTS.bit_length() + 1)).view(np.int64)


def edits_within(item: bytes, text: bytes, diagonal: int, reach: int, most: int) -> int | None:
    """The fewest edits that turn the item into some part of the text, if at most ``most``.

    Only alignments within ``reach`` of the diagonal count; row i of the table holds the cells
    for the item's first i letters on those diagonals.
    """
    first, width = diagonal - reach, 2 * reach + 1
    near = b"\0" * max(0, -first) + text[max(0, first) : first + len(item) + width]
    if item in near:
        return 0
    letters = np.frombuffer(near.ljust(len(item) + width, b"\0"), np.uint8)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        kept = row + (letters[i : i + width] != letter)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + 1)  # without this letter of the item
        row = np.minimum.accumulate(kept - steps) + steps  # with more letters of the text
        if row.min() > most:
            return None
    return int(row.min())


class ItemIndex:
    """The grams of benchmark items, with their places."""

    def __init__(self, items: list[tuple[int, bytes]], gram: int):
        self.items, self.gram = items, gram
        codes = [gram_codes(text, gram) for _, text in items]
        every = np.concatenate([np.zeros(0, np.uint64), *codes])
        slots = slot(every)
        order = np.argsort(slots, kind="stable")
        self.codes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order]
        self.n = np.bincount(slots, minlength=SLOTS)
        self.first = np.cumsum(self.n) - self.n
        self.used = self.n > 0
        self.edits = np.array([int(EDITS * len(text)) for _, text in items], np.int64)
        self.least = np.array([max(1, len(c) - k * gram) for c, k in zip(codes, self.edits)], np.int64)

    def bands(self, text: bytes) -> list[tuple[int, int]]:
        """Items and diagonals around which the text has enough of the item's grams."""
        codes = gram_codes(text, self.gram)
        slots = slot(codes)
        at = np.flatnonzero(self.used[slots])
        if not len(at):
            return []
        total = np.cumsum(self.n[slots[at]])
        pieces = np.split(at, np.searchsorted(total, np.arange(HITS_AT_ONCE, total[-1], HITS_AT_ONCE)))
        parts = [self._count(codes, slots, piece, len(text)) for piece in pieces if len(piece)]
        band, diagonal, count = (np.concatenate(x) for x in zip(*parts))
        bands, first = np.unique(band, return_index=True)
        count = np.bincount(np.searchsorted(bands, band), count, len(bands)).astype(np.int64)
        beside = np.append(np.where(np.diff(bands) == 1, count[1:], 0), 0) if len(bands) else count
        enough = count + beside >= self.least[bands >> 40]
        return sorted(zip((bands[enough] >> 40).tolist(), diagonal[first[enough]].tolist()))

    def _count(self, codes: np.ndarray, slots: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bands that grams at some places of a text hit, a diagonal in each, and how often."""
        n = self.n[slots[at]]
        hits = np.repeat(self.first[slots[at]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        place = np.repeat(at, n)
        same = self.codes[hits] == codes[place]
        hits, place = hits[same], place[same]
        item, diagonal = self.item[hits], place - self.place[hits]
        # An occurrence's diagonals span at most its edits, so two adjacent bands hold them all.
        band = (item << 40) + (diagonal + length + (1 << 20)) // (self.edits[item] + 1)
        bands, first, count = np.unique(band, return_index=True, return_counts=True)
        return bands, diagonal[first], count

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """``item id, place, edits`` of the items that the text contains, each once."""
        best: dict[int, tuple[int, int]] = {}
        for i, diagonal in self.bands(text):
            item_id, item = self.items[i]
            if best.get(item_id, (1, 0))[0] == 0:
                continue  # found without edits, further to the front
            most = int(self.edits[i])
            edits = edits_within(item, text, diagonal, 3 * most + 2, most)
            if edits is not None:
                place = (edits, max(0, diagonal))
                best[item_id] = min(best.get(item_id, place), place)
        return [(i, place, edits) for i, (edits, place) in best.items()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``key, item, near_char, edits`` for every document and benchmark item (column ``text``) found in it.

    ``near_char`` is where in the document's letters the passage was looked for. Items are
    sent to the tasks in blocks of bounded size, one pass over the documents each. Items
    shorter than a gram are looked for as whole words. Null and empty texts contain and are
    contained in nothing; repeated documents are reported each, repeated items once for each
    id, and null ids are kept. Other columns are ignored; an empty table on either side gives
    no rows.
    """
    kinds = f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}, near_char long, edits int"
    id_type = to_arrow_type(benchmark.schema[item].dataType)
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS)
    found = None
    for block in range(max(1, blocks)):
        rows = benchmark.where(F.pmod(F.xxhash64(item, "text"), F.lit(max(1, blocks))) == block).select(item, "text").distinct().collect()
        items = [(r[0], body) for r in rows if (body := plain(r[1]))]

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            indexes = [
                ItemIndex([x for x in items if len(x[1]) >= SHORT_ITEM], GRAM),
                ItemIndex([x for x in items if GRAM <= len(x[1]) < SHORT_ITEM], SHORT_GRAM),
            ]
            short = [x for x in items if len(x[1]) < GRAM]
            for batch in batches:
                out = []
                for i, body in enumerate(map(plain, batch.column(1).to_pylist())):
                    out += [(i, *m) for index in indexes if index.items for m in index.matches(body)]
                    padded = b" " + body + b" "
                    out += [(i, x, padded.index(b" " + w + b" "), 0) for x, w in short if b" " + w + b" " in padded]
                rows, ids, places, edits = zip(*out) if out else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, id_type), pa.array(places, pa.int64()), pa.array(edits, pa.int32())],
                    [key, item, "near_char", "edits"],
                )

        part = docs.select(key, text).mapInArrow(search, kinds)
        found = part if found is None else found.union(part)
    return found
