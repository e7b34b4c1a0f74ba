"""Code length of documents under a byte-level model trained by partial matching.

The model predicts a text's bytes one after another from the ``ORDER`` bytes before them,
also across word ends, so the order of words counts. Where a context has not seen the next
byte, the model escapes to the context one byte shorter, at the rate of new bytes there
(method C), and leaves out the bytes that the longer context had seen.

Between words stands a mark that tells the class of their text, so that texts of one language
or kind share their contexts. The class is the most frequent word in a text among the few
that most often lead the training texts; naming it is part of the code length.

The model is a table of grams (context and next byte). Documents are cut into blocks, each
with the distinct grams and words of its texts. These travel as packed arrays, one for each
range of contexts or words: a task sums a range over all blocks, scores it and sends each
block its own part back. No task and no machine holds all of the model or the vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from revcycle.llm.common import crc_fold, stored, text_or_empty

ORDER = 5
BLOCK_BYTES = 16 << 20  # bytes of text after which a new block begins
RANGES = 1 << 12  # of contexts, and as many of words, that are summed apart
TEXTS_AT_ONCE = 1 << 10  # texts that a task turns into numbers at a time
GRAMS_AT_ONCE = 1 << 18  # grams that a task sorts at a time
# Bytes that UTF-8 never has stand before and between words, by the class of the text, and for a word's end as what is predicted.
MARKS = [bytes([b]) for b in (0xC0, 0xC1, 0xF5, 0xF6, 0xF7, 0xF8, 0xF9, 0xFA, 0xFB, 0xFC, 0xFD, 0xFF)]
END = b"\xfe"
PREDICTED = np.array([END[0] if bytes([b]) in MARKS else b for b in range(256)], np.int64)
SYMBOLS = 256 - len(MARKS)  # what may follow a context: UTF-8's bytes and the end mark
SCORES, COUNTS = "<f4", "<i8"  # how grams' scores and words' counts travel
ALPHA = 0.1  # smoothing of the unigram baseline


def marked(text: bytes, leads: list[bytes]) -> bytes:
    """The words of a text, A-Z lower-cased, with its class's mark before each, and two marks as its end."""
    words = text.lower().split()
    counts = Counter(words)
    best = max(range(len(leads)), key=lambda i: (counts[leads[i]], -i), default=0)
    mark = MARKS[best if leads and counts[leads[best]] else len(leads)]
    return mark.join([b"", *words, b"", b""])


def tokens(body: bytes) -> list[bytes]:
    """The words of a marked text and its end (no bytes)."""
    return body.split(body[:1])[1:-1]


def leading_words(texts: DataFrame) -> list[bytes]:
    """The words that are most often a text's most frequent one (column ``item``), one less than marks."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for item in batch.column(0):
                counts = Counter(item.as_py().lower().split())
                top = max(counts.values(), default=0)
                found.append(min((w for w, n in counts.items() if n == top), default=None))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["word"])

    counts = texts.select("item").mapInArrow(lead, "word binary").where("word is not null").groupBy("word").count()
    return [bytes(r.word) for r in counts.orderBy(F.desc("count"), "word").limit(len(MARKS) - 1).collect()]


def grams_of(bodies: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams of marked texts as numbers, and the place in ``bodies`` of each one's text, some at a time.

    A gram is a byte after the ``ORDER`` bytes before it; its number has these bytes from high
    to low. Before a text stand marks only.
    """
    letters = np.frombuffer(b"".join(b[:1] * (ORDER - 1) + b for b in bodies), np.uint8)
    of = np.repeat(np.arange(len(bodies)), [len(b) + ORDER - 1 for b in bodies])
    for at in range(0, len(letters) - ORDER, GRAMS_AT_ONCE):
        part = letters[at : at + GRAMS_AT_ONCE + ORDER]
        codes = PREDICTED[part[ORDER:]]
        for back in range(1, ORDER + 1):
            codes |= part[ORDER - back : -back].astype(np.int64) << (8 * back)
        ends = of[at + ORDER : at + len(part)]
        inside = of[at : at + len(codes)] == ends
        yield codes[inside], ends[inside]


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal numbers begins, and its length."""
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return first, np.diff(np.append(first, len(ordered)))


class Block:
    """The distinct words and grams of some texts, with how often those that are not held out have them."""

    def __init__(self):
        self.size = 0
        self.learned: Counter[bytes] = Counter()
        self.held_out: set[bytes] = set()
        self.classes: Counter[int] = Counter()  # texts that are not held out, by their mark
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, bodies: list[bytes], held_out: np.ndarray) -> None:
        for body, out in zip(bodies, held_out):
            (self.held_out if out else self.learned).update(tokens(body))
            self.size += len(body)
            if not out:
                self.classes[body[0]] += 1
        for codes, of in grams_of(bodies):
            both = codes << 1 | held_out[of]
            both.sort()
            first, n = runs(both)
            self.parts.append((both[first] >> 1, np.where(both[first] & 1, 0, n)))
            if sum(len(g) for g, _ in self.parts[1:]) > max(len(self.parts[0][0]), GRAMS_AT_ONCE):
                self.parts = [self.grams()]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        codes, n = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(codes, kind="stable")
        first, _ = runs(codes[order])
        return codes[order][first], np.add.reduceat(n[order], first)

    def words(self) -> tuple[list[bytes], np.ndarray]:
        found = [*self.learned, *(self.held_out - self.learned.keys())]
        return found, np.array([self.learned[w] for w in found], np.int64)

    def packed(self) -> Iterator[tuple[int, bytes]]:
        """The block's grams and words by range, the words' ranges after the grams'. Contexts with the same last two bytes share a range."""
        codes, n = self.grams()
        of = ((codes >> 8 & 0xFFFF) * 40503 & 0xFFFF) % RANGES
        order = np.argsort(of, kind="stable")
        for part in np.split(order, runs(of[order])[0][1:]):
            yield int(of[part[0]]), pack(np.diff(codes[part], prepend=0).tobytes(), n[part])
        words, n = self.words()
        by_range = defaultdict(list)
        for i, word in enumerate(words):
            by_range[zlib.crc32(word) % RANGES].append(i)
        for number, part in by_range.items():
            yield RANGES + number, pack(b"\n".join(words[i] for i in part), n[part])


def pack(items: bytes, n: np.ndarray) -> bytes:
    return zstandard.compress(n.astype("<u8").tobytes() + items + len(n).to_bytes(8, "little"))


def unpack(packed: bytes) -> tuple[bytes, np.ndarray]:
    """The items that were packed, and their numbers."""
    body = zstandard.decompress(packed)
    size = 8 * int.from_bytes(body[-8:], "little")
    return body[size:-8], np.frombuffer(body[:size], "<u8").astype(np.int64)


def cut_into_blocks(texts: DataFrame, leads: list[bytes]) -> DataFrame:
    """Texts (``key, held_out, item``) as blocks with their distinct words and grams.

    A block's texts hold ``key, held_out, body`` (marked and compressed). Other rows hold
    a ``range`` with its ``packed`` items, or a ``pair`` (a context of one byte and the next byte; from 65,536
    on, a class mark) and ``n``, how often texts that are not held out have it.
    """
    kind = to_arrow_type(texts.schema["key"].dataType)
    fields = {"block": pa.int64(), "key": kind, "held_out": pa.bool_(), "body": pa.binary(), "range": pa.int32(), "packed": pa.binary(), "pair": pa.int32(), "n": pa.int64()}
    layout = pa.schema(fields.items())

    def table(number: int, size: int, **columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
        columns["block"] = np.full(size, number)
        return pa.RecordBatch.from_arrays([pa.array(columns[f], t) if f in columns else pa.nulls(size, t) for f, t in fields.items()], schema=layout)

    def contents(number: int, block: Block) -> Iterator[pa.RecordBatch]:
        if block.size:
            codes, n = block.grams()
            pairs = np.bincount(codes & 0xFFFF, n, 1 << 16).astype(np.int64)
            seen = np.flatnonzero(pairs)
            yield table(number, len(seen), pair=seen, n=pairs[seen])
            yield table(number, len(block.classes), pair=[(1 << 16) + m for m in block.classes], n=list(block.classes.values()))
            ranges, packed = zip(*block.packed())
            yield table(number, len(ranges), range=ranges, packed=packed)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, packer = TaskContext.get().partitionId() << 32, Block(), zstandard.ZstdCompressor()
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            bodies = [marked(item, leads) for item in batch.column("item").to_pylist()]
            block.add(bodies, batch.column("held_out").to_numpy(zero_copy_only=False))
            yield table(number, len(batch), key=batch.column("key"), held_out=batch.column("held_out"), body=[packer.compress(b) for b in bodies])
            if block.size >= BLOCK_BYTES:
                yield from contents(number, block)
                number, block = number + 1, Block()
        yield from contents(number, block)

    return stored(texts.mapInArrow(blocks, from_arrow_schema(layout)))


class ByteTrie:
    """Counts of next bytes by context, and their log10 probabilities with escapes and exclusion."""

    def __init__(self, counts: dict[bytes, dict[int, int]]):
        self.counts = counts
        self.after: dict[bytes, tuple[int, int]] = {}

    def log10(self, gram: bytes) -> float:
        context, symbol = gram[:-1], gram[-1]
        seen = self.counts.get(context, {})
        total, kinds, p = sum(seen.values()), len(seen), 0.0
        while symbol not in seen:
            if total + kinds:
                p += math.log10(kinds / (total + kinds)) if kinds else 0.0
            if not context:
                return p - math.log10(SYMBOLS - len(seen))
            total, kinds = self._left(context, seen)
            context = context[1:]
            seen = self.counts.get(context, {})
        return p + math.log10(seen[symbol] / (total + kinds))

    def _left(self, context: bytes, seen: dict[int, int]) -> tuple[int, int]:
        """Count and kinds of the next shorter context's bytes that ``context`` has not seen."""
        if context not in self.after:
            shorter = self.counts.get(context[1:], {})
            self.after[context] = sum(shorter.values()) - sum(shorter[s] for s in seen), len(shorter) - len(seen)
        return self.after[context]


def known_items(ranges: DataFrame, common: dict[bytes, dict[int, int]]) -> DataFrame:
    """What is known of each block's items: ``block, range, packed, values`` and, once for each range of words, ``total, kinds``.

    Values are the log10 probabilities of grams' last bytes after the others, or how often
    words were seen in training. ``common`` has the counts after contexts of one byte or none;
    longer contexts stay together with all that they escape to but these.
    """

    def learn(rows: pa.Table) -> pa.Table:
        items, numbers = zip(*map(unpack, rows["packed"].to_pylist()))
        n, total, kinds = np.concatenate(numbers), 0, 0
        if rows["range"][0].as_py() < RANGES:
            codes, place = np.unique(np.concatenate([np.frombuffer(i, np.int64).cumsum() for i in items]), return_inverse=True)
            sums = np.bincount(place, n).astype(np.int64)
            trie = defaultdict(lambda: defaultdict(int))
            grams = [code.to_bytes(ORDER + 1, "big") for code in codes.tolist()]
            for gram, count in zip(grams, sums.tolist()):
                if count:
                    for start in range(len(gram) - 2):
                        trie[gram[start:-1]][gram[-1]] += count
            model = ByteTrie(dict(trie) | common)
            values = np.array([model.log10(g) for g in grams])[place]
        else:
            words = pa.array([w for i in items for w in i.split(b"\n")], pa.binary()).dictionary_encode()
            place = words.indices.to_numpy()
            sums = np.bincount(place, n)
            total, kinds = int(sums.sum()), int((sums > 0).sum())
            values = sums[place]
        kind = SCORES if rows["range"][0].as_py() < RANGES else COUNTS
        parts = [v.astype(kind).tobytes() for v in np.split(values, np.cumsum([len(x) for x in numbers])[:-1])]
        once = [[x] + [0] * (len(rows) - 1) for x in (total, kinds)]
        return pa.Table.from_arrays([rows["block"], rows["range"], rows["packed"], pa.array(parts, pa.binary()), *map(pa.array, once)], ["block", "range", "packed", "values", "total", "kinds"])

    return stored(ranges.groupBy("range").applyInArrow(learn, "block long, range int, packed binary, values binary, total long, kinds long"))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Score every text; learn from the documents that are not held out.

    Held out are rows whose CRC-32 of the key as text is divisible by ``folds`` (null: not
    held out). Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    tokens with the text's end, those seen in training, all training tokens, and the log10
    probability of the text under a smoothed count of whole tokens and under the byte model.
    Null counts as the empty text, which is its end alone. Repeated rows are learned from
    and scored each; other columns are ignored; an empty table gives an empty table.
    """
    out = F.coalesce(crc_fold(key, folds) == 0, F.lit(False))
    texts = docs.select(F.col(key).alias("key"), out.alias("held_out"), text_or_empty(text).cast("binary").alias("item"))
    blocks = cut_into_blocks(texts, leading_words(texts.where("not held_out")))
    pairs = {r.pair: r.n for r in blocks.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).collect()}  # at most 65,792
    common: dict[bytes, dict[int, int]] = {b"": {}}
    for pair, n in pairs.items():
        if pair < 1 << 16:
            common.setdefault(bytes([pair >> 8]), {})[pair & 0xFF] = n
            common[b""][pair & 0xFF] = common[b""].get(pair & 0xFF, 0) + n
    known = known_items(blocks.where("range is not null").select("block", "range", "packed"), common)
    n_all, kinds = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    least = n_all + ALPHA * (kinds + 1)
    n_texts = {m: pairs.get((1 << 16) + m[0], 0) for m in MARKS}
    naming = {m: math.log10((n + ALPHA) / (sum(n_texts.values()) + ALPHA * len(MARKS))) for m, n in n_texts.items()}

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        unseen, base, own = math.log10(ALPHA / least), {}, []
        for number, packed, values in zip(*(known[c].to_pylist() for c in ("range", "packed", "values"))):
            items, values = unpack(packed)[0], np.frombuffer(values, SCORES if number < RANGES else COUNTS)
            if number < RANGES:
                own.append((np.frombuffer(items, np.int64).cumsum(), values))
            else:
                base.update(zip(items.split(b"\n"), np.where(values > 0, np.log10((values + ALPHA) / least), unseen).tolist()))
        grams, scores = (np.concatenate(x) for x in zip(*own))
        order = np.argsort(grams)
        grams, scores = grams[order], scores[order].astype(float)
        unpacker, sums = zstandard.ZstdDecompressor(), []
        for at in range(0, len(rows), TEXTS_AT_ONCE):
            bodies = [unpacker.decompress(b) for b in rows["body"].slice(at, TEXTS_AT_ONCE).to_pylist()]
            total = np.array([naming[b[:1]] for b in bodies])
            for codes, of in grams_of(bodies):
                both = codes.view(np.uint64) << np.uint64(16) | of.view(np.uint64)
                both.sort()
                codes = (both >> np.uint64(16)).view(np.int64)
                first, n = runs(codes)
                each = np.repeat(scores[np.searchsorted(grams, codes[first])], n)
                total += np.bincount((both & np.uint64(0xFFFF)).view(np.int64), each, len(bodies))
            for body, value in zip(bodies, total):
                own = list(map(base.__getitem__, tokens(body)))
                sums.append((len(own), len(own) - own.count(unseen), n_all, sum(own), value))
        return pa.Table.from_arrays([rows["key"], rows["held_out"], *map(pa.array, zip(*sums))], names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    layout = f"`{key}` {docs.schema[key].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    rows = blocks.where("body is not null").select("block", "key", "held_out", "body")
    return rows.groupBy("block").cogroup(known.select("block", "range", "packed", "values").groupBy("block")).applyInArrow(score, layout)
