"""Training sequences of fixed length by concatenating all documents' tokens and cutting.

The first pass tokenizes each document once and stores its ids with a running position in
its block. The blocks' totals then give each block its offset in the stream of all tokens,
and the second pass cuts every document where a sequence ends. Only the last sequence is
not full, so padding is below one sequence for the whole corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.common import stored, text_or_empty

DOCUMENT_END = 1
ID_BYTES = 4
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 1 << 20  # pieces whose ids a task remembers
WHITE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")  # too long for the split pattern


class PieceIds(dict):
    """Ids of text pieces as little-endian 32-bit numbers, encoded when first asked for.

    A piece runs from a space to the next; no token reaches over its ends. The exception is a
    space with white space on both sides, whose piece has no ids (None) by itself. Names of
    the tokens in ``special`` end what is before them and stand for their ids.
    """

    def __init__(self, ranks_file: str, special: dict[str, int]):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = {name: np.array([i], "<u4").tobytes() for name, i in special.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def whole(self, text: str) -> bytes:
        """The ids of a text encoded at once. Very long white runs are one piece, but for a last character before a word."""
        ids, at = [], 0
        for run in WHITE_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()])
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        tied = piece[:1] == " " and (piece == " " or piece[1].isspace())
        ids = self[piece] = None if tied else self.whole(piece)
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text. Names of special tokens that weren't given are ordinary text."""
        if any(name in text for name in self.special):
            return b"".join(self.special.get(part) or self.whole(part) for part in self.names.split(text))
        pieces = text.replace(" ", "\0 ").split("\0")
        ids = list(map(self.__getitem__, pieces))
        return self.whole(text) if "\0" in text or None in ids else b"".join(ids)


def tokenized(docs: DataFrame, ranks_file: str, key: str, text: str, special: dict[str, int]) -> DataFrame:
    """Every row's ids with the document end, its block of the stream and its position there."""
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, position, tokenizer = TaskContext.get().partitionId(), 0, PieceIds(ranks_file, special)
        end = np.array([DOCUMENT_END], "<u4").tobytes()
        for batch in batches:
            ids = [tokenizer.encode(t.as_py()) + end for t in batch.column(1)]
            lengths = np.array([len(i) // ID_BYTES for i in ids], np.int64)
            positions = position + np.cumsum(lengths) - lengths
            position += int(lengths.sum())
            columns = [batch.column(0), pa.array(np.full(len(ids), block, np.int32)), pa.array(positions), pa.array(lengths), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [key, "block", "position", "doc_tokens", "ids"])

    return docs.select(key, text_or_empty(text)).mapInArrow(encode, f"`{key}` {kind}, block int, position long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, key: str = "doc_id", text: str = "text", special: dict[str, int] | None = None) -> DataFrame:
    """The pieces of documents that make up sequences of ``length`` tokens.

    Returns ``key, start, length, doc_tokens, sequence_id, offset, ids``: where the piece
    begins in its document and in its sequence, its ids as little-endian 32-bit numbers, and
    the document's ids with its end. Every id lies in exactly one piece. Where a text has a name
    of ``special``, the id given for it stands there; without, such names are ordinary text. Null and empty texts
    are their end alone. Repeated rows and null keys are packed like others, other columns are
    ignored, and an empty table gives no pieces.
    """
    rows = stored(tokenized(docs, ranks_file, key, text, special or {}))
    # One short row for each task of the first pass, so it fits wherever their states do.
    totals = rows.groupBy("block").agg(F.sum("doc_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("block", F.coalesce(before, F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(offsets), "block").withColumn("at", F.col("before") + F.col("position"))
    last = F.col("at") + F.col("doc_tokens") - 1
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length), F.floor(last / length))))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * length)
    pieces = cut.withColumn("start", begin - F.col("at")).withColumn("length", end - begin).withColumn("offset", begin - F.col("sequence_id") * length)
    ids = F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int"))
    return pieces.select(key, "start", "length", "doc_tokens", "sequence_id", "offset", ids.alias("ids"))
