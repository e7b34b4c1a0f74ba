"""Language of a text by compression: the language whose dictionary shortens it most.

Each language has a dictionary of sample texts. A text is compressed with every dictionary;
where it is in the dictionary's language, more of it is found there. Texts and samples are
reduced to lower-case letters first, so that case, digits and marks don't hide their words.
A long text is compressed in pieces, each with the dictionary: within one piece the text
itself would soon serve as well as any dictionary, and the languages would come out alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS = 60  # texts a language's dictionary is made of
SAMPLE_CHARS = 100_000  # characters of a dictionary
PIECE_BYTES = 1 << 15  # bytes of a text compressed at a time
LEVEL = 6
SURE = 0.1  # the part of a text's size by which the best must be ahead for a score of 1
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case; nothing where no character is a letter."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def packed_size(packer: zstandard.ZstdCompressor, body: bytes) -> int:
    return sum(len(packer.compress(body[at : at + PIECE_BYTES])) for at in range(0, len(body), PIECE_BYTES))


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language, from at most ``SAMPLE_TEXTS`` labelled texts of each.

    The texts are those with the smallest hashes, so that the same rows give the same
    dictionaries; copies of a text count once. The language with the most texts comes first.
    Rows with a null text or language, and texts without letters, are not used.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    place = F.xxhash64("text")
    distinct = known.select("lang", place.alias("place")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = {r.lang: 4 * SAMPLE_TEXTS / r.n for r in distinct.orderBy(F.desc("n"), "lang").collect()}
    if not share:
        return {}
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    near = known.where(F.pmod(place, F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)).distinct()  # a few hundred texts of each
    first = Window.partitionBy("lang").orderBy(F.pmod(place, F.lit(1 << 30)), "text")
    rows = near.withColumn("i", F.row_number().over(first)).where(F.col("i") <= SAMPLE_TEXTS).orderBy("lang", "i")
    samples: dict[str, list[bytes]] = {}
    for row in rows.select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect():
        samples.setdefault(row.lang, []).append(letters(row.text))
    return {k: b" ".join(t[: SAMPLE_CHARS // len(samples[k])] for t in samples[k]) for k in share if k in samples}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """All rows with ``lang_pred`` (string) and ``score`` (0 to 1: how far ahead the best language is).

    A text that is null or has no letter gets ``und`` and score 0, as do all texts where no
    language was learned. Equal sizes go to the language learned from most texts, with score 0. Columns
    of these names in the input are replaced; others, nulls and repeated rows stay as they are.
    """
    docs = docs.drop("lang_pred", "score")

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = {
            k: zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(v, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_dict_id=False)
            for k, v in dictionaries.items()
        }
        for batch in batches:
            found, scores = [], []
            for item in batch.column(text):
                body = letters(item.as_py() or "")
                sizes = sorted(((packed_size(p, body), k) for k, p in packers.items()), key=lambda x: x[0]) if body else []
                found.append(sizes[0][1] if sizes else UNKNOWN)
                ahead = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else float(len(sizes))
                scores.append(min(1.0, ahead / SURE))
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    layout = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(guess, layout)


def accepted(least: float = 0.02) -> Column:
    """Whether a row of ``identify`` has a language and its margin isn't too narrow, for texts of any length."""
    return F.coalesce((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least), F.lit(False))
