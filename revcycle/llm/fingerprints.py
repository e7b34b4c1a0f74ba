"""SimHash fingerprints of documents and a search for all fingerprints within a Hamming radius.

Each distinct word of a text votes with its length on the 64 bits of its hash, so long
and therefore rare words decide and a long text's frequent words do not drown them. A
bit is set where more than half of the votes are for it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import stored

BITS = 64
SPACE = r"[ \t-\r]+"
PAIR = 0x100000001  # bits i and i + 32 of a hash, counted in the halves of one long


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, fingerprint``: the fingerprint as a long; 0 for a text without words or null.

    ``keys`` name one text; null keys are keys like others, and rows that repeat a key and
    its text get the fingerprint once. A text's votes sum to at most its length, which Spark
    keeps below 2^31, so two 32-bit counters fit one long.
    """
    words = F.explode_outer(F.array_distinct(F.split(F.col(text), SPACE)))
    votes = texts.select(*keys, words.alias("w")).select(
        *keys, F.xxhash64("w").alias("h"), F.coalesce(F.length("w"), F.lit(0)).cast("long").alias("weight")
    )
    pairs = [F.sum((F.shiftrightunsigned("h", i).bitwiseAND(F.lit(PAIR))) * F.col("weight")).alias(f"p{i}") for i in range(32)]
    summed = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *pairs)
    low = [F.col(f"p{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(32)]
    high = [F.shiftrightunsigned(f"p{i}", 32) for i in range(32)]
    bits = [F.when(2 * v > F.col("all"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i, v in enumerate(low + high)]
    return summed.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def table_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The keys of the permuted tables that hold a fingerprint.

    The bits are cut into ``blocks`` blocks. Two fingerprints that differ in at most
    ``radius`` bits agree on ``blocks - radius`` blocks at least, so one table for each
    choice of that many blocks, keyed by their bits, brings every such pair together.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    chosen = [sum(masks[i] for i in c) for c in combinations(range(blocks), blocks - radius)]
    return F.array(*(F.struct(F.lit(t).alias("table"), fingerprint.bitwiseAND(F.lit(signed(m))).alias("bits")) for t, m in enumerate(chosen)))


def count_near(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """For each distinct fingerprint of ``queries``, how many rows of ``fingerprints`` lie within the radius.

    Returns ``fingerprint, near``. Equal fingerprints are counted first and looked up once,
    so a large group of copies is one entry of each table.
    """
    entries = stored(fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")))
    keyed = lambda df, name: df.withColumn("slot", F.explode(table_keys(F.col("fingerprint"), radius, blocks))).select(
        F.col("slot.table").alias("table"), F.col("slot.bits").alias("bits"), F.col("fingerprint").alias(name), *[c for c in df.columns if c == "n"]
    )
    wanted = stored(queries.select("fingerprint").distinct())
    met = keyed(wanted, "query").join(keyed(entries, "entry"), ["table", "bits"])
    near = met.where(F.bit_count(F.col("query").bitwiseXOR(F.col("entry"))) <= radius)
    once = near.groupBy("query", "entry").agg(F.first("n").alias("n"))
    return once.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("near"))
