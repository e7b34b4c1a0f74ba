"""Removal of passages that several documents share, by windows of three consecutive lines.

Every run of three lines is hashed. Where a run occurs more than once in the corpus, all
but its first occurrence (smallest document id, then position) are covered, and lines
under a covered window are removed. Windows overlap, so a long repeated passage is covered
from its first to its last line and the lines around it stay.

Repeated windows and covered documents grow with the corpus, so they are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import stored

WINDOW = 3


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """All rows with their columns, ``text`` without repeated passages, and ``removed_lines``.

    Lines end at a line feed and are compared as they are. A text of fewer than ``window``
    lines has no window and stays whole, as do null and empty texts. Windows of nothing but
    white space are not passages and never removed. Rows equal in key and text count as one
    document and get the same result; a null key comes first in order. A column named
    ``removed_lines`` in the input is replaced.
    """
    docs = docs.drop("removed_lines")
    # Lines are always columns here: a function of lines inside a lambda would be worked out again for each line.
    lines = F.split(F.col(text), "\n", -1)
    shifted = F.arrays_zip(*(F.slice(lines, i, F.greatest(F.size(lines) - (window - 1), F.lit(0))).alias(f"l{i}") for i in range(1, window + 1)))
    windows = F.transform(shifted, lambda w: F.concat_ws("\n", *(w[f"l{i}"] for i in range(1, window + 1))))
    body = F.xxhash64(text)
    occurrences = (
        docs.where(F.size(lines) >= window)
        .select(F.col(key).alias("k"), body.alias("t"), windows.alias("windows"))  # a text is hashed before its rows multiply
        .select("k", "t", F.posexplode("windows").alias("at", "w"))
        .where(F.col("w").rlike(r"\S"))
        .select("k", "t", "at", F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"))
    )
    occurrences = stored(occurrences)
    place = F.struct("k", "t", "at")
    repeated = stored(
        occurrences.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
    )
    later = occurrences.join(repeated.hint("merge"), ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = stored(later.groupBy("k", "t").agg(F.collect_set("at").alias("starts")))
    # Documents travel as lines, which joined again are their text.
    cut = docs.select(*[F.col(c).alias(f"own_{i}") for i, c in enumerate(docs.columns) if c != text], F.col(key).alias("key"), body.alias("body"), lines.alias("lines"))
    joined = cut.join(covered.hint("merge"), F.col("key").eqNullSafe(F.col("k")) & (F.col("body") == F.col("t")), "left")
    changed = F.col("starts").isNotNull()
    under = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), under)
    left = F.when(changed, F.transform(kept, lambda i: F.get("lines", i))).otherwise(F.col("lines"))
    return joined.select(
        *[F.array_join(left, "\n").alias(c) if c == text else F.col(f"own_{i}").alias(c) for i, c in enumerate(docs.columns)],
        F.when(changed, F.size("lines") - F.size(kept)).otherwise(F.lit(0)).cast("long").alias("removed_lines"),
    )
