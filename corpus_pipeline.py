"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the tables; its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import decontaminate, language_id, line_dedup, near_dedup, packing
from revcycle.llm.common import new_folder
from revcycle.llm.queries import BITS_APART, SEQUENCE, SHINGLE, SPECIAL, ranks_file, table


def in_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents whose text is in one of the labelled languages."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs))
    return found.where(language_id.accepted()).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, each without the passages that earlier ones have; those left without a text go."""
    left = line_dedup.drop_repeated_lines(docs)
    changed = F.col("removed_lines") > 0
    kept = left.where(~changed | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_dedup.near_duplicate_groups(docs, shingle=SHINGLE, radius=BITS_APART)
    return near_dedup.keep_one_of_each(docs, groups)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = decontaminate.find_benchmark_items(docs, table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of documents that fill the training sequences."""
    return packing.pack_documents(docs, ranks_file(), SEQUENCE, special=SPECIAL)


STAGES = [
    ("language", in_known_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
