"""The text operators applied to whole tables, as functions of a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.llm import decontaminate, fingerprints, language_id, line_dedup, lm_score, near_dedup, packing, sharding, url_filter, warc
from revcycle.llm.common import crc_fold, new_folder, stored, text_or_empty

SHINGLE, BITS_APART = 4, 4
SHARDS = 40
SEQUENCE = 2048
WHOLE_SEQUENCE = 1024  # tokens of a sequence that holds whole documents
SPECIAL = {"<|endoftext|>": 50256}  # the byte-level BPE's token beside its ranks
NEIGHBOUR_RADIUS = 3
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def ranks_file() -> str:
    """The byte-level BPE's rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_code_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a byte-level model predicts each document, next to a unigram baseline; a tenth is held out."""
    return lm_score.score_documents(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_benchmark_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of every piece's ids."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), ranks_file(), SEQUENCE, special=SPECIAL)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is blocked or allowed.

    A page's address names the document that was made from it by number, and with it the
    labels: of low quality or toxic.
    """
    pages = table(spark, base_dir, "pages")
    bad = table(spark, base_dir, "labels").select(F.col("doc_id").alias("n"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    named = pages.select("page_id", F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})(?:\.html|/)?(?:[?#]|$)", 1), F.lit("9" * 18)).cast("long").alias("n"))
    return url_filter.judge_urls(pages, named.join(bad, "n").select("page_id", "bad"), BLOCKED, ALLOWED)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's word-shingle fingerprint and its group of near copies."""
    groups = near_dedup.near_duplicate_groups(table(spark, base_dir, "documents"), shingle=SHINGLE, radius=BITS_APART)
    return groups.withColumn("fingerprint", fingerprints.as_hex(F.col("fingerprint")))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    return line_dedup.drop_repeated_lines(table(spark, base_dir, "documents")).select("doc_id", "removed_lines", "text")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of two thirds of the documents."""
    docs = table(spark, base_dir, "documents")
    held_out = crc_fold("doc_id", 3) == 1
    found = language_id.identify(docs.select("doc_id", "text"), language_id.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", language_id.accepted().alias("accepted"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_id, next_text``: each document with the next by id; after the last comes the first.

    Ids are cut into ranges, and each range also gets the first document of the next one, so
    the order is found within ranges.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*(F.lit(e) for e in sorted(set(ends)))) if ends else F.array().cast("array<bigint>")
    ranged = docs.withColumn("range", F.size(F.filter(bounds, lambda e: e < F.col("doc_id"))))
    firsts = stored(ranged.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("first")))  # a document a range
    order = Window.orderBy("range")
    last = Window.orderBy(F.desc("range"))
    before = F.coalesce(F.lag("range").over(order), F.first("range").over(last))
    guests = firsts.select("first.doc_id", "first.text", before.alias("range"), F.lit(True).alias("guest"))
    row = Window.partitionBy("range").orderBy("guest", "doc_id")
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests)
    return both.select("doc_id", "text", F.lead("doc_id").over(row).alias("next_id"), F.lead("text").over(row).alias("next_text"), "guest").where("not guest").drop("guest")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it are those of an edited copy and of the next document.

    The edited copy has its last quarter replaced by the beginning of the next document. For
    every hundredth document, ``near`` counts the documents, itself included, within
    ``NEIGHBOUR_RADIUS`` bits; it is null for the others.
    """
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    pairs = with_next_text(table(spark, base_dir, "documents")).select("doc_id", "next_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    both = pairs.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("text").alias("body")), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("body")))).alias("v"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "kind"]
    prints = fingerprints.fingerprint_texts(both.select(*keys[:-1], "v.kind", "v.body"), keys, "body")
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("fingerprint")))
    rows = stored(prints.groupBy("doc_id", "next_id", "n_chars").agg(F.max(F.when(F.col("kind") == 1, F.col("edited_sha256"))).alias("edited_sha256"), of(0).alias("own"), of(1).alias("edited")))
    following = rows.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    asked = rows.where("doc_id % 100 = 0")
    near = fingerprints.count_near(rows.select(F.col("own").alias("fingerprint")), asked.select(F.col("own").alias("fingerprint")), NEIGHBOUR_RADIUS)
    near = asked.join(near, F.col("own") == F.col("fingerprint")).select("doc_id", "near")
    alike = fingerprints.likeness
    return rows.join(following, "next_id").join(near, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_hex(F.col("own")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited")).alias("edited_fingerprint"),
        alike(F.col("own"), F.col("edited")).alias("near_edited"),
        alike(F.col("own"), F.col("following")).alias("near_next"),
        "near",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as it reads back from the web archive files that it was written to."""
    manifest = warc.write_archive(table(spark, base_dir, "pages"), new_folder(spark, "warc"))
    records = warc.read_archive(manifest)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard of near-equal bytes and its slot there; equal texts share a shard."""
    placed = sharding.shard_documents(table(spark, base_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
