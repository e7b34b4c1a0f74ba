"""Latest-record claims table kept current from a stream of landed claim rows.

Each micro-batch is reduced to one winner per claim key (a partial aggregate)
and appended to a changelog; the table is the latest-record merge over the
changelog. The merge is associative, commutative and idempotent, so rows in any
order or batching, and batches replayed after a restart, give the same table as
one batch merge of every row. Progress is recorded in the checkpoint folder, so
a restart resumes after the last committed batch. Once enough batches have
accumulated, the changelog is compacted into a base of one winner per key, so a
long-running stream's reads do not grow with its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.cleaning import clean_claims
from ..operators.latest import LATEST_CLAIM_COLUMNS, latest_raw_claims
from .sinks import Changelog

RAW_CLAIMS = schemas.struct_of(schemas.CLAIM_COLUMNS).add("source_hospital", "string")

# Batches appended since the last compaction that trigger the next one.
COMPACT_AFTER_BATCHES = 32


def start(
    claim_rows: DataFrame,
    target_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_after: int | None = COMPACT_AFTER_BATCHES,
):
    """Start the upsert stream; returns the running query.

    With ``compact_after`` set, a batch that leaves at least that many batches
    outside the base compacts the changelog before the next batch starts.
    """
    spark = claim_rows.sparkSession
    log = Changelog(spark, f"{target_root}/changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(latest_raw_claims(batch), batch_id)
        if compact_after and log.pending_batches() >= compact_after:
            log.compact(latest_raw_claims, RAW_CLAIMS)

    writer = claim_rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def compact(spark: SparkSession, target_root: str) -> str | None:
    """Fold the claims changelog into a new base of one winner per claim key."""
    return Changelog(spark, f"{target_root}/changes").compact(latest_raw_claims, RAW_CLAIMS)


def read(spark: SparkSession, target_root: str) -> DataFrame:
    """The claims table: latest record per key, in cleaned form."""
    log = Changelog(spark, f"{target_root}/changes")
    winners = latest_raw_claims(log.read(RAW_CLAIMS))
    return clean_claims(winners).select(*LATEST_CLAIM_COLUMNS)
