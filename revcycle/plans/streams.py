"""Streaming and incremental jobs over the raw hospital tables.

Targets and checkpoints live in the input's warehouse, so a second run resumes
from the recorded progress instead of starting over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables
from ..streaming import claims_latest, daily_revenue, incremental, overdue
from ..streaming import sources as stream_sources
from .staging import warehouse_for

INCREMENTAL_FIRST = dt.date(2023, 2, 1)
INCREMENTAL_LAST = dt.date(2025, 7, 1)


def _roots(spark, base_dir, name):
    root = warehouse_for(spark, base_dir).root
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def stream_claims_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-record claims table kept current from the landed claim files as a stream."""
    target, checkpoint = _roots(spark, base_dir, "claims_latest_stream")
    query = claims_latest.start(stream_sources.claim_stream(spark, base_dir), target, checkpoint)
    query.awaitTermination()
    return claims_latest.read(spark, target)


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue per hospital and paid date from the transactions as a stream."""
    target, checkpoint = _roots(spark, base_dir, "daily_revenue_stream")
    query = daily_revenue.start_totals(stream_sources.transaction_stream(spark, base_dir), target, checkpoint)
    query.awaitTermination()
    return daily_revenue.read_totals(spark, target)


def stream_overdue_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims that their payers didn't answer within 90 days, reported as that becomes clear."""
    target, checkpoint = _roots(spark, base_dir, "overdue_claims_stream")
    streams = [stream_sources.table_stream(spark, base_dir, name) for name in ("claim_submissions", "remittances")]
    overdue.start(*streams, target, checkpoint).awaitTermination()
    return overdue.read(spark, target)


STREAM_OVERDUE_CLAIMS_SQL = """WITH c AS (SELECT *, CAST(submitted_date + 90 AS DATE) AS due FROM claim_submissions)
SELECT submission_id, source_hospital, payer_id, CAST(billed_amount AS DECIMAL(18,2)) AS billed_amount, due AS due_date FROM c
WHERE due < (SELECT max(remittance_date) FROM remittances)
  AND NOT EXISTS (SELECT 1 FROM remittances r WHERE r.submission_id = c.submission_id AND r.remittance_date <= due)"""


def incremental_transaction_load(
    spark: SparkSession,
    base_dir: str,
    cutoffs: list[dt.date] | None = None,
) -> DataFrame:
    """Load transactions run by run on modification-date cut-offs, upserting by key."""
    cuts = cutoffs or incremental.monthly_cutoffs(INCREMENTAL_FIRST, INCREMENTAL_LAST)
    root, _ = _roots(spark, base_dir, "transactions_incremental")
    table = incremental.IncrementalTable(spark, root)

    def read_rows():
        # The plain conformed union: each run's cut-off range is pushed into the scans.
        return tables.hospital_transactions(spark, base_dir)

    table.run(read_rows, cuts)
    return table.read()
