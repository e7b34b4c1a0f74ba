"""Claims that payers haven't answered in time, from streams of claims and remittances.

The remittances are the clock: a claim is overdue once one dated after its due date has arrived
and none for the claim was dated up to it. Remittances arrive in order of their dates. Claims may
run ahead of them or behind, so whichever comes first waits for the other.

Each batch is grouped by claim with what still waits from earlier ones. That settles claims
or leaves them waiting, together with answers to claims that haven't arrived. What waits is kept
beside the stream's checkpoint, a folder for each batch, so a restart goes on from the last batch
that was finished.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents
from ..sources import versioned
from .sinks import Changelog

DAYS_TO_ANSWER = 90
DAYS_TO_WAIT = 730  # how long an answer waits for its claim, by the due dates of claims that arrive
OVERDUE = "submission_id bigint, source_hospital string, payer_id string, billed_amount decimal(18,2), due_date date"
EVENTS = f"{OVERDUE}, answered date"
CLAIM = [c.split()[0] for c in OVERDUE.split(", ")][1:]
_SEEN = "_SEEN"  # the latest dates up to a batch; written last, so a folder that has it is whole


def events(claims: DataFrame, remittances: DataFrame, days: int = DAYS_TO_ANSWER) -> DataFrame:
    """Claims with their due dates and the dates of answers, as one stream."""
    sent = claims.select("submission_id", "source_hospital", "payer_id", cents("billed_amount").alias("billed_amount"), F.date_add("submitted_date", days).alias("due_date"))
    return sent.unionByName(remittances.select("submission_id", F.col("remittance_date").alias("answered")), allowMissingColumns=True)


def settle(rows: DataFrame, last_answer: dt.date | None, last_due: dt.date | None) -> DataFrame:
    """One row for each claim that is overdue or waits, and for each answer without a claim; ``overdue`` tells them apart."""
    claim = F.when(F.col("due_date").isNotNull(), F.struct(*CLAIM))
    each = rows.groupBy("submission_id").agg(F.max(claim).alias("claim"), F.min("answered").alias("answered"))
    each = each.select("submission_id", "claim.*", "answered")
    due, answered = F.col("due_date"), F.col("answered")
    in_time = F.coalesce(answered <= due, F.lit(False))
    overdue = F.coalesce(due < F.lit(last_answer).cast("date"), F.lit(False))
    expired = F.coalesce(F.date_add(answered, DAYS_TO_WAIT) < F.lit(last_due).cast("date"), F.lit(False))
    return each.where(F.when(due.isNull(), ~expired).otherwise(~in_time)).withColumn("overdue", overdue)


class Waiting:
    """What waits after each batch, in folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def before(self, batch_id: int) -> tuple[DataFrame | None, dict[str, str]]:
        """The rows that waited when this batch came, and the latest dates seen until then."""
        names = [n for n in versioned.list_dirs(self.spark, self.root) if n < f"batch={batch_id:012d}"]
        for folder in (f"{self.root}/{n}" for n in reversed(names)):
            if versioned.path_exists(self.spark, f"{folder}/{_SEEN}"):
                return self._part(folder, False), json.loads(versioned.read_text_file(self.spark, f"{folder}/{_SEEN}"))
        return None, {}

    def _part(self, folder: str, overdue: bool) -> DataFrame:
        rows = self.spark.read.schema(f"{EVENTS}, overdue boolean").parquet(folder)
        return rows.where(F.col("overdue") == overdue).drop("overdue")

    def follow(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Take a batch in and return the claims that are overdue with it."""
        rows, seen = self.before(batch_id)
        new = batch.agg(F.max("answered").cast("string").alias("answered"), F.max("due_date").cast("string").alias("due_date")).first()
        seen = {c: max(filter(None, (new[c], seen.get(c))), default=None) for c in ("answered", "due_date")}
        dates = (day and dt.date.fromisoformat(day) for day in seen.values())
        folder = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        settle(batch if rows is None else batch.unionByName(rows), *dates).write.partitionBy("overdue").parquet(folder)
        versioned.write_text_file(self.spark, f"{folder}/{_SEEN}", json.dumps(seen))
        return self._part(folder, True).drop("answered")


def start(claims: DataFrame, remittances: DataFrame, target: str, checkpoint: str, days: int = DAYS_TO_ANSWER):
    """Report overdue claims to ``target`` as they become so; ends when all that has arrived is done."""
    log = Changelog(claims.sparkSession, target)
    waiting = Waiting(claims.sparkSession, f"{checkpoint}/waiting")
    writer = events(claims, remittances, days).writeStream.foreachBatch(lambda batch, batch_id: log.append(waiting.follow(batch, batch_id), batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read(spark: SparkSession, target: str) -> DataFrame:
    """The overdue claims reported so far; a batch that was written twice counts once."""
    schema = spark.createDataFrame([], OVERDUE).schema
    return Changelog(spark, target).read(schema).dropDuplicates(["submission_id"])
