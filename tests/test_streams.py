"""Streaming and incremental loads: equal to their batch definitions under any batching."""

from __future__ import annotations

import datetime as dt
import decimal
import shutil

import pytest
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.plans import claims_reports, streams
from revcycle.sources import tables
from revcycle.streaming import claims_latest, daily_revenue, incremental
from revcycle.streaming import sources as stream_sources
from revcycle.streaming.sinks import Changelog

from .conftest import assert_same_rows, duck_for, rows_of

DAILY_SQL = """WITH t AS (
  SELECT 'hospital_a' AS source_hospital, PaidDate, PaidAmount FROM hospital_a_transactions
  UNION ALL SELECT 'hospital_b', PaidDate, PaidAmount FROM hospital_b_transactions)
SELECT source_hospital, PaidDate AS paid_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(PaidAmount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS paid_revenue
FROM t WHERE PaidDate IS NOT NULL GROUP BY 1, 2"""


def _bag(df):
    return sorted(rows_of(df), key=str)


def _land_in_pieces(spark, df, folder, pieces, seed):
    """Write ``df``'s rows, shuffled, as ``pieces`` files written one after another."""
    shuffled = df.withColumn("__r", F.rand(seed))
    parts = shuffled.randomSplit([1.0] * pieces, seed=seed)
    for i, part in enumerate(parts):
        part.drop("__r").coalesce(1).write.parquet(f"{folder}/piece={i:03d}")
    return [f"{folder}/piece={i:03d}" for i in range(pieces)]


def test_claims_stream_equals_batch_upsert(spark, tables_dir):
    got = streams.stream_claims_latest(spark, tables_dir)
    want = duck_for(tables_dir).execute(claims_reports.UPSERT_LATEST_CLAIMS_SQL).fetchall()
    assert_same_rows(got, want)


def test_claim_files_under_new_names_join_the_stream(spark, sf_small, tmp_path):
    for name in ("hospital_a_claims", "hospital_b_claims"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = streams.stream_claims_latest(spark, str(tmp_path)).count()
    late = tables.read_table(spark, sf_small, "hospital_a_claims").limit(3).withColumn("ClaimID", F.concat(F.lit("NEW"), F.monotonically_increasing_id()))
    late.write.parquet(str(tmp_path / "hospital_a_claims_2025.parquet"))
    assert streams.stream_claims_latest(spark, str(tmp_path)).count() == before + 3


@pytest.mark.parametrize("compact_after", [None, 2])
def test_claims_stream_any_batching_and_restart(spark, sf_small, tmp_path, compact_after):
    raw_a = tables.read_table(spark, sf_small, "hospital_a_claims")
    raw_b = tables.read_table(spark, sf_small, "hospital_b_claims")
    land_a, land_b = tmp_path / "land_a", tmp_path / "land_b"
    # First half of the pieces arrive, the stream stops; the rest arrive and it restarts.
    pieces_a = _land_in_pieces(spark, raw_a, str(tmp_path / "stage_a"), 4, 1)
    pieces_b = _land_in_pieces(spark, raw_b, str(tmp_path / "stage_b"), 4, 2)

    def arrive(pieces, land, idx):
        for i in idx:
            spark.read.parquet(pieces[i]).coalesce(1).write.parquet(f"{land}/arrival={i:03d}")

    arrive(pieces_a, land_a, [0, 1])
    arrive(pieces_b, land_b, [0])
    paths = {"hospital_a": f"{land_a}/*", "hospital_b": f"{land_b}/*"}
    layouts = {"hospital_a": raw_a.schema, "hospital_b": raw_b.schema}
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")

    def run():
        s = stream_sources.hospital_stream(spark, paths, layouts, schemas.CLAIM_COLUMNS, 1)
        claims_latest.start(s, target, ckpt, compact_after=compact_after).awaitTermination()

    run()
    arrive(pieces_a, land_a, [2, 3])
    arrive(pieces_b, land_b, [1, 2, 3])
    run()
    run()  # nothing new: no visible effect
    want = claims_reports.upsert_latest_claims(spark, sf_small, str(tmp_path / "batch"))
    assert _bag(claims_latest.read(spark, target)) == _bag(want)


def test_claims_changelog_compaction(spark, sf_small, tmp_path):
    from revcycle.operators.latest import latest_raw_claims

    raw = tables.hospital_claims(spark, sf_small)
    parts = raw.randomSplit([1.0] * 5, seed=11)
    target = str(tmp_path / "target")
    log = Changelog(spark, f"{target}/changes")
    for i, part in enumerate(parts[:3]):
        log.append(latest_raw_claims(part), i)
    assert log.pending_batches() == 3
    assert claims_latest.compact(spark, target) is not None
    assert log.pending_batches() == 0
    assert claims_latest.compact(spark, target) is None  # nothing new to fold
    for i, part in enumerate(parts[3:], start=3):
        log.append(latest_raw_claims(part), i)
    log.append(latest_raw_claims(parts[0]), 0)  # a replay of a batch already in the base
    assert log.pending_batches() == 3
    claims_latest.compact(spark, target)  # a second base, built on the first
    log.append(latest_raw_claims(parts[4]), 4)  # a replay after compaction
    assert log.pending_batches() == 1
    want = claims_reports.upsert_latest_claims(spark, sf_small, str(tmp_path / "batch"))
    assert _bag(claims_latest.read(spark, target)) == _bag(want)


def test_daily_revenue_stream(spark, tables_dir):
    got = streams.stream_daily_revenue(spark, tables_dir)
    assert_same_rows(got, duck_for(tables_dir).execute(DAILY_SQL).fetchall())


@pytest.mark.parametrize("start", [daily_revenue.start_totals, daily_revenue.start_finalized])
def test_daily_streams_keep_their_state_in_few_parts(spark, sf_small, tmp_path, start):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        start(stream_sources.transaction_stream(spark, sf_small), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([part for part in (tmp_path / "ck" / "state" / "0").iterdir() if part.name.isdigit()]) == 8


def test_daily_totals_go_on_from_state_in_more_parts(spark, sf_small, tmp_path, monkeypatch):
    txn = tables.read_table(spark, sf_small, "hospital_a_transactions")
    lines = stream_sources.transaction_stream_from(spark, {"hospital_a": str(tmp_path / "land" / "*")}, txn.schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        for piece, parts in enumerate((12, 8)):
            monkeypatch.setattr(daily_revenue, "STATE_PARTITIONS", parts)
            txn.where(F.pmod(F.hash("TransactionID"), F.lit(2)) == piece).write.parquet(str(tmp_path / "land" / f"piece={piece}"))
            daily_revenue.start_totals(lines, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = duck_for(sf_small).execute(DAILY_SQL).fetchall()
    assert_same_rows(daily_revenue.read_totals(spark, str(tmp_path / "out")), [r for r in want if r[0] == "hospital_a"])


def _arrivals_by_insert_month(spark, base_dir, folder):
    txn = tables.read_table(spark, base_dir, "hospital_a_transactions")
    months = sorted(r[0] for r in txn.select(F.date_trunc("month", "InsertDate")).distinct().collect())
    for i, m in enumerate(months):
        txn.where(F.date_trunc("month", "InsertDate") == F.lit(m)).coalesce(1).write.parquet(
            f"{folder}/arrival={i:04d}"
        )
    return txn


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_finalized_days_count_every_line_that_is_on_time(spark, sf_small, tmp_path, files_per_trigger):
    txn = _arrivals_by_insert_month(spark, sf_small, str(tmp_path / "land"))
    paths = {"hospital_a": str(tmp_path / "land" / "*")}
    lines = stream_sources.transaction_stream_from(spark, paths, txn.schema, files_per_trigger)
    daily_revenue.start_finalized(lines, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = {r.service_date: (r.lines, r.paid_revenue) for r in daily_revenue.read_finalized(spark, str(tmp_path / "out")).collect()}

    want = {}
    for r in txn.select("ServiceDate", "InsertDate", "PaidAmount").collect():
        if (r.InsertDate - r.ServiceDate).days <= 30:
            n, paid = want.get(r.ServiceDate, (0, decimal.Decimal(0)))
            want[r.ServiceDate] = (n + 1, paid + decimal.Decimal(str(r.PaidAmount)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
    closed = max(want) - dt.timedelta(days=61)
    assert got == {day: total for day, total in want.items() if day <= closed}


def test_incremental_load_equals_full_load(spark, tables_dir):
    got = streams.incremental_transaction_load(spark, tables_dir)
    again = streams.incremental_transaction_load(spark, tables_dir)
    full = tables.hospital_transactions(spark, tables_dir).where(
        F.col("modifieddate") <= F.lit(dt.date(2025, 7, 1))
    )
    assert _bag(got) == _bag(full.select(*got.columns))
    assert _bag(again) == _bag(got)


def test_incremental_resume_after_partial_runs(spark, sf_small, tmp_path):
    cuts = incremental.monthly_cutoffs(dt.date(2023, 2, 1), dt.date(2025, 7, 1))
    table = incremental.IncrementalTable(spark, str(tmp_path / "inc"))

    def rows():
        return tables.hospital_transactions(spark, sf_small)

    first = table.run(rows, cuts[:10])
    rest = table.run(rows, cuts)
    assert first == cuts[:10] and rest == cuts[10:]
    full = rows().where(F.col("modifieddate") <= F.lit(cuts[-1]))
    assert _bag(table.read()) == _bag(full.select(*table.read().columns))


def test_incremental_compaction_keeps_the_table(spark, sf_small, tmp_path):
    cuts = incremental.monthly_cutoffs(dt.date(2023, 2, 1), dt.date(2025, 7, 1))
    table = incremental.IncrementalTable(spark, str(tmp_path / "inc"))

    def rows():
        return tables.hospital_transactions(spark, sf_small)

    table.run(rows, cuts[:10])
    done = table.completed()
    assert table.compact() is not None
    assert table.completed() == done  # compaction keeps the record of completed cut-offs
    table.run(rows, cuts[10:20])
    table.compact()
    assert table.run(rows, cuts[:20]) == []  # every applied cut-off is recorded, empty ones too
    table.run(rows, cuts)
    assert table.completed() == cuts
    full = rows().where(F.col("modifieddate") <= F.lit(cuts[-1]))
    assert _bag(table.read()) == _bag(full.select(*table.read().columns))
