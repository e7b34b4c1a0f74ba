"""Overdue claims from two streams, against SQL and batch by batch. Small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from revcycle.plans import streams
from revcycle.streaming import overdue

from .conftest import assert_same_rows, duck_for

DAY = dt.date(2024, 1, 1)
CLAIM = "submission_id bigint, source_hospital string, payer_id string, billed_amount double, submitted_date date"
later = lambda n: DAY + dt.timedelta(days=n)


def test_overdue_claims_equal_sql(spark, tables_dir):
    rows = streams.stream_overdue_claims(spark, tables_dir)
    want = duck_for(tables_dir).execute(streams.STREAM_OVERDUE_CLAIMS_SQL).fetchall()
    assert want
    assert_same_rows(rows, want)
    assert_same_rows(streams.stream_overdue_claims(spark, tables_dir), want)


@pytest.mark.parametrize("ahead", ["claims", "answers", "both"])
def test_claims_are_reported_when_they_become_overdue(spark, tmp_path, ahead):
    claims = [(i, "h", "p", None if i == 1 else 10.005, later(i)) for i in range(1, 7)]  # due on day 10 + i
    answers = [(2, later(12)), (3, later(14)), (99, later(14)), (4, later(14)), (5, later(15)), (99, later(15))]
    steps = {
        "claims": [(claims, []), ([], answers[:1]), ([], answers[1:3]), ([], answers[3:])],
        "answers": [([], answers), (claims[:3], []), (claims[3:], [])],
        "both": [(claims[:3], answers[:2]), (claims[3:], answers[2:4]), ([], answers[4:])],
    }[ahead]
    stream = lambda name, layout: spark.readStream.schema(layout).parquet(str(tmp_path / name / "*"))
    seen = []
    for i, (sent, answered) in enumerate(steps):
        spark.createDataFrame(sent, CLAIM).coalesce(1).write.parquet(str(tmp_path / "claims" / str(i)))
        spark.createDataFrame(answered, "submission_id bigint, remittance_date date").coalesce(1).write.parquet(str(tmp_path / "answers" / str(i)))
        both = stream("claims", CLAIM), stream("answers", "submission_id bigint, remittance_date date")
        overdue.start(*both, str(tmp_path / "target"), str(tmp_path / "checkpoint"), days=10).awaitTermination()
        seen.append(sorted((r.submission_id, r.due_date) for r in overdue.read(spark, str(tmp_path / "target")).collect()))
    assert seen[-1] == [(1, later(11)), (3, later(13))]
    if ahead == "claims":
        assert seen[:3] == [[], [(1, later(11))], [(1, later(11)), (3, later(13))]]


def test_old_answers_wait_for_their_claims_and_claims_take_no_python_each(spark, tmp_path):
    claims = spark.createDataFrame([(1, "h", "p", 1.0, DAY), (2, "h", "p", 1.0, DAY)], CLAIM)
    answers = spark.createDataFrame([(1, later(5)), (99, later(2000))], "submission_id bigint, remittance_date date")
    waiting = overdue.Waiting(spark, str(tmp_path / "waiting"))
    none = overdue.events(claims.limit(0), answers)
    assert waiting.follow(none, 0).count() == 0  # the first answer is years older than the last one
    last = overdue.events(claims, answers.limit(0))
    found = waiting.follow(last, 1)
    assert [r.submission_id for r in found.collect()] == [2]
    assert [r.submission_id for r in waiting.follow(last, 1).collect()] == [2]  # a batch that is repeated after a stop
    plan = overdue.settle(last, later(2000), later(90))._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
