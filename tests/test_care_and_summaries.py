"""Care episodes, receivables month by month, and answers from monthly summaries. Small rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from revcycle.operators import care
from revcycle.plans import care as care_plans
from revcycle.plans import monthly_summaries, receivables
from revcycle.sources import tables
from revcycle.sources.runs import Runs

from .conftest import assert_same_rows, duck_for


def test_episodes_and_rollforward_equal_sql(spark, tables_dir):
    db = duck_for(tables_dir)
    assert_same_rows(care_plans.care_episodes(spark, tables_dir), db.execute(care_plans.CARE_EPISODES_SQL).fetchall())
    assert_same_rows(receivables.receivables_rollforward(spark, tables_dir), db.execute(receivables.RECEIVABLES_ROLLFORWARD_SQL).fetchall())


def test_stays_that_touch_are_one(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    lines = [
        ("a", " INPATIENT ", day(0), day(3), 10.0),
        ("a", "Inpatient", day(2), day(1), 1.0),  # inside
        ("a", "Inpatient", day(4), day(5), 2.0),  # the next day
        ("a", "Inpatient", day(7), day(7), 4.0),  # after a free day
        ("a", "Outpatient", day(35), day(35), 100.0),  # 30 days after the first, 28 after the second
        ("a", "Outpatient", day(36), day(36), 1000.0),
        ("b", "Inpatient", day(6), day(6), 5.0),
        ("b", "Inpatient", day(37), day(37), 5.0),  # 31 days later
    ]
    rows = spark.createDataFrame([("h", *line) for line in lines], "source_hospital string, patientid string, visittype string, visitdate date, servicedate date, amount double")
    got = {(r.patientid, r.start_date): (r.end_date, r.lines, float(r.billed), float(r.billed_after), r.readmitted) for r in care.care_episodes(rows).collect()}
    assert got == {
        ("a", day(0)): (day(5), 3, 13.0, 104.0, True),
        ("a", day(7)): (day(7), 1, 4.0, 1100.0, False),
        ("b", day(6)): (day(6), 1, 5.0, 0.0, False),
        ("b", day(37)): (day(37), 1, 5.0, 0.0, False),
    }


@pytest.fixture
def lines(spark, sf_small):
    return tables.hospital_transactions(spark, sf_small).cache()


def in_two_steps(add, runs: Runs, rows) -> None:
    """The rows recorded in 2023, then the others."""
    assert add(runs, rows.where("insertdate < '2024-01-01'"))
    assert add(runs, rows)
    assert not add(runs, rows)


def test_returning_patients_are_near_the_exact_count(lines, tmp_path):
    runs = Runs(lines.sparkSession, str(tmp_path))
    in_two_steps(monthly_summaries.add_patients, runs, lines)
    seen = defaultdict(set)
    for r in lines.select("source_hospital", "servicedate", "patientid").collect():
        seen[r.source_hospital, f"{r.servicedate:%Y-%m}"].add(r.patientid)
    rows = {(r.source_hospital, r.month, r.later_month): r for r in monthly_summaries.returning(runs).collect()}
    assert set(rows) == {(h, a, b) for h, a in seen for g, b in seen if g == h and a < b}
    for (h, a, b), r in rows.items():
        assert abs(r.patients - len(seen[h, a])) <= 0.03 * len(seen[h, a])
        assert abs(r.returned - len(seen[h, a] & seen[h, b])) <= 0.03 * len(seen[h, a] | seen[h, b])


def test_drift_distances_are_near_the_exact_ones(lines, tmp_path):
    runs = Runs(lines.sparkSession, str(tmp_path))
    shifted = lines.selectExpr("* except (amount)", "if(date_trunc('month', servicedate) = '2024-08-01', amount * 3, amount) amount")
    in_two_steps(monthly_summaries.add_amounts, runs, shifted)
    values = defaultdict(lambda: defaultdict(list))
    for r in shifted.select("source_hospital", "servicedate", "amount", "paidamount").collect():
        values[r.source_hospital, "Amount"][f"{r.servicedate:%Y-%m}"].append(r.amount)
        values[r.source_hospital, "PaidAmount"][f"{r.servicedate:%Y-%m}"].append(r.paidamount)
    rows = {(r.source_hospital, r.measure, r.month): r for r in monthly_summaries.drift(runs).collect()}
    assert set(rows) == {(*k, month) for k, months in values.items() for month in sorted(months)[1:]}
    for (h, measure, month), r in rows.items():
        own = np.sort(values[h, measure][month])
        earlier = np.sort(np.concatenate([v for m, v in values[h, measure].items() if m < month]))
        every = np.concatenate([own, earlier])
        exact = np.abs(np.searchsorted(own, every, "right") / len(own) - np.searchsorted(earlier, every, "right") / len(earlier)).max()
        assert r.lines == len(own) and abs(r.distance - exact) <= 0.01
        if month == "2024-08" and measure == "Amount":
            assert r.drifted
