"""Tables that grow run by run: the refreshed star and the history of what was known. Rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from revcycle.plans import known_history, star_refresh
from revcycle.plans.known_history import KnownHistory, known_on
from revcycle.plans.star_refresh import IncrementalStar
from revcycle.sources import tables
from revcycle.sources.runs import Runs

from .conftest import assert_same_rows, duck_for

DAY = dt.date(2024, 1, 1)
later = lambda n: DAY + dt.timedelta(days=n)


def test_star_equals_one_pass(spark, tables_dir):
    got = star_refresh.incremental_star_refresh(spark, tables_dir)
    assert_same_rows(got, duck_for(tables_dir).execute(star_refresh.INCREMENTAL_STAR_REFRESH_SQL).fetchall())


PATIENT = "source_hospital string, patientid string, firstname string, lastname string, gender string, dateofbirth date, insurance string, modifieddate date"
LINE = "source_hospital string, transactionid string, patientid string, paidamount double, amount double, modifieddate date"


def people(spark, *rows):
    return spark.createDataFrame([(h, p, "f", "l", "g", born, "i", day) for h, p, born, day in rows], PATIENT)


def test_late_patients_fill_earlier_facts_and_keys_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(star_refresh, "MERGE_AFTER", 2)
    patients = people(spark, ("hospital_a", "P1", DAY, later(0)), ("hospital_a", "P2", DAY, later(5)), ("hospital_a", "P3", None, later(0)), ("hospital_b", "P1", DAY, later(7)))
    lines = [("hospital_a", f"T{i}", f"P{i}", 1.0, 2.0, later(0)) for i in (1, 2, 3)] + [("hospital_b", "T1", "P1", 3.0, 4.0, later(1))]
    transactions = spark.createDataFrame(lines, LINE)
    star = IncrementalStar(spark, str(tmp_path / "star"))
    named = lambda s: {(r.source_hospital[-1], r.transactionid): r.unified_patient_id for r in s.read().collect()}
    assert star.run(patients, transactions, later(2))
    assert named(star) == {("a", "T1"): "A-P1", ("a", "T2"): None, ("a", "T3"): None, ("b", "T1"): None}
    keys = {(r.source_hospital, r.transactionid): r.transaction_key for r in star.facts().collect()}
    patient_key = star.patients().first().patient_key

    # A run that stops before its record leaves nothing to be seen.
    def stop(self, **record):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Runs, "complete", stop)
        with pytest.raises(RuntimeError):
            star.run(patients, transactions, later(6))
    assert named(star)["a", "T2"] is None and star.last_cutoff() == later(2)

    changed = transactions.union(spark.createDataFrame([("hospital_a", "T1", "P1", 9.0, 9.0, later(6)), ("hospital_a", "T9", "P2", 1.0, 1.0, later(6))], LINE))
    assert star.refresh(patients, changed, [later(6), later(7), later(8)], most=3) == [later(6), later(7), later(8)]
    assert not star.run(patients, changed, later(8))
    assert named(star) == {("a", "T1"): "A-P1", ("a", "T2"): "A-P2", ("a", "T3"): None, ("a", "T9"): "A-P2", ("b", "T1"): "B-P1"}
    facts = {(r.source_hospital, r.transactionid): r for r in star.facts().collect()}
    assert all(facts[k].transaction_key == key for k, key in keys.items()) and float(facts["hospital_a", "T1"].amount) == 9.0
    assert sorted(r.transaction_key for r in facts.values()) == [1, 2, 3, 4, 5]
    assert patient_key in {r.patient_key for r in star.patients().where("patientid = 'P1' and source_hospital = 'hospital_a'").collect()}
    once = IncrementalStar(spark, str(tmp_path / "once"))
    once.run(patients, changed, later(8))
    assert named(once) == named(star)


def plain_versions(observed: dict) -> set:
    """Versions of one patient, given details by load day."""
    found, last = [], None
    for day in sorted(observed):
        if not found or observed[day] != last:
            found.append((day, observed[day]))
        last = observed[day]
    return {(start, found[i + 1][0] if i + 1 < len(found) else None, name) for i, (start, name) in enumerate(found)}


def plain_known(loads: list[tuple]) -> set:
    """``patient, effective, expiry, name, known from, known until`` after a fresh build for each day of arrival."""
    days = sorted({received for _, received, _ in loads})
    spans, result = {}, set()
    for day in [*days, None]:
        observed = defaultdict(dict)
        for load, received, rows in loads:
            if day is not None and received <= day:
                for patient, name in rows:
                    observed[patient][load] = name
        now = {(p, *v) for p, o in observed.items() for v in plain_versions(o)} if day else set(spans)
        for gone in set(spans) - now:
            result.add((*gone, spans.pop(gone), day))
        for new in now - set(spans):
            spans[new] = day
    return result | {(*v, since, None) for v, since in spans.items()}


@pytest.mark.parametrize("seed", range(3))
def test_known_history_equals_fresh_builds(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(known_history, "MERGE_AFTER", 3)
    pick = random.Random(seed)
    loads = [(later(i), later(pick.choice([i, i, 6, 9])), [(p, pick.choice("ab")) for p in "xyz" if pick.random() < 0.8]) for i in range(6)]
    history = KnownHistory(spark, str(tmp_path / "known"))
    for day, group in itertools.groupby(sorted(loads, key=lambda x: x[1]), key=lambda x: x[1]):
        rows = [(load, "h", p, name, None, None, None, None) for load, _, rows in group for p, name in rows]
        history.receive(spark.createDataFrame(rows, known_history.OBSERVATIONS), day)
        assert not history.receive(spark.createDataFrame(rows, known_history.OBSERVATIONS), day)
    got = {(r.patientid, r.effective_date, r.expiry_date, r.firstname, r.known_from, r.known_until) for r in history.read().collect()}
    assert got == plain_known(loads)
    before = {(r.patientid, r.effective_date) for r in known_on(history.read(), later(5)).collect()}
    assert before == {(p, start) for p, start, _, _, since, until in got if since <= later(5) and (until is None or until > later(5))}


def test_versions_still_known_are_the_history_of_all_loads(spark, tables_dir):
    rows = known_history.patient_history_as_known(spark, tables_dir)
    fresh = known_history.versions_of(tables.read_table(spark, tables_dir, "hospital_patient_snapshots")).select(*known_history.VERSION)
    assert_same_rows(rows.where("known_until is null").select(*known_history.VERSION), [tuple(r) for r in fresh.collect()])
    assert rows.where("known_until = date'2024-02-15'").count() > 0
