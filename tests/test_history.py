"""Patient history: one-pass build, merges, replay, lookups and export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revcycle import schemas
from revcycle.operators import scd2
from revcycle.plans import history as q
from revcycle.sources import tables

from .conftest import assert_same_rows, duck_for, rows_of

CASES = [
    (q.scd2_history, q.SCD2_HISTORY_SQL),
    (q.patient_version_as_of, q.PATIENT_VERSION_AS_OF_SQL),
    (q.classify_changes, q.CLASSIFY_CHANGES_SQL),
    (q.claims_with_patient_version, q.CLAIMS_WITH_PATIENT_VERSION_SQL),
    (q.kpi_gender_mix, q.KPI_GENDER_MIX_SQL),
    (q.history_changes_by_load, q.HISTORY_CHANGES_BY_LOAD_SQL),
    (q.kpi_insurance_mix, q.KPI_INSURANCE_MIX_SQL),
    (q.scd2_merge, q.SCD2_HISTORY_SQL),
    (q.scd2_restart_replay, q.SCD2_HISTORY_SQL),
    (q.export_patient_history_csv, q.SCD2_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck_for(tables_dir).execute(sql).fetchall())


def test_history_laws(spark, sf_small):
    h = q.scd2_history(spark, sf_small)
    per = h.groupBy("patientid").agg(
        F.count_if("is_current").alias("cur"), F.count("*").alias("n"), F.max("version").alias("mx")
    )
    assert per.where("cur != 1 OR n != mx").count() == 0
    assert h.select("patient_key").distinct().count() == h.count()


def _snap(rows):
    return [
        (dt.date.fromisoformat(d), pid, fn, ln, g, dt.date(1980, 1, 1), ins)
        for d, pid, fn, ln, g, ins in rows
    ]


def test_merge_cases_on_made_up_loads(spark, tmp_path):
    # Made-up snapshot rows covering new, changed, unchanged, absent, null and repeated patients.
    rows = _snap(
        [
            ("2024-01-01", "P1", "Ann", "Lee", "F", "Acme"),
            ("2024-01-01", "P2", "Bo", "Kim", None, None),
            ("2024-01-01", "P2", "BO", "Kim", None, None),
            ("2024-02-01", "P1", "Ann", "Lee", "F", "Zen"),
            ("2024-02-01", "P2", "Bo", "Kim", None, None),
            ("2024-02-01", "P3", "Cy", "Ode", "M", "Acme"),
            ("2024-03-01", "P3", "Cy", "Ode", "M", None),
            ("2024-03-01", "P1", "Ann", "Lee", "F", "Zen"),
        ]
    )
    snaps = spark.createDataFrame(rows, schemas.struct_of(schemas.SNAPSHOT_COLUMNS))
    one_pass = scd2.history_from_snapshots(snaps)
    store = q.PatientHistoryStore(spark, str(tmp_path / "h"))
    report = store.apply_all(snaps, q.snapshot_loads(snaps))
    again = store.apply_all(snaps, q.snapshot_loads(snaps))
    assert len(report.applied) == 3 and again.applied == [] and len(again.skipped) == 3
    got = sorted(rows_of(store.read()))
    assert got == sorted(rows_of(one_pass))
    by = {(r[1], r[2]): r for r in got}
    assert by[("P1", 1)][8:] == (dt.date(2024, 1, 1), dt.date(2024, 2, 1), False)
    assert by[("P1", 2)][7] == "Zen" and by[("P1", 2)][10] is True
    # 'BO' sorts before 'Bo', so the first load keeps 'BO' and the second opens version 2.
    assert by[("P2", 1)][3] == "BO" and by[("P2", 2)][3] == "Bo" and ("P2", 3) not in by
    assert by[("P3", 2)][7] is None and by[("P3", 2)][8] == dt.date(2024, 3, 1)


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, empty text and nulls.
    data = [
        (1, "P1", 1, 'O"Neil, Jr', "a\nb", "", dt.date(1990, 1, 2), None, dt.date(2024, 1, 1), None, True),
        (2, "P2", 1, None, "x", "F", None, "Acme, Inc", dt.date(2024, 1, 1), dt.date(2024, 2, 1), False),
    ]
    df = spark.createDataFrame(data, schemas.PATIENT_HISTORY)
    back = q.export_history_csv(spark, df, str(tmp_path / "csv"))
    assert sorted(rows_of(back), key=str) == sorted(rows_of(df), key=str)


def test_claims_keep_row_count(spark, sf_small):
    from revcycle.operators.cleaning import clean_claims

    dated = clean_claims(tables.hospital_claims(spark, sf_small)).where("claim_date IS NOT NULL").count()
    assert q.claims_with_patient_version(spark, sf_small).count() == dated


def test_a_load_that_stopped_before_its_record_is_recorded_once(spark, sf_small, tmp_path, monkeypatch):
    snaps = tables.patient_snapshots(spark, sf_small)
    first, second = q.snapshot_loads(snaps)[:2]
    store = q.PatientHistoryStore(spark, str(tmp_path / "h"))
    store.apply(snaps, first)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "_record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.apply(snaps, second)
    before = sorted(rows_of(store.read()), key=str)
    restarted = q.PatientHistoryStore(spark, str(tmp_path / "h"))
    assert restarted.apply_all(snaps, [first, second]).applied == []
    assert restarted.apply_all(snaps, [first, second]).applied == []
    assert sorted(r.load_date for r in restarted.applied_loads().collect()) == [first, second]
    assert sorted(rows_of(restarted.read()), key=str) == before
