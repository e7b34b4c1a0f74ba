"""The nightly refresh: scorecard, written stage tables and an idempotent rerun."""

from __future__ import annotations

import shutil

import pytest

from revcycle.plans import claims_kpis, refresh, staging
from revcycle.plans.history import PatientHistoryStore
from revcycle.plans.staging import warehouse_for

from .conftest import assert_same_rows, duck_for, rows_of


def _bag(df):
    return sorted(rows_of(df), key=str)


def test_refresh_twice(spark, tables_dir):
    first = refresh.nightly_refresh(spark, tables_dir)
    assert_same_rows(first, duck_for(tables_dir).execute(claims_kpis.SCORECARD_SQL).fetchall())
    wh = warehouse_for(spark, tables_dir)
    store = PatientHistoryStore(spark, wh.root + "/patient_history_incremental")
    versions = store.read().count()
    assert _bag(wh.read("cleaned_claims")) == _bag(staging.clean_claims(spark, tables_dir))
    second = refresh.nightly_refresh(spark, tables_dir)
    assert rows_of(second) == rows_of(first)
    assert store.read().count() == versions
    assert {t.name for t in spark.catalog.listTables()} >= {
        "dim_patients", "dim_providers", "dim_procedures", "dim_date", "fact_transactions", "fact_claims"
    }


@pytest.mark.parametrize("missing", ["hospital_b_patients", "hospital_a_providers"])
def test_a_missing_source_leaves_extracted_tables_as_they_were(spark, sf_small, tmp_path, missing):
    folder = shutil.copytree(sf_small, tmp_path / "raw", copy_function=shutil.copyfile)
    folder.chmod(0o755)  # the tables' own folder may be read-only
    written = [staging.extract_patients(spark, str(folder)), staging.extract_transactions(spark, str(folder)), staging.extract_providers(spark, str(folder))]
    (folder / f"{missing}.parquet").rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="hospital"):
        refresh.nightly_refresh(spark, str(folder))
    wh = warehouse_for(spark, str(folder))
    entity = missing.rsplit("_", 1)[1]
    before = written[0] if entity == "patients" else written[2]
    assert _bag(wh.read(f"extracted_{entity}")) == _bag(before)
