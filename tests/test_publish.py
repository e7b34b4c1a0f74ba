"""Star build, text exports and catalog loads."""

from __future__ import annotations

from revcycle import schemas
from revcycle.plans import publish, star
from revcycle.plans.staging import warehouse_for
from revcycle.sources import text_files
from revcycle.sources import warehouse as wh_ops

from .conftest import rows_of


def _bag(df):
    return sorted(rows_of(df), key=str)


def test_star_laws(spark, sf_small):
    counts = dict(star.build_star_schema(spark, sf_small).collect())
    wh = warehouse_for(spark, sf_small)
    paths = star.star_set(wh)
    read = {n: spark.read.parquet(p) for n, p in paths.items()}
    assert {n: df.count() for n, df in read.items()} == counts
    from revcycle.sources.tables import hospital_claims, hospital_transactions

    assert counts["fact_transactions"] == hospital_transactions(spark, sf_small).count()
    assert counts["fact_claims"] == hospital_claims(spark, sf_small).count()
    for fact in ("fact_transactions", "fact_claims"):
        for dim, key in (("dim_patients", "patient_key"), ("dim_providers", "provider_key"),
                         ("dim_procedures", "procedure_key"), ("dim_date", "date_key")):
            dangling = read[fact].where(f"{key} IS NOT NULL").join(read[dim], key, "left_anti")
            assert dangling.count() == 0, (fact, dim)
    keys = read["fact_transactions"].agg({"transaction_key": "max"}).first()[0]
    assert keys == counts["fact_transactions"]


def test_export_round_trip_and_loads(spark, sf_small):
    exported = dict(publish.export_star_csv(spark, sf_small).collect())
    wh = warehouse_for(spark, sf_small)
    paths = star.star_set(wh)
    root = publish.export_root(spark, sf_small)
    for name, path in paths.items():
        original = spark.read.parquet(path)
        folder = wh_ops.current_folder(spark, f"{root}/{schemas.STAR_FOLDERS[name]}/{name}")
        back = text_files.read_csv(spark, folder, schemas.STAR_TABLES[name])
        assert _bag(back) == _bag(original), name
        assert exported[name] == original.count()

    loaded = publish.load_manifest(spark, sf_small).collect()
    assert {r.table_name: (r.status, r.row_count) for r in loaded} == {
        n: ("loaded", c) for n, c in exported.items()
    }
    assert spark.table("fact_claims").count() == exported["fact_claims"]

    listed = dict(publish.load_directory(spark, sf_small).collect())
    assert listed == exported


def test_manifest_continues_past_failure(spark, sf_small, tmp_path):
    paths = star.star_set(warehouse_for(spark, sf_small))
    manifest = {"missing_table": str(tmp_path / "nowhere"), "dim_date": paths["dim_date"]}
    rows = {r.table_name: r for r in wh_ops.load_manifest(spark, manifest).collect()}
    assert rows["missing_table"].status == "failed" and rows["missing_table"].error
    assert rows["dim_date"].status == "loaded"
