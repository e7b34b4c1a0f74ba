"""Text scans by header, catalog DDL and conforming operators on made-up files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from revcycle import schemas
from revcycle.operators import conform as cf
from revcycle.sources import catalog, text_files


def test_scan_csv_groups_files_by_header(spark, tmp_path):
    # Made-up claim files: same columns, different order and case, one with NA.
    a = tmp_path / "a.csv"
    b = tmp_path / "b.csv"
    a.write_text("ClaimID,PatientID,ClaimAmount\nC1,P1,10.5\nC2,NA,3\n")
    b.write_text(" claimamount ,claimid,patientid\n7,C3,P3\n")
    cols = [("claimid", T.StringType()), ("patientid", T.StringType()), ("claimamount", T.DoubleType())]
    got = sorted(
        tuple(r)[:3] for r in text_files.scan_csv(spark, [str(a), str(b)], columns=cols).collect()
    )
    assert got == [("C1", "P1", 10.5), ("C2", None, 3.0), ("C3", "P3", 7.0)]


def test_star_ddl_and_history_columns(spark, tmp_path):
    made = catalog.create_star_schema(spark, "rcm_test", str(tmp_path / "star"))
    assert len(made) == 6
    assert spark.table("rcm_test.fact_claims").schema == schemas.FACT_CLAIMS
    spark.sql(
        f"CREATE TABLE rcm_test.plain_patients (patientid STRING) USING parquet "
        f"LOCATION '{tmp_path / 'plain'}'"
    )
    assert catalog.add_history_columns(spark, "rcm_test.plain_patients") == [
        "effective_date", "expiry_date", "is_current", "version"
    ]
    assert catalog.add_history_columns(spark, "rcm_test.plain_patients") == []


def test_conform_helpers(spark):
    df = spark.createDataFrame([(" 1", "x", "y")], "` ID ` string, Amount string, amount string")
    assert cf.normalize_headers(cf.drop_duplicate_columns(df)).columns == ["id", "amount"]
    missing = cf.missing_columns(cf.normalize_headers(df), ["id", "claimid"])
    assert missing == ["claimid"]
    dated = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 5, 9)], "d date")
    assert cf.filter_date_range(dated, "d", "2024-01-02", "2024-01-09").count() == 2
    assert cf.filter_date_range(dated, "d", None, "2024-01-09").count() == 3


def test_extract_skips_a_failing_source_unless_strict(spark, sf_small):
    import pytest

    from revcycle.sources import extract, tables

    def broken():
        raise FileNotFoundError("made-up missing source")

    readers = {
        "hospital_a": lambda: tables.read_table(spark, sf_small, "hospital_a_providers"),
        "hospital_z": broken,
    }
    ex = extract.extract_providers(readers)
    assert ex.frame.count() == tables.read_table(spark, sf_small, "hospital_a_providers").count()
    assert ex.counts() == {"hospital_a": ex.frame.count()}
    assert list(ex.failed) == ["hospital_z"]
    with pytest.raises(RuntimeError, match="hospital_z"):
        extract.extract_providers(readers, strict=True)


def test_claim_file_without_required_columns_is_rejected(spark, sf_small):
    from revcycle.sources import tables
    from revcycle.sources.claim_files import ingest_claim_files

    def good():
        return tables.read_table(spark, sf_small, "hospital_b_claims")

    def bad():
        return tables.read_table(spark, sf_small, "hospital_b_claims").drop("paidamount")

    ingest = ingest_claim_files({"good_claims": good, "bad_claims": bad})
    assert list(ingest.accepted) == ["good_claims"]
    assert ingest.rejected == {"bad_claims": ["paidamount"]}
    status = {r.source_file: r for r in ingest.status(spark, {"good_claims": 5}).collect()}
    assert status["bad_claims"].accepted is False and status["bad_claims"].missing_columns == "paidamount"
