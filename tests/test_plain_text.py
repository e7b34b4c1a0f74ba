"""Type detection and claim files as comma-separated text. All files are written by the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from revcycle.sources import claim_files, plain_text, warehouse
from revcycle.sources.warehouse import Warehouse

TYPES = {
    "whole": ("bigint", ["1", "-20", "0"]),
    "too_long": ("double", ["9223372036854775808", "1"]),
    "longest": ("bigint", ["9223372036854775807", "-9223372036854775808"]),
    "real": ("double", ["1.50", "2", "-3e4"]),
    "day": ("date", ["2024-02-29", "1999-12-31"]),
    "no_day": ("string", ["2023-02-29", "2024-01-01"]),
    "padded": ("string", [" 1", "2"]),
    "zeros": ("string", ["007", "8"]),
    "mixed": ("string", ["1", "2024-01-01"]),
    "endless": ("string", ["1e999"]),
    "none": ("string", []),
}


def test_types_fit_every_value(spark, tmp_path):
    names = list(TYPES)
    rows = [",".join((TYPES[n][1] + [""] * 3)[i] for n in names) for i in range(3)]
    (tmp_path / "t.csv").write_text("\n".join([",".join(names), *rows]) + "\n")
    fields = plain_text.read_fields(spark, str(tmp_path / "t.csv"))
    assert dict(zip(names, plain_text.detect_types(fields))) == {n: kind for n, (kind, _) in TYPES.items()}
    assert plain_text.read_detecting_types(spark, str(tmp_path / "t.csv")).collect()[1].day == dt.date(1999, 12, 31)


def test_text_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    (tmp_path / "t.csv").write_text('a.b,c\n" x ""y""","two\nlines"\n"",é\n')
    assert plain_text.spans_lines(spark, path)
    assert [tuple(r) for r in plain_text.read_detecting_types(spark, path).collect()] == [(' x "y"', "two\nlines"), (None, "é")]


def test_reloading_other_types_replaces_the_table(spark, tmp_path):
    (tmp_path / "one.csv").write_text("n,m\n1,\n2,x\n")
    (tmp_path / "two.csv").write_text("n,m\n1.5,\n")
    table = "loaded_with_detected_types"
    assert warehouse.load_table_replace(spark, table, str(tmp_path / "one.csv"), "csv") == 2
    assert [tuple(r) for r in warehouse.column_report(spark, [table]).collect()] == [(table, "n", "bigint", 2), (table, "m", "string", 1)]
    assert warehouse.load_table_replace(spark, table, str(tmp_path / "two.csv"), "csv") == 1
    assert [tuple(r) for r in spark.table(table).collect()] == [(1.5, None)]


@pytest.fixture
def claim_folder(tmp_path):
    folder = tmp_path / "claims"
    folder.mkdir()
    (folder / "a.csv").write_text("ClaimID, PatientID ,ClaimAmount,PaidAmount,ClaimStatus\nC1,P1,10.5,,Paid\nC1,P1,10.5,,Paid\nC2, P2 ,x,1,Paid\nC3,P3,1\n")
    (folder / "b.csv").write_text("note,claimstatus,paidamount,claimamount,patientid,claimid\nlate,Denied,0,7,P9,C9\n")
    (folder / "other.csv").write_text("cpt_code,text\n1,x\n")
    (folder / "broken.csv").write_bytes(b"")
    (folder / "readme.txt").write_text("no claims")
    return str(folder)


def test_claim_files_are_matched_by_header(spark, tmp_path, claim_folder):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = claim_files.land_claim_text(spark, claim_folder, wh)
    found = sorted((r.source_file, r.claimid, r.patientid, r.claimamount, r.paidamount, r.note) for r in rows.collect())
    assert found == [("a.csv", "C1", "P1", 10.5, None, None)] * 2 + [("b.csv", "C9", "P9", 7.0, 0.0, "late")]
    status = {r.source_file: (r.accepted, r.rows, r.quarantined) for r in wh.read("claim_text_status").collect()}
    assert status == {"a.csv": (True, 2, 2), "b.csv": (True, 1, 0), "other.csv": (False, None, None), "broken.csv": (False, None, None)}
    records = {r.record for r in wh.read("claim_rows_quarantined").collect()}
    assert len(records) == 2 and "C3,P3,1" in records
    assert wh.read("b_text_extracted").count() == 1
