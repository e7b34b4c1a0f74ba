"""Column functions on made-up edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revcycle.functions import dates as fd
from revcycle.functions import money as fm
from revcycle.functions import text as ft


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_runs_of_letters(spark):
    # Made-up names with apostrophes, hyphens, accents, padding and other scripts.
    got = _one(spark, ft.title_case_letters, ["o'NEIL mary-jane", "  van der BERG ", "ÉLODIE", "mc2donald", "", None, "ßtraße"])
    assert got[:6] == ["O'Neil Mary-Jane", "  Van Der Berg ", "Élodie", "Mc2Donald", "", None]


def test_phone_digits(spark):
    # Made-up phones: separators, extension, Arabic-Indic digits, too short, junk.
    got = _one(spark, ft.clean_phone, ["(555) 123-4567", "001-555-123-4567x89", "٥٥٥١٢٣٤٥٦٧", "555-1234", "unknown", None])
    assert got == ["5551234567", "001555123456789", "٥٥٥١٢٣٤٥٦٧", None, None, None]


def test_email_shape(spark):
    got = _one(spark, ft.email_is_valid, ["a@b.co", "a@b.c@", "a@@b.c", "@b.c", "a@b", "a@b.", None])
    assert got == [True, True, False, False, False, False, False]


def test_date_text(spark):
    got = _one(spark, fd.parse_date_text, [" 2024-02-29", "02/29/2024", "2024-02-30", "0000-00-00", "N/A", "", "2024-2-3", None])
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_payment_category_and_coverage(spark):
    rows = [(None, 10.0), (0.0, 10.0), (5.0, 10.0), (10.0, 10.0), (12.0, 10.0), (3.0, None), (-1.0, 10.0)]
    df = spark.createDataFrame(rows, "paid double, billed double").select(
        fm.cents("paid").alias("p"), fm.cents("billed").alias("b")
    )
    out = df.select(
        fm.payment_category(F.col("p"), F.col("b")), fm.coverage_percent(F.col("p"), F.col("b"))
    ).collect()
    assert [r[0] for r in out] == ["Pending", "Denied", "Partial", "Paid", "Paid", "Paid", "Partial"]
    assert [r[1] for r in out] == [None, 0.0, 50.0, 100.0, 120.0, None, -10.0]


def test_half_up_percent(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(fm.count_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33, 66.67, None]
    money = spark.createDataFrame([("0.01", "0.08")], "a string, b string").select(
        fm.percent_half_up(F.col("a").cast("decimal(38,2)"), F.col("b").cast("decimal(38,2)"))
    )
    assert money.first()[0] == 12.5


def test_unified_id_and_full_name(spark):
    df = spark.createDataFrame([("hospital_b", "PT1", None, "Lee")], "s string, p string, f string, l string")
    r = df.select(ft.unified_patient_id("s", "p"), ft.full_name("f", "l")).first()
    assert tuple(r) == ("B-PT1", " Lee")
