"""Results worked out by hand: rounding of money ratios, and sources that are missing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from revcycle.functions.money import percent_half_up
from revcycle.plans import staging, star


@pytest.mark.parametrize(
    "paid, billed, expected",
    [
        ("10.00", "200000.01", 0.0),  # 0.00499999975
        ("10.00", "200000.00", 0.01),  # exactly 0.005
        ("-10.00", "200000.00", -0.01),
        ("1.00", "3.00", 33.33),
        ("5.00", "0.00", None),
        (None, "3.00", None),
    ],
)
def test_money_percent_rounds_once(spark, paid, billed, expected):
    row = spark.createDataFrame([(paid, billed)], "paid string, billed string")
    money = lambda c: F.col(c).cast("decimal(18,2)")
    assert row.select(percent_half_up(money("paid"), money("billed"))).first()[0] == expected


def test_missing_hospital_stops_builds_but_not_the_extract(spark, sf_small, tmp_path):
    for name in os.listdir(sf_small):
        if name.startswith(("hospital_a", "cpt")):
            shutil.copy(os.path.join(sf_small, name), tmp_path)
    extracted = staging.extract_patients(spark, str(tmp_path))
    assert {r.source_hospital for r in extracted.select("source_hospital").distinct().collect()} == {"hospital_a"}
    for build in (star.build_dim_patients, staging.clean_patients):
        with pytest.raises(RuntimeError, match="hospital_b"):
            build(spark, str(tmp_path))
