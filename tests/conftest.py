"""Shared fixtures: one local Spark session, test table folders and DuckDB views."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from revcycle.session import build_session

RAW_TABLES = (
    "hospital_a_patients",
    "hospital_b_patients",
    "hospital_a_providers",
    "hospital_b_providers",
    "hospital_a_transactions",
    "hospital_b_transactions",
    "hospital_a_claims",
    "hospital_b_claims",
    "cpt_codes",
    "patient_snapshots",
    "hospital_patient_snapshots",
    "claim_submissions",
    "remittances",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="revcycle-tests-")
    session = build_session(
        "revcycle-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    """The small scale and the copy with nulls, repeats and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.001")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, ordered: bool = False, tol: float = 1e-6):
    """Spark rows equal DuckDB rows (as bags unless ordered), floats within tol."""
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(
                    1.0, abs(b)
                ), (g, w)
            else:
                assert a == b, (g, w)
