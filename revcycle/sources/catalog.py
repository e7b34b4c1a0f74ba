"""Catalog DDL for the star schema and the type 2 history columns."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from .. import schemas

HISTORY_COLUMNS = (
    ("effective_date", "DATE"),
    ("expiry_date", "DATE"),
    ("is_current", "BOOLEAN"),
    ("version", "INT"),
)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_q(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_star_schema(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the six typed, empty star tables (if absent).

    Declared keys and not-null rules are not enforced by Parquet tables; the
    audits check them instead.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    made = []
    for name, schema in schemas.STAR_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_q(database)}.{_q(name)} ({_ddl(schema)}) "
            f"USING parquet LOCATION '{location.rstrip('/')}/{name}'"
        )
        made.append(f"{database}.{name}")
    return made


def add_history_columns(spark: SparkSession, table: str) -> list[str]:
    """Add the four history columns a dimension lacks; returns the ones added."""
    have = {c.lower() for c in spark.table(table).columns}
    missing = [(c, t) for c, t in HISTORY_COLUMNS if c not in have]
    if missing:
        cols = ", ".join(f"{_q(c)} {t}" for c, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [c for c, _ in missing]
