"""Relational database sources and a staged, all-or-nothing table replace.

Reads split a table into parallel ranges of a numeric or date column (or into
caller-given predicates for string keys), so each executor reads its own slice.
A replace first writes every row into a staging table, using at most
``max_connections`` concurrent connections, and only then swaps the target's
contents inside one database transaction: readers see the old rows or the new
rows, never an empty or half-written table, and a failure rolls back to the old
contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read a whole table, in parallel ranges when a split is given."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver",):
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def replace_table_staged(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 4,
    batch_size: int = 10_000,
) -> None:
    """Replace ``table``'s rows with ``df``'s in one transaction after staging them.

    The target must already exist with the frame's columns.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (
        df.coalesce(max_connections)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(url, staging, properties=props)
    )
    cols = ", ".join(df.columns)
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
