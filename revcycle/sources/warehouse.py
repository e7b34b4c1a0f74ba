"""The warehouse: named versioned tables under one root, plus catalog loads.

Stage jobs write their outputs here (extracted, cleaned, star tables, history,
audit results). Each write is a new committed version; readers see the newest.
Catalog loads replace a catalog table's contents from a folder of Parquet or
headed text and report per-table status.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import versioned


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def table(self, name: str) -> versioned.VersionedTable:
        return versioned.table(self.spark, f"{self.root}/{name}")

    def write(self, name: str, df: DataFrame) -> int:
        return self.table(name).write(df)

    def write_counted(self, name: str, df: DataFrame) -> int:
        """Write a table and return its row count, observed during the write."""
        obs = Observation(f"count_{name}")
        self.table(name).write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return int(obs.get["rows"])

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.table(name).read(schema=schema)

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def path(self, name: str) -> str | None:
        t = self.table(name)
        n = t.current_version()
        return None if n is None else t.version_path(n)


LOAD_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _layout(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]


def load_table_replace(
    spark: SparkSession,
    table_name: str,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    database: str | None = None,
    catalog_root: str | None = None,
) -> int:
    """Replace a catalog table's contents with the data at ``path``; return its rows.

    The data is copied into a new version folder under ``catalog_root`` (by
    default the ``catalog`` folder of the storage root) and the table is then
    pointed at that folder. Until the switch, readers keep seeing the old
    contents; nothing is deleted. The row count is observed during the copy.
    Text without a declared ``schema`` gets the types that its values have.
    """
    from ..session import work_path
    from .plain_text import read_detecting_types
    from .text_files import read_csv

    if fmt == "csv":
        df = read_detecting_types(spark, path) if schema is None else read_csv(spark, path, schema)
    else:
        reader = spark.read.format(fmt)
        df = (reader.schema(schema) if schema is not None else reader).load(path)
    root = catalog_root or work_path(spark, "catalog", database or "default", table_name)
    store = versioned.table(spark, root)
    obs = Observation(f"load_{table_name}")
    n = store.write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    location = store.version_path(n).replace("'", "\\'")
    full = f"{_quote(database)}.{_quote(table_name)}" if database else _quote(table_name)
    if spark.catalog.tableExists(full) and _layout(spark.table(full)) != _layout(df):
        # The catalog can't change column types in place. Only the entry goes; the files stay.
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} has other columns and keeps its own files; drop or rename it first")
        spark.sql(f"DROP TABLE {full}")
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    return int(obs.get["rows"])


def load_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    fmt: str = "parquet",
    schemas: Mapping[str, T.StructType] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load every manifest entry; a failure is recorded and the rest still load."""
    rows = []
    for name, path in manifest.items():
        try:
            n = load_table_replace(spark, name, path, fmt, (schemas or {}).get(name), database)
            rows.append((name, "loaded", n, None))
        except Exception as exc:  # recorded per entry; the next entry still loads
            rows.append((name, "failed", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, LOAD_STATUS)


def column_report(spark: SparkSession, tables: list[str], database: str | None = None) -> DataFrame:
    """``table_name, column_name, data_type, filled`` (rows with a value) for catalog tables."""
    rows = []
    for name in tables:
        df = spark.table(f"{_quote(database)}.{_quote(name)}" if database else _quote(name))
        filled = df.agg(*[F.count(_quote(c)).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
        rows += [(name, f.name, f.dataType.simpleString(), n) for f, n in zip(df.schema.fields, filled)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, filled bigint")


def current_folder(spark: SparkSession, path: str) -> str:
    """The newest committed version of a versioned folder, else the folder itself."""
    t = versioned.table(spark, path)
    n = t.current_version()
    return path if n is None else t.version_path(n)


def load_directory(
    spark: SparkSession,
    folders: list[str],
    fmt: str = "parquet",
    schemas: Mapping[str, T.StructType] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load every table folder under ``folders`` in name order; stop at the first failure.

    Tables loaded before a failure stay loaded; the error names the failing table.
    """
    entries = []
    for folder in folders:
        for name in versioned.list_dirs(spark, folder):
            if not name.startswith(("_", ".")):
                entries.append((name, current_folder(spark, f"{folder.rstrip('/')}/{name}")))
    loaded = []
    for name, path in sorted(entries):
        try:
            n = load_table_replace(spark, name, path, fmt, (schemas or {}).get(name), database)
        except Exception as exc:
            raise RuntimeError(f"loading table {name} from {path} failed: {exc}") from exc
        loaded.append((name, n))
    return spark.createDataFrame(loaded, "table_name string, row_count bigint")
