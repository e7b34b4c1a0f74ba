"""Versioned Parquet tables: every replace writes a new folder, then switches.

A table is a root folder holding ``v=<n>-<suffix>`` subfolders. A write goes to
the next unused number, in a folder of its own; Spark's committer writes
``_SUCCESS`` only when the job has committed, and readers use the newest
version that has it. So a reader never
sees a half-written table, a failed or stopped write leaves the previous version
readable, and stored versions are never dropped. Two writers racing for one
number never share a folder; readers then take one of the two.

Folders are listed through the Hadoop file system of the session, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="
_VERSION = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or note) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, old: str, new: str) -> bool:
    """Rename a file; false if the new name is taken."""
    fs, p = _fs(spark, old)
    target = spark._jvm.org.apache.hadoop.fs.Path(new)
    return not fs.exists(target) and bool(fs.rename(p, target))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file (a marker or note) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str

    def _folders(self) -> list[tuple[int, str]]:
        """(number, folder name) of every version folder, committed or not."""
        out = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), name))
        return sorted(out)

    def _committed(self) -> list[tuple[int, str]]:
        return [(n, name) for n, name in self._folders() if is_committed(self.spark, f"{self.root}/{name}")]

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return sorted({n for n, _ in self._committed()})

    def current_version(self) -> int | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def version_path(self, n: int) -> str:
        """Folder of committed version ``n`` (the last committed one if two writers raced)."""
        names = [name for m, name in self._committed() if m == n]
        if not names:
            raise FileNotFoundError(f"no committed version {n} under {self.root}")
        return f"{self.root}/{names[-1]}"

    def new_version_path(self) -> tuple[int, str]:
        """Number and fresh folder for the next version.

        The folder name carries a random suffix, so two writers that pick the
        same number still write to different folders and never mix their files.
        """
        folders = self._folders()
        n = (folders[-1][0] + 1) if folders else 1
        return n, f"{self.root}/{_PREFIX}{n:08d}-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Rows of a committed version (the newest by default)."""
        n = self.current_version() if version is None else version
        if n is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(n))

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the next version; it becomes current once committed."""
        n, path = self.new_version_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return n


def table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root.rstrip("/"))
