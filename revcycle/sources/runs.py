"""Tables that grow run by run, read only as far as runs have completed.

A run writes its rows to new folders and then one small record that names them. The record is
what makes them visible: readers look at the folders of completed runs only, so they never see
part of a run, and a run that stopped is done anew without a trace of its first attempt. A run may
replace what earlier ones wrote to a table by a merged state, so that reads don't grow
with the number of runs.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import versioned


class Runs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def completed(self) -> list[dict[str, Any]]:
        """The records of completed runs, oldest first."""
        names = [n for n in versioned.list_entries(self.spark, f"{self.root}/runs") if n.endswith(".json")]
        return [json.loads(versioned.read_text_file(self.spark, f"{self.root}/runs/{n}")) for n in sorted(names)]

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows for the run in progress; returns their folder, for its record."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def complete(self, **record: Any) -> None:
        """End a run. ``record`` may name folders as ``<table>_rows``, or ``<table>_state`` if they replace earlier ones."""
        number = len(self.completed())
        done = f"{self.root}/runs/{number:08d}.json"
        part = f"{self.root}/runs/{number:08d}-{uuid.uuid4().hex}.part"
        versioned.write_text_file(self.spark, part, json.dumps(record))
        if not versioned.rename(self.spark, part, done):
            raise RuntimeError(f"another run completed at the same time: {done}")

    def folders(self, table: str) -> list[str]:
        found: list[str] = []
        for record in self.completed():
            if f"{table}_state" in record:
                found = [record[f"{table}_state"]]
            elif f"{table}_rows" in record:
                found.append(record[f"{table}_rows"])
        return found

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """All rows of a table that completed runs wrote; readers merge them by key."""
        folders = self.folders(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
