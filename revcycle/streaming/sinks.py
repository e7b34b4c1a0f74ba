"""Restart-safe targets for micro-batch output.

* :class:`Changelog` appends each batch's rows to its own committed folder. A
  batch replayed after a stop is written again under a new name; the reader of a
  changelog applies an idempotent merge (latest record, or one row per key), so
  a replay has no visible effect. Nothing is ever deleted. Compaction folds the
  committed batches into a base holding their merged rows, so a reader merges
  the base and the batches that came after it instead of the whole history.
* A versioned table (see :mod:`revcycle.sources.versioned`) takes batches whose
  output is the whole, bounded result (complete mode); the newest committed
  version is the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources import versioned


_BASE = re.compile(r"^base=(\d+)-[0-9a-f]+$")
_COVERED = "COVERED"


class Changelog:
    """Committed ``batch=`` folders under ``root``, plus an optional merged base.

    ``leaves`` maps a batch folder to the folders holding its rows (the folder
    itself by default; a batch written partitioned lists its partitions).
    """

    def __init__(self, spark: SparkSession, root: str, leaves: Callable[[str], list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.leaves = leaves or (lambda folder: [folder])

    def append(self, batch: DataFrame, batch_id: int | str) -> None:
        """Write one batch; ``batch_id`` (a number or a label) names its folder."""
        label = f"{batch_id:012d}" if isinstance(batch_id, int) else str(batch_id)
        batch.write.mode("errorifexists").parquet(f"{self.root}/batch={label}-{uuid.uuid4().hex[:12]}")

    def _committed_names(self) -> list[str]:
        return [
            name
            for name in versioned.list_dirs(self.spark, self.root)
            if name.startswith("batch=") and versioned.is_committed(self.spark, f"{self.root}/{name}")
        ]

    def committed(self) -> list[str]:
        return [f"{self.root}/{name}" for name in self._committed_names()]

    def committed_labels(self) -> set[str]:
        """Labels of the batches whose rows have committed."""
        return {name[len("batch="):].rsplit("-", 1)[0] for name in self._committed_names()}

    def _base(self) -> tuple[int, str, set[str]] | None:
        """(number, folder, covered batch names) of the newest complete base."""
        bases = []
        for name in versioned.list_dirs(self.spark, self.root):
            m = _BASE.match(name)
            if m and versioned.path_exists(self.spark, f"{self.root}/{name}/{_COVERED}"):
                bases.append((int(m.group(1)), name))
        if not bases:
            return None
        n, name = max(bases)
        text = versioned.read_text_file(self.spark, f"{self.root}/{name}/{_COVERED}")
        return n, f"{self.root}/{name}", {line for line in text.splitlines() if line}

    def _sources(self) -> tuple[list[str], set[str], int]:
        """Folders to read (base rows first), the batch names they cover, base number."""
        base = self._base()
        number, covered, paths = 0, set(), []
        if base is not None:
            number, folder, covered = base
            paths.append(f"{folder}/rows")
        names = self._committed_names()
        for name in names:
            if name not in covered:
                paths += self.leaves(f"{self.root}/{name}")
        return paths, covered | set(names), number

    def pending_batches(self) -> int:
        """Committed batches not yet folded into the base."""
        base = self._base()
        covered = base[2] if base else set()
        return sum(1 for name in self._committed_names() if name not in covered)

    def read(self, schema: T.StructType) -> DataFrame:
        paths, _, _ = self._sources()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, merge: Callable[[DataFrame], DataFrame], schema: T.StructType) -> str | None:
        """Write a new base: ``merge`` over the current base and later batches.

        ``merge`` must be the changelog's idempotent merge, returning rows of
        ``schema``. The base's rows commit first and the list of batches it
        covers is written last, so an unfinished compaction is never read; a
        reader that still sees an older base reads more batches and merges to
        the same rows. Returns the new base folder, or None when every committed
        batch is already in the base.
        """
        if self.pending_batches() == 0:
            return None
        paths, covered, number = self._sources()
        folder = f"{self.root}/base={number + 1:08d}-{uuid.uuid4().hex[:12]}"
        merged = merge(self.spark.read.schema(schema).parquet(*paths))
        merged.select(*schema.fieldNames()).write.mode("errorifexists").parquet(f"{folder}/rows")
        versioned.write_text_file(self.spark, f"{folder}/{_COVERED}", "\n".join(sorted(covered)) + "\n")
        return folder
