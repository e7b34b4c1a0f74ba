"""Incremental transaction loads by modification date, upserted by key.

Run i takes the rows with modification date in (c(i-1), c(i)] (the bounds are
pushed into the scan) and appends them under its cut-off; the table is the latest
row per (source_hospital, transactionid) over every committed run, by
modification date and then the other columns. A cut-off counts as completed
once its rows commit (or, when it had none, once its run is recorded); reruns
skip completed cut-offs, and a run repeated after a stop only adds identical
rows, which the merge absorbs. So repeated or resumed runs give the same table
as one full load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.dedupe import greatest_per_key
from ..sources import versioned
from .sinks import Changelog

TRANSACTIONS = schemas.struct_of(schemas.TRANSACTION_COLUMNS).add("source_hospital", "string")
KEY = ("source_hospital", "transactionid")

# File in a run's folder listing the cut-offs it applied (hidden from readers).
_APPLIED = "_CUTOFFS"

# Runs outside the base that make a run compact the table after writing.
COMPACT_AFTER_RUNS = 32


def monthly_cutoffs(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last``, inclusive."""
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


class IncrementalTable:
    """A table loaded run by run on modification-date cut-offs.

    Each run's rows sit under a folder labelled with its cut-off, so a run counts
    as completed exactly when its rows have committed: there is no separate
    progress record that could fall out of step with the data. When several
    cut-offs are pending they are applied together in one scan: every row is
    labelled with the earliest pending cut-off at or after its modification date
    and the rows are written partitioned by that label in one job. The runs are
    a changelog: :meth:`compact` folds them into a base of one row per key, so
    reads merge the base and the runs since, while the run folders stay as the
    record of completed cut-offs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed_batches(self) -> list[str]:
        return [
            f"{self.root}/{batch}"
            for batch in versioned.list_dirs(self.spark, self.root)
            if batch.startswith("batch=") and versioned.is_committed(self.spark, f"{self.root}/{batch}")
        ]

    def _runs(self) -> list[tuple[dt.date, str]]:
        """(cut-off, folder) of every committed run."""
        out = []
        for path in self._committed_batches():
            for part in versioned.list_dirs(self.spark, path):
                if part.startswith("cutoff="):
                    try:
                        out.append((dt.date.fromisoformat(part[len("cutoff="):]), f"{path}/{part}"))
                    except ValueError:
                        continue  # not a cut-off folder
        return sorted(out)

    def completed(self) -> list[dt.date]:
        """Cut-offs whose rows have committed, and those a committed run found empty."""
        done = {c for c, _ in self._runs()}
        for path in self._committed_batches():
            marker = f"{path}/{_APPLIED}"
            if versioned.path_exists(self.spark, marker):
                text = versioned.read_text_file(self.spark, marker)
                done.update(dt.date.fromisoformat(line) for line in text.splitlines() if line)
        return sorted(done)

    def run(self, read_rows: Callable[[], DataFrame], cutoffs: Sequence[dt.date]) -> list[dt.date]:
        """Apply every cut-off not yet completed, in order; return the ones applied."""
        cuts = sorted(set(cutoffs))
        done = set(self.completed())
        pending = [c for c in cuts if c not in done]
        if not pending:
            return []
        m = F.col("modifieddate")
        label = None
        for i, c in enumerate(cuts):
            if c in done:
                continue
            lower = cuts[i - 1] if i else None
            cond = (m <= F.lit(c)) if lower is None else (m > F.lit(lower)) & (m <= F.lit(c))
            label = F.when(cond, F.lit(c.isoformat())) if label is None else label.when(cond, F.lit(c.isoformat()))
        # The overall range of the pending cut-offs, as a plain comparison the scan
        # can push down; the label then sorts rows into their cut-offs.
        first = cuts.index(pending[0])
        span = m <= F.lit(pending[-1])
        if first:
            span = span & (m > F.lit(cuts[first - 1]))
        rows = read_rows().where(span).withColumn("cutoff", label).where(F.col("cutoff").isNotNull())
        folder = f"{self.root}/batch={pending[-1].isoformat()}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").partitionBy("cutoff").parquet(folder)
        # A cut-off with no rows leaves no folder; the list of applied cut-offs
        # records it too. Written after the commit: if it is missing, the empty
        # cut-offs are simply looked at again by the next run.
        versioned.write_text_file(
            self.spark, f"{folder}/{_APPLIED}", "\n".join(c.isoformat() for c in pending) + "\n"
        )
        if self._changelog().pending_batches() >= COMPACT_AFTER_RUNS:
            self.compact()
        return pending

    def _cutoff_folders(self, batch_folder: str) -> list[str]:
        return [
            f"{batch_folder}/{part}"
            for part in versioned.list_dirs(self.spark, batch_folder)
            if part.startswith("cutoff=")
        ]

    def _changelog(self) -> Changelog:
        return Changelog(self.spark, self.root, self._cutoff_folders)

    def read(self) -> DataFrame:
        return _latest(self._changelog().read(TRANSACTIONS))

    def compact(self) -> str | None:
        """Fold every committed run into a new base of the latest row per key."""
        return self._changelog().compact(_latest, TRANSACTIONS)


def _latest(rows: DataFrame) -> DataFrame:
    """Latest row per transaction key by modification date, then the other columns."""
    return greatest_per_key(rows, list(KEY), [F.col("modifieddate")])
