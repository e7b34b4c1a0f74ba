"""Extraction of the hospital sources into one conformed table per entity.

Each source is read by its own header (names trimmed and lower-cased, then
aliased onto the shared layout), tagged with its hospital and appended by name.
A source that cannot be read is skipped and reported unless ``strict`` is set.
Per-source row counts are observed while the rows are written, so no count
re-reads the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import unified_patient_id
from ..operators import conform as cf
from . import tables

Reader = Callable[[], DataFrame]


@dataclass
class Extract:
    """An extracted table, the sources it came from and those that failed."""

    frame: DataFrame
    observations: dict[str, Observation] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)

    def counts(self) -> dict[str, int]:
        """Rows per source; valid after an action on ``frame`` has completed."""
        return {src: int(obs.get.get("rows", 0)) for src, obs in self.observations.items()}

    def status_rows(self) -> list[tuple[str, bool, int | None, str | None]]:
        counts = self.counts()
        rows = [(s, True, counts.get(s), None) for s in self.observations]
        rows += [(s, False, None, err) for s, err in self.failed.items()]
        return rows


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{name}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def extract_sources(
    readers: Mapping[str, Reader],
    shape: Callable[[DataFrame, str], DataFrame],
    strict: bool = False,
) -> Extract:
    """Read, shape and append every source; skip failures unless ``strict``."""
    frames, observations, failed = [], {}, {}
    for name, read in readers.items():
        try:
            shaped = shape(read(), name)
        except Exception as exc:  # a source that cannot be read or conformed
            if strict:
                raise RuntimeError(f"source {name} could not be read") from exc
            failed[name] = f"{type(exc).__name__}: {exc}"
            continue
        shaped, obs = _observed(shaped, name)
        frames.append(shaped)
        observations[name] = obs
    if not frames:
        raise RuntimeError(f"no source could be read: {failed}")
    return Extract(cf.union_sources(frames), observations, failed)


def parquet_readers(spark: SparkSession, base_dir: str, entity: str) -> dict[str, Reader]:
    """Readers of each hospital's table of ``entity`` under ``base_dir``."""
    return {
        h: (lambda t=schemas.source_table(h, entity): tables.read_table(spark, base_dir, t))
        for h in schemas.HOSPITALS
    }


def shape_patients(df: DataFrame, source: str) -> DataFrame:
    df = cf.rename_columns(cf.normalize_headers(df), schemas.PATIENT_RENAMES)
    df = cf.require_columns(df, ["patientid"], source)
    df = cf.tag_source(cf.conform(df, schemas.PATIENT_COLUMNS, keep_extra=True), source)
    return df.withColumn("unified_patient_id", unified_patient_id("source_hospital", "patientid"))


def shape_transactions(df: DataFrame, source: str, date_column: str = "paiddate", start=None, end=None) -> DataFrame:
    df = cf.require_columns(cf.normalize_headers(df), ["transactionid"], source)
    df = cf.filter_date_range(cf.conform(df, schemas.TRANSACTION_COLUMNS), date_column, start, end)
    return cf.tag_source(df, source)


def shape_providers(df: DataFrame, source: str) -> DataFrame:
    df = cf.require_columns(cf.normalize_headers(df), ["providerid"], source)
    return cf.tag_source(cf.conform(df, schemas.PROVIDER_COLUMNS), source)


def extract_patients(readers: Mapping[str, Reader], strict: bool = False) -> Extract:
    """Both hospitals' patients on one layout with hospital tag and cross-hospital ID."""
    return extract_sources(readers, shape_patients, strict)


def extract_transactions(
    readers: Mapping[str, Reader], start=None, end=None, strict: bool = False, date_column: str = "paiddate"
) -> Extract:
    """All hospitals' transactions, optionally limited to a paid-date range.

    The range filter sits directly on the scan, so it is pushed into the Parquet
    reader (or the JDBC query) rather than applied after the read.
    """
    return extract_sources(
        readers, lambda df, s: shape_transactions(df, s, date_column, start, end), strict
    )


def extract_providers(readers: Mapping[str, Reader], strict: bool = False) -> Extract:
    """All hospitals' providers with a source tag."""
    return extract_sources(readers, shape_providers, strict)
