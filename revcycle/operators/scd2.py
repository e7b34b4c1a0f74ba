"""Type 2 patient history: one-pass build, incremental merge and point-in-time lookups.

A snapshot load is a dated set of patient rows; a patient absent from a load has
no news. Versions change only when a tracked column differs (null equal to
null) from the patient's current version.

Two ways to the same history:

* :func:`history_from_snapshots` builds every version of every patient in one
  pass: dedupe each (load, patient), then a window per patient marks the loads
  whose tracked values differ from the previous load's. One shuffle by patient,
  independent of the number of loads.
* :func:`merge_load` applies one more load to a stored history with a single
  full outer join of the current rows against the load; older versions pass
  through untouched.

Both give keys in order of (effective date, patient ID), so a history built in
one pass equals the same loads merged one by one, key for key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .keys import assign_keys

HISTORY_COLUMNS = tuple(schemas.PATIENT_HISTORY.fieldNames())


def dedupe_loads(
    snapshots: DataFrame, key: str = "patientid", tracked: Sequence[str] = schemas.TRACKED_COLUMNS
) -> DataFrame:
    """One row per (load_date, key): the row smallest in the tracked columns.

    Struct ordering compares the tracked columns in order, strings in binary
    order and nulls first. A partial aggregate, so repeats collapse map-side.
    """
    picked = snapshots.groupBy("load_date", key).agg(
        F.min(F.struct(*[F.col(c) for c in tracked])).alias("__t")
    )
    return picked.select("load_date", key, *[F.col(f"__t.{c}").alias(c) for c in tracked])


def _same(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def history_from_snapshots(
    snapshots: DataFrame,
    key: str = "patientid",
    tracked: Sequence[str] = schemas.TRACKED_COLUMNS,
    key_start: int = 1,
    with_keys: bool = True,
) -> DataFrame:
    """Every version of every patient after applying all loads oldest first.

    Without ``with_keys`` the surrogate key is left out, which spares the key
    assignment when only versions and validity ranges are needed.
    """
    loads = dedupe_loads(snapshots, key, tracked)
    by_load = Window.partitionBy(key).orderBy("load_date")
    prev = F.lag(F.struct(*[F.col(c) for c in tracked])).over(by_load)
    with_prev = loads.withColumn("__prev", prev)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"__prev.{c}").eqNullSafe(F.col(c))
    opens = with_prev.where(F.col("__prev").isNull() | ~same).drop("__prev")
    by_version = Window.partitionBy(key).orderBy("load_date")
    versions = opens.select(
        key,
        F.row_number().over(by_version).cast("int").alias("version"),
        *tracked,
        F.col("load_date").alias("effective_date"),
        F.lead("load_date").over(by_version).alias("expiry_date"),
    ).withColumn("is_current", F.col("expiry_date").isNull())
    if not with_keys:
        return versions.select(key, "version", *tracked, "effective_date", "expiry_date", "is_current")
    keyed = assign_keys(versions, ["effective_date", key], "patient_key", start=key_start)
    return keyed.select("patient_key", key, "version", *tracked, "effective_date", "expiry_date", "is_current")


def classify_load(
    current: DataFrame,
    load_rows: DataFrame,
    key: str = "patientid",
    tracked: Sequence[str] = schemas.TRACKED_COLUMNS,
) -> DataFrame:
    """Each patient of one (deduplicated) load as 'new', 'changed' or 'unchanged'."""
    cur = current.select(key, "version", *tracked).alias("c")
    inc = load_rows.select(key, *tracked).alias("i")
    joined = inc.join(cur, F.col(f"i.{key}") == F.col(f"c.{key}"), "left")
    change = (
        F.when(F.col("c.version").isNull(), F.lit("new"))
        .when(_same(tracked, "i", "c"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        F.col(f"i.{key}").alias(key),
        change.alias("change_type"),
        F.col("c.version").cast("int").alias("prior_version"),
    )


def merge_load(
    history: DataFrame,
    load_rows: DataFrame,
    load_date: dt.date,
    next_key: int,
    key: str = "patientid",
    tracked: Sequence[str] = schemas.TRACKED_COLUMNS,
) -> DataFrame:
    """Apply one deduplicated load to a stored history; return the whole new history.

    Current rows meet the load in one full outer join. A changed patient's
    current row is closed on ``load_date`` and a version + 1 opens; a new patient
    opens version 1; unchanged and absent patients keep their row. Closed rows
    pass through. New versions get gapless keys from ``next_key`` in patient ID
    order.
    """
    day = F.lit(load_date).cast("date")
    old = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("c")
    inc = load_rows.select(key, *tracked).alias("i")
    joined = cur.join(inc, F.col(f"c.{key}") == F.col(f"i.{key}"), "full_outer")
    has_cur, has_inc = F.col(f"c.{key}").isNotNull(), F.col(f"i.{key}").isNotNull()
    changed = has_cur & has_inc & ~_same(tracked, "c", "i")
    opens = (has_inc & ~has_cur) | changed

    kept = joined.where(has_cur).select(
        F.col("c.patient_key").alias("patient_key"),
        F.col(f"c.{key}").alias(key),
        F.col("c.version").alias("version"),
        *[F.col(f"c.{t}").alias(t) for t in tracked],
        F.col("c.effective_date").alias("effective_date"),
        F.when(changed, day).otherwise(F.col("c.expiry_date")).alias("expiry_date"),
        (~changed).alias("is_current"),
    )
    opened = joined.where(opens).select(
        F.col(f"i.{key}").alias(key),
        F.coalesce(F.col("c.version") + 1, F.lit(1)).cast("int").alias("version"),
        *[F.col(f"i.{t}").alias(t) for t in tracked],
        day.alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )
    opened = assign_keys(opened, [key], "patient_key", start=next_key)
    cols = ["patient_key", key, "version", *tracked, "effective_date", "expiry_date", "is_current"]
    return old.select(*cols).unionByName(kept.select(*cols)).unionByName(opened.select(*cols))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def version_as_of(history: DataFrame, day: dt.date | Column) -> DataFrame:
    """The version of each patient in effect on ``day`` (half-open validity ranges)."""
    d = day if isinstance(day, Column) else F.lit(day).cast("date")
    return history.where(
        (F.col("effective_date") <= d) & (F.col("expiry_date").isNull() | (d < F.col("expiry_date")))
    )


def latest_snapshot_rows(snapshots: DataFrame, key: str = "patientid") -> DataFrame:
    """Each patient's row in the latest load containing it (its current values).

    Two partial aggregates: the smallest row per (load, patient), then the row of
    the latest load per patient.
    """
    tracked = list(schemas.TRACKED_COLUMNS)
    per_load = dedupe_loads(snapshots, key, tracked)
    latest = per_load.groupBy(key).agg(
        F.max(F.struct("load_date", *[F.col(c) for c in tracked])).alias("__r")
    )
    return latest.select(key, *[F.col(f"__r.{c}").alias(c) for c in ["load_date", *tracked]])


def attach_version(
    facts: DataFrame,
    history: DataFrame,
    day_col: str,
    key: str = "patientid",
    take: Sequence[str] = ("version", "insurance"),
) -> DataFrame:
    """Left-join each fact row to the version in effect on its ``day_col``.

    An equi-join on the patient with the validity range as a join condition;
    validity ranges never overlap, so each fact row gets at most one version and
    the row count is kept. With a history read from a written table, adaptive
    execution splits the rows of a hot patient.
    """
    h = history.select(F.col(key).alias("__hk"), *take, "effective_date", "expiry_date")
    d = F.col(day_col)
    cond = (
        (facts[key] == h["__hk"])
        & (h["effective_date"] <= d)
        & (h["expiry_date"].isNull() | (d < h["expiry_date"]))
    )
    return facts.join(h, cond, "left").drop("__hk", "effective_date", "expiry_date")


def changes_by_load(
    snapshots: DataFrame, key: str = "patientid", tracked: Sequence[str] = schemas.TRACKED_COLUMNS
) -> DataFrame:
    """Per load: patients in it, and how many are new, changed, unchanged or absent.

    One pass: each (load, patient) row is compared with the same patient's row in
    its previous load (its current version then), inside one window per patient.
    Absent patients are those seen in an earlier load but not in this one; the
    running count of patients seen runs over the per-load table, one row per load.
    """
    loads = dedupe_loads(snapshots, key, tracked)
    prev = F.lag(F.struct(*[F.col(c) for c in tracked])).over(
        Window.partitionBy(key).orderBy("load_date")
    )
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"__prev.{c}").eqNullSafe(F.col(c))
    kinds = loads.withColumn("__prev", prev).select(
        "load_date",
        F.when(F.col("__prev").isNull(), "new").when(same, "unchanged").otherwise("changed").alias("kind"),
    )
    per_load = kinds.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("kind") == "new").alias("new_patients"),
        F.count_if(F.col("kind") == "changed").alias("changed_patients"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged_patients"),
    )
    # One row per load: a bounded table, safe to window in one task.
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("new_patients").over(earlier), F.lit(0))
    return per_load.withColumn(
        "absent_patients", (known - F.col("changed_patients") - F.col("unchanged_patients")).cast("bigint")
    ).orderBy("load_date")
