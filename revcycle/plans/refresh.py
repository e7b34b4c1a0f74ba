"""The nightly refresh: every stage from raw tables to the published warehouse.

Each stage replaces whole tables by writing new versions, and the patient
history skips loads it already reflects, so rerunning the refresh after a
failed stage redoes the remaining work without duplicating rows or versions.
Readers keep seeing the previous versions until each new one has committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import kpi
from ..sources import tables
from ..sources import warehouse as wh_ops
from . import audits, history, staging, star
from .staging import DEFAULT_AS_OF, warehouse_for


def nightly_refresh(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole refresh and return the KPI scorecard of the refreshed claims."""
    wh = warehouse_for(spark, base_dir)
    staging.extract_patients(spark, base_dir, strict=True)
    staging.extract_transactions(spark, base_dir, strict=True)
    staging.extract_providers(spark, base_dir, strict=True)
    staging.ingest_claim_folder(spark, base_dir)
    staging.clean_patients(spark, base_dir, as_of)
    cleaned_claims = staging.clean_claims(spark, base_dir)
    star.write_star_schema(spark, base_dir, wh, as_of)

    snaps = tables.patient_snapshots(spark, base_dir)
    store = history.PatientHistoryStore(spark, wh.root + "/patient_history_incremental")
    store.apply_all(snaps, history.snapshot_loads(snaps))
    wh.write("patient_history", store.read())

    audit_counts = audits.write_audits(spark, base_dir)
    wh.write(
        "audit_summary",
        spark.createDataFrame(list(audit_counts.items()), "audit_name string, offending_rows bigint"),
    )
    loads = wh_ops.load_manifest(spark, star.star_set(wh), schemas=schemas.STAR_TABLES).collect()
    if failed := [tuple(row) for row in loads if "failed" in row]:
        raise RuntimeError(f"catalog loads failed: {failed}")
    return kpi.scorecard(cleaned_claims)
