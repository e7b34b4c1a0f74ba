"""Spark session settings and the shared storage root used by the jobs.

Every job that writes (stage tables, versioned history, checkpoints, streaming
state) writes under one root. On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
temporary folder, which is only acceptable because everything then runs on one
machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and coalesces shuffle
# partitions from runtime statistics, and splits skewed join partitions; ANSI mode
# turns silent overflow and bad casts into errors, so the column helpers use the
# try_* forms wherever a bad value is expected.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "revcycle",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is created and registered
    as the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="revcycle-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the storage root, e.g. ``work_path(spark, 'warehouse')``."""
    return "/".join([storage_root(spark), *parts])


# Version of the stored layout (table folders, changelogs, stream checkpoints).
# A change that older stored state cannot be read with gets a new number, and
# with it a fresh warehouse next to the old one.
WAREHOUSE_LAYOUT = 6


def warehouse_root(spark: SparkSession, base_dir: str) -> str:
    """Default warehouse folder for tables derived from the raw tables at ``base_dir``.

    Each input folder gets its own warehouse, so rerunning a job on the same input
    finds its earlier tables, while different inputs never merge into one table.
    """
    import hashlib

    clean = base_dir.rstrip("/")
    tag = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    name = clean.rsplit("/", 1)[-1] or "root"
    return work_path(spark, "warehouse", f"layout-{WAREHOUSE_LAYOUT}", f"{name}-{tag}")
