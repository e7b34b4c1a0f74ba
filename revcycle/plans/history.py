"""Patient history jobs over the dated snapshot loads.

The stored history is a versioned table: each applied load writes a new
version and only then becomes current, and an applied-load record is written
after it. A rerun skips every load dated on or before the latest one already
reflected, so a restart after a stop, or a replay of applied loads, changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import scd2
from ..operators.cleaning import clean_claims
from ..operators.kpi import gender_mix, insurance_mix
from ..sources import tables, text_files, versioned
from .common_sql import RAW_CLAIMS_CTE, date_text
from .staging import warehouse_for

LOAD_LOG_SCHEMA = "load_date date, history_version int, new_versions bigint"


def snapshot_loads(snapshots: DataFrame) -> list[dt.date]:
    """The distinct load dates, oldest first (one small row per load)."""
    return sorted(r[0] for r in snapshots.select("load_date").distinct().collect() if r[0] is not None)


def scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every patient after applying all loads in order; written."""
    wh = warehouse_for(spark, base_dir)
    wh.write("patient_history", scd2.history_from_snapshots(tables.patient_snapshots(spark, base_dir)))
    return wh.read("patient_history")


def _default_load(snapshots: DataFrame, load_date: dt.date | None) -> dt.date:
    if load_date is not None:
        return load_date
    return snapshot_loads(snapshots)[-1]


def _history_before(spark, snapshots: DataFrame, load_date: dt.date, with_keys: bool = True) -> DataFrame:
    earlier = snapshots.where(F.col("load_date") < F.lit(load_date))
    if earlier.isEmpty():
        return spark.createDataFrame([], schemas.PATIENT_HISTORY)
    return scd2.history_from_snapshots(earlier, with_keys=with_keys)


def classify_changes(spark: SparkSession, base_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Each patient of load L as new, changed or unchanged against the history before L."""
    snaps = tables.patient_snapshots(spark, base_dir)
    day = _default_load(snaps, load_date)
    current = scd2.current_rows(_history_before(spark, snaps, day, with_keys=False))
    rows = scd2.dedupe_loads(snaps.where(F.col("load_date") == F.lit(day)))
    return scd2.classify_load(current, rows)


@dataclass
class LoadReport:
    applied: list[dt.date] = field(default_factory=list)
    skipped: list[dt.date] = field(default_factory=list)


class PatientHistoryStore:
    """A stored patient history that snapshot loads are merged into, one at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = versioned.table(spark, f"{root}/history")
        self.log = versioned.table(spark, f"{root}/applied_loads")

    def read(self) -> DataFrame:
        return self.history.read(schema=schemas.PATIENT_HISTORY)

    def applied_loads(self) -> DataFrame:
        return self.log.read(schema=self.spark.createDataFrame([], LOAD_LOG_SCHEMA).schema)

    def watermark(self) -> tuple[dt.date | None, int]:
        """Latest load reflected in the history, and the next free patient key."""
        stats = self.read().agg(F.max("effective_date"), F.max("patient_key")).first()
        logged = self.applied_loads().agg(F.max("load_date")).first()[0]
        latest = max([d for d in (stats[0], logged) if d is not None], default=None)
        return latest, int(stats[1] or 0) + 1

    def seed(self, history: DataFrame) -> None:
        """Store an existing history as the starting version."""
        self.history.write(history.select(*scd2.HISTORY_COLUMNS))

    def apply(self, snapshots: DataFrame, load_date: dt.date) -> bool:
        """Merge one load; False when the history already reflects it.

        A job that stopped between writing the history and its log left the newest load
        unrecorded; that record is then made up for.
        """
        latest, next_key = self.watermark()
        if latest is not None and load_date <= latest:
            if load_date == latest and self.applied_loads().where(F.col("load_date") == F.lit(load_date)).isEmpty():
                self._record(load_date, self.history.current_version())
            return False
        rows = scd2.dedupe_loads(snapshots.where(F.col("load_date") == F.lit(load_date)))
        merged = scd2.merge_load(self.read(), rows, load_date, next_key)
        self._record(load_date, self.history.write(merged))
        return True

    def _record(self, load_date: dt.date, version: int) -> None:
        new_versions = self.read().where(F.col("effective_date") == F.lit(load_date)).count()
        log = self.applied_loads().unionByName(
            self.spark.createDataFrame([(load_date, version, new_versions)], LOAD_LOG_SCHEMA)
        )
        self.log.write(log)

    def apply_all(self, snapshots: DataFrame, loads: list[dt.date]) -> LoadReport:
        report = LoadReport()
        for day in sorted(loads):
            (report.applied if self.apply(snapshots, day) else report.skipped).append(day)
        return report


def scd2_merge(spark: SparkSession, base_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Merge load L into the history of the loads before it; keep all older history."""
    snaps = tables.patient_snapshots(spark, base_dir)
    day = _default_load(snaps, load_date)
    root = warehouse_for(spark, base_dir).root + f"/patient_history_merge_{day:%Y%m%d}"
    store = PatientHistoryStore(spark, root)
    if not store.history.exists():
        store.seed(_history_before(spark, snaps, day))
    store.apply(snaps, day)
    return store.read()


def scd2_restart_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every load, then replay them all as a restart would; history is unchanged."""
    snaps = tables.patient_snapshots(spark, base_dir)
    loads = snapshot_loads(snaps)
    store = PatientHistoryStore(spark, warehouse_for(spark, base_dir).root + "/patient_history_incremental")
    store.apply_all(snaps, loads)
    replay = store.apply_all(snaps, loads)
    if replay.applied:
        raise RuntimeError(f"replayed loads were applied again: {replay.applied}")
    return store.read()


def export_history_csv(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Write the history as one headed text folder (a new version under ``root``).

    Returns the rows read back with the history schema.
    """
    path = text_files.export_csv_version(spark, history, root)
    return text_files.read_csv(spark, path, schemas.PATIENT_HISTORY)


def export_patient_history_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every history version as headed comma-separated text; return it read back."""
    wh = warehouse_for(spark, base_dir)
    history = scd2.history_from_snapshots(tables.patient_snapshots(spark, base_dir))
    return export_history_csv(spark, history, wh.root + "/exports/dim_patients_history_csv")


def patient_version_as_of(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 6, 15)) -> DataFrame:
    """Each patient's version and details in effect on ``day``."""
    history = scd2.history_from_snapshots(tables.patient_snapshots(spark, base_dir), with_keys=False)
    return scd2.version_as_of(history, day).select(
        "patientid", "version", *schemas.TRACKED_COLUMNS
    )


def claims_with_patient_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dated claim row with the patient's version and insurer on the claim date."""
    history = scd2_history(spark, base_dir)
    claims = clean_claims(tables.hospital_claims(spark, base_dir)).where(
        F.col("claim_date").isNotNull()
    )
    joined = scd2.attach_version(claims.select("claimid", "source_hospital", "patientid", "claim_date"), history, "claim_date")
    return joined.select("claimid", "source_hospital", "patientid", "claim_date", "version", "insurance")


def history_changes_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot load: patients in it, new, changed, unchanged, and absent ones."""
    return scd2.changes_by_load(tables.patient_snapshots(spark, base_dir))


def kpi_gender_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current patients per gender."""
    return gender_mix(scd2.latest_snapshot_rows(tables.patient_snapshots(spark, base_dir)))


def kpi_insurance_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current patients per insurer with percentage shares."""
    return insurance_mix(scd2.latest_snapshot_rows(tables.patient_snapshots(spark, base_dir)))


_DEDUPED_LOADS = """loads AS (
  SELECT load_date, patientid, firstname, lastname, gender, dateofbirth, insurance FROM (
    SELECT *, row_number() OVER (
      PARTITION BY load_date, patientid
      ORDER BY firstname NULLS FIRST, lastname NULLS FIRST, gender NULLS FIRST,
               dateofbirth NULLS FIRST, insurance NULLS FIRST) AS rn
    FROM patient_snapshots) WHERE rn = 1)"""

# Versions open at the first load and wherever a tracked value differs from the
# patient's previous load; keys follow (effective date, patient ID).
SCD2_HISTORY_SQL = f"""WITH {_DEDUPED_LOADS},
marked AS (
  SELECT *, lag(struct_pack(firstname, lastname, gender, dateofbirth, insurance))
              OVER (PARTITION BY patientid ORDER BY load_date) AS prev
  FROM loads),
opens AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(firstname, lastname, gender, dateofbirth, insurance)),
versions AS (
  SELECT patientid, CAST(row_number() OVER (PARTITION BY patientid ORDER BY load_date) AS INTEGER) AS version,
         firstname, lastname, gender, dateofbirth, insurance, load_date AS effective_date,
         lead(load_date) OVER (PARTITION BY patientid ORDER BY load_date) AS expiry_date
  FROM opens)
SELECT CAST(row_number() OVER (ORDER BY effective_date, patientid) AS BIGINT) AS patient_key,
       patientid, version, firstname, lastname, gender, dateofbirth, insurance,
       effective_date, expiry_date, expiry_date IS NULL AS is_current
FROM versions"""

PATIENT_VERSION_AS_OF_SQL = f"""WITH h AS ({SCD2_HISTORY_SQL})
SELECT patientid, version, firstname, lastname, gender, dateofbirth, insurance FROM h
WHERE effective_date <= DATE '2024-06-15' AND (expiry_date IS NULL OR DATE '2024-06-15' < expiry_date)"""

CLASSIFY_CHANGES_SQL = f"""WITH {_DEDUPED_LOADS},
latest AS (SELECT max(load_date) AS d FROM patient_snapshots),
before AS (
  SELECT l.* FROM loads l, latest WHERE l.load_date < latest.d),
cur AS (
  SELECT patientid, count(*) AS version,
         arg_max(struct_pack(firstname, lastname, gender, dateofbirth, insurance), load_date) AS vals
  FROM (SELECT *, lag(struct_pack(firstname, lastname, gender, dateofbirth, insurance))
                    OVER (PARTITION BY patientid ORDER BY load_date) AS prev FROM before)
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(firstname, lastname, gender, dateofbirth, insurance)
  GROUP BY patientid),
inc AS (SELECT l.* FROM loads l, latest WHERE l.load_date = latest.d)
SELECT inc.patientid,
       CASE WHEN cur.patientid IS NULL THEN 'new'
            WHEN cur.vals IS NOT DISTINCT FROM struct_pack(inc.firstname, inc.lastname, inc.gender,
                                                           inc.dateofbirth, inc.insurance)
            THEN 'unchanged' ELSE 'changed' END AS change_type,
       CAST(cur.version AS INTEGER) AS prior_version
FROM inc LEFT JOIN cur ON inc.patientid = cur.patientid"""

CLAIMS_WITH_PATIENT_VERSION_SQL = f"""WITH h AS ({SCD2_HISTORY_SQL}), {RAW_CLAIMS_CTE},
c AS (SELECT claimid, source_hospital, patientid, {date_text('claimdate')} AS claim_date FROM raw_claims)
SELECT c.claimid, c.source_hospital, c.patientid, c.claim_date, h.version, h.insurance
FROM c LEFT JOIN h ON c.patientid = h.patientid AND h.effective_date <= c.claim_date
     AND (h.expiry_date IS NULL OR c.claim_date < h.expiry_date)
WHERE c.claim_date IS NOT NULL"""

_CURRENT = f"""WITH {_DEDUPED_LOADS},
cur AS (SELECT arg_max(struct_pack(gender, insurance), load_date) AS v FROM loads GROUP BY patientid)"""

KPI_GENDER_MIX_SQL = f"""{_CURRENT}
SELECT v.gender AS gender, CAST(count(*) AS BIGINT) AS patient_count FROM cur GROUP BY 1"""

KPI_INSURANCE_MIX_SQL = f"""{_CURRENT}
SELECT v.insurance AS insurance, CAST(count(*) AS BIGINT) AS patient_count,
       CAST(round(CAST(count(*) AS DECIMAL(38,0)) * 100 / sum(count(*)) OVER (), 2) AS DOUBLE) AS percentage
FROM cur GROUP BY 1"""

HISTORY_CHANGES_BY_LOAD_SQL = f"""WITH {_DEDUPED_LOADS},
k AS (
  SELECT load_date,
         CASE WHEN prev IS NULL THEN 'new'
              WHEN prev IS NOT DISTINCT FROM struct_pack(firstname, lastname, gender, dateofbirth, insurance)
              THEN 'unchanged' ELSE 'changed' END AS kind
  FROM (SELECT *, lag(struct_pack(firstname, lastname, gender, dateofbirth, insurance))
                    OVER (PARTITION BY patientid ORDER BY load_date) AS prev FROM loads)),
c AS (
  SELECT load_date, count(*) AS patients, count(*) FILTER (WHERE kind = 'new') AS new_patients,
         count(*) FILTER (WHERE kind = 'changed') AS changed_patients,
         count(*) FILTER (WHERE kind = 'unchanged') AS unchanged_patients
  FROM k GROUP BY 1)
SELECT load_date, CAST(patients AS BIGINT) AS patients, CAST(new_patients AS BIGINT) AS new_patients,
       CAST(changed_patients AS BIGINT) AS changed_patients,
       CAST(unchanged_patients AS BIGINT) AS unchanged_patients,
       CAST(coalesce(sum(new_patients) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - changed_patients - unchanged_patients AS BIGINT) AS absent_patients
FROM c"""
