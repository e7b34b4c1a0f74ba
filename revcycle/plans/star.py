"""Star schema jobs: each dimension and fact, and the whole set written together.

Keys are deterministic functions of the input (gapless in a fixed order), so a
fact built on its own carries the same keys as the dimensions built beside it.
``build_star_schema`` writes all six tables and then a set record naming the six
version folders; readers of the set see the previous set until the new record
exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import keys as key_ops
from ..operators import star as star_ops
from ..operators.cleaning import clean_claims, clean_patients
from ..sources import extract, tables
from ..sources.warehouse import Warehouse
from .common_sql import RAW_CLAIMS_CTE, TRANSACTIONS_CTE, date_text
from .staging import CLEAN_CLAIMS_SQL, CLEAN_PATIENTS_SQL, DEFAULT_AS_OF, warehouse_for

dim_patients_rows = star_ops.dim_patients_rows

STAR_SET = "star_set"


def _cleaned_patients(spark, base_dir, as_of):
    ex = extract.extract_patients(extract.parquet_readers(spark, base_dir, "patients"), strict=True)
    return clean_patients(ex.frame, as_of)


def _dims(spark: SparkSession, base_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "dim_patients": star_ops.dim_patients_rows(_cleaned_patients(spark, base_dir, as_of), as_of),
        "dim_providers": star_ops.dim_providers_rows(tables.hospital_providers(spark, base_dir)),
        "dim_procedures": star_ops.dim_procedures_rows(tables.procedure_codes(spark, base_dir)),
    }


def _lookup(dims: dict[str, DataFrame]) -> star_ops.StarDims:
    return star_ops.StarDims(dims["dim_patients"], dims["dim_providers"], dims["dim_procedures"])


def _positioned_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned claim rows carrying their landed position, for the claim fact's keys."""
    raw = star_ops.with_landed_position(tables.hospital_claims(spark, base_dir))
    return clean_claims(raw, extra_columns=(star_ops.LANDED_POSITION,))


def _written(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    wh.write(name, df)
    return wh.read(name)


def build_dim_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider dimension: full names, gapless keys by hospital then provider ID."""
    rows = star_ops.dim_providers_rows(tables.hospital_providers(spark, base_dir))
    return _written(warehouse_for(spark, base_dir), "dim_providers", rows)


def build_dim_procedures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procedure dimension: distinct code and description pairs with gapless keys."""
    rows = star_ops.dim_procedures_rows(tables.procedure_codes(spark, base_dir))
    return _written(warehouse_for(spark, base_dir), "dim_procedures", rows)


def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension over every observed paid date and claim date."""
    rows = star_ops.dim_date_rows(
        tables.hospital_transactions(spark, base_dir), tables.hospital_claims(spark, base_dir)
    )
    return _written(warehouse_for(spark, base_dir), "dim_date", rows).orderBy("date_value")


def build_dim_patients(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Initial patient dimension; also writes the required-field audit of its input."""
    from ..operators.audit import required_fields

    wh = warehouse_for(spark, base_dir)
    cleaned = _cleaned_patients(spark, base_dir, as_of)
    wh.write("audit_required_fields", required_fields(cleaned))
    return _written(wh, "dim_patients", star_ops.dim_patients_rows(cleaned, as_of))


def build_fact_transactions(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Transaction fact with resolved keys and amounts in cents."""
    rows = star_ops.fact_transactions_rows(
        tables.hospital_transactions(spark, base_dir), _lookup(_dims(spark, base_dir, as_of))
    )
    return _written(warehouse_for(spark, base_dir), "fact_transactions", rows)


def build_fact_claims(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Claim fact from cleaned claims with resolved keys and dates."""
    rows = star_ops.fact_claims_rows(_positioned_claims(spark, base_dir), _lookup(_dims(spark, base_dir, as_of)))
    return _written(warehouse_for(spark, base_dir), "fact_claims", rows)


def write_star_schema(spark: SparkSession, base_dir: str, wh: Warehouse, as_of: dt.date) -> dict[str, int]:
    """Write the six star tables as one set; return their row counts.

    Dimensions are written first and the facts resolve their keys against the
    written dimension versions, so every fact key names a row of the set. The set
    record (table → version) is written last and is the switch to the new set.
    """
    counts: dict[str, int] = {}
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame) -> None:
        counts[name] = wh.write_counted(name, df)
        paths[name] = wh.path(name)

    for name, df in _dims(spark, base_dir, as_of).items():
        put(name, df)
    put(
        "dim_date",
        star_ops.dim_date_rows(
            tables.hospital_transactions(spark, base_dir), tables.hospital_claims(spark, base_dir)
        ),
    )
    written = _lookup(
        {n: spark.read.parquet(paths[n]) for n in ("dim_patients", "dim_providers", "dim_procedures")}
    )
    put("fact_transactions", star_ops.fact_transactions_rows(tables.hospital_transactions(spark, base_dir), written))
    put("fact_claims", star_ops.fact_claims_rows(_positioned_claims(spark, base_dir), written))
    record = [(n, paths[n], counts[n]) for n in schemas.STAR_TABLES]
    wh.write(STAR_SET, spark.createDataFrame(record, "table_name string, path string, row_count bigint"))
    return counts


def star_set(wh: Warehouse) -> dict[str, str]:
    """Folders of the six tables of the newest complete star set."""
    return {r.table_name: r.path for r in wh.read(STAR_SET).collect()}


def build_star_schema(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build and write the whole star schema; one row per table with its row count."""
    counts = write_star_schema(spark, base_dir, warehouse_for(spark, base_dir), as_of)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless 1..N transaction keys by hospital then transaction ID."""
    txn = tables.hospital_transactions(spark, base_dir).select("source_hospital", "transactionid")
    return key_ops.assign_keys(txn, ["source_hospital", "transactionid"], "row_key").select(
        "source_hospital", "transactionid", "row_key"
    )


ASSIGN_SURROGATE_KEYS_SQL = """SELECT source_hospital, transactionid,
       CAST(row_number() OVER (ORDER BY source_hospital, transactionid) AS BIGINT) AS row_key
FROM (SELECT 'hospital_a' AS source_hospital, TransactionID AS transactionid FROM hospital_a_transactions
      UNION ALL SELECT 'hospital_b', TransactionID FROM hospital_b_transactions)"""

BUILD_DIM_PROVIDERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY source_hospital, providerid) AS BIGINT)
         AS provider_key,
       providerid, coalesce(firstname, '') || ' ' || coalesce(lastname, '') AS providername,
       specialization AS specialty, deptid AS department, CAST(npi AS VARCHAR) AS npi, source_hospital
FROM (SELECT ProviderID AS providerid, FirstName AS firstname, LastName AS lastname,
             Specialization AS specialization, DeptID AS deptid, NPI AS npi, 'hospital_a' AS source_hospital
      FROM hospital_a_providers
      UNION ALL SELECT ProviderID, FirstName, LastName, Specialization, DeptID, NPI, 'hospital_b'
      FROM hospital_b_providers)"""

BUILD_DIM_PROCEDURES_SQL = """SELECT CAST(row_number() OVER (ORDER BY cpt_code, description NULLS FIRST) AS BIGINT)
         AS procedure_key,
       CAST(cpt_code AS VARCHAR) AS procedurecode, description AS proceduredescription
FROM (SELECT DISTINCT cpt_code, procedure_code_description AS description FROM cpt_codes)"""

BUILD_DIM_DATE_SQL = f"""WITH {TRANSACTIONS_CTE}, {RAW_CLAIMS_CTE},
d AS (
  SELECT DISTINCT date_value FROM (
    SELECT paiddate AS date_value FROM transactions
    UNION ALL SELECT {date_text('claimdate')} FROM raw_claims)
  WHERE date_value IS NOT NULL)
SELECT CAST(strftime(date_value, '%Y%m%d') AS INTEGER) AS date_key, date_value,
       CAST(day(date_value) AS INTEGER) AS day, CAST(month(date_value) AS INTEGER) AS month,
       CAST(year(date_value) AS INTEGER) AS year, CAST(quarter(date_value) AS INTEGER) AS quarter,
       dayname(date_value) AS day_name, monthname(date_value) AS month_name
FROM d ORDER BY date_value"""

BUILD_DIM_PATIENTS_SQL = f"""WITH c AS ({CLEAN_PATIENTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY unified_patient_id) AS BIGINT) AS patient_key,
       patientid, coalesce(firstname, 'Unknown') AS firstname, coalesce(lastname, 'Unknown') AS lastname,
       coalesce(gender, 'Other') AS gender, dateofbirth, insurance,
       DATE '2025-01-01' AS effective_date, CAST(NULL AS DATE) AS expiry_date,
       true AS is_current, 1 AS version, unified_patient_id, source_hospital
FROM c WHERE patientid IS NOT NULL AND dateofbirth IS NOT NULL"""

BUILD_FACT_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS_CTE},
dp AS ({BUILD_DIM_PATIENTS_SQL}),
prov AS (SELECT providerid, min(provider_key) AS provider_key FROM ({BUILD_DIM_PROVIDERS_SQL}) GROUP BY 1),
proc AS (SELECT procedurecode, min(procedure_key) AS procedure_key
         FROM ({BUILD_DIM_PROCEDURES_SQL}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t.source_hospital, t.transactionid) AS BIGINT) AS transaction_key,
       t.transactionid, dp.patient_key, prov.provider_key, proc.procedure_key,
       CAST(strftime(t.paiddate, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(t.paidamount AS DECIMAL(18,2)) AS amount, CAST(t.amount AS DECIMAL(18,2)) AS billed_amount,
       t.amounttype AS payment_status, t.source_hospital
FROM transactions t
LEFT JOIN dp ON dp.unified_patient_id = upper(replace(t.source_hospital, 'hospital_', '')) || '-' || t.patientid
LEFT JOIN prov ON prov.providerid = t.providerid
LEFT JOIN proc ON proc.procedurecode = CAST(t.procedurecode AS VARCHAR)"""

# The claim fact's rows apart from claim_key: rows tied on the key's order
# columns may take their consecutive keys in either order, so the keys are
# checked separately against that order.
FACT_CLAIMS_WITHOUT_KEY_SQL = f"""WITH c AS ({CLEAN_CLAIMS_SQL}),
dp AS ({BUILD_DIM_PATIENTS_SQL}),
prov AS (SELECT providerid, min(provider_key) AS provider_key FROM ({BUILD_DIM_PROVIDERS_SQL}) GROUP BY 1),
proc AS (SELECT procedurecode, min(procedure_key) AS procedure_key
         FROM ({BUILD_DIM_PROCEDURES_SQL}) GROUP BY 1)
SELECT c.claimid, dp.patient_key, prov.provider_key, proc.procedure_key,
       CAST(strftime(c.claim_date, '%Y%m%d') AS INTEGER) AS date_key,
       c.claim_amount, c.paid_amount, c.claim_status, c.claim_date, c.modified_date, c.paid_date,
       c.source_hospital
FROM c
LEFT JOIN dp ON dp.unified_patient_id = upper(replace(c.source_hospital, 'hospital_', '')) || '-' || c.patientid
LEFT JOIN prov ON prov.providerid = c.providerid
LEFT JOIN proc ON proc.procedurecode = CAST(c.procedurecode AS VARCHAR)"""
