"""Audit jobs over the raw hospital tables, and the summary that runs them all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..operators.cleaning import clean_patients
from ..operators.star import dim_date_rows
from ..sources import extract, tables
from .common_sql import RAW_CLAIMS_CTE, TRANSACTIONS_CTE, date_text
from .staging import DEFAULT_AS_OF, warehouse_for


def _patients(spark, base_dir):
    return extract.extract_patients(extract.parquet_readers(spark, base_dir, "patients"), strict=True).frame


def key_sets(spark: SparkSession, base_dir: str) -> audit.KeySets:
    """The keys that the dimensions resolve.

    Patient IDs are written and read back: a join with a plain scan lets adaptive execution
    split the rows of a hot patient, a join with an aggregate does not.
    """
    wh = warehouse_for(spark, base_dir)
    wh.write("resolvable_patients", audit.resolvable_patients(_patients(spark, base_dir)))
    return audit.KeySets(
        wh.read("resolvable_patients"),
        audit.provider_ids(tables.hospital_providers(spark, base_dir)),
        audit.procedure_code_set(tables.procedure_codes(spark, base_dir)),
    )


def _txn_orphans(kind):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return audit.transaction_orphans(
            tables.hospital_transactions(spark, base_dir), key_sets(spark, base_dir), kind
        )

    return job


def _claim_orphans(kind):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return audit.claim_orphans(
            tables.hospital_claims(spark, base_dir), key_sets(spark, base_dir), kind
        )

    return job


audit_txn_orphan_patient = _txn_orphans(audit.PATIENT_KEY)
audit_txn_orphan_patient.__doc__ = "Transactions whose patient matches no patient dimension row."
audit_txn_orphan_provider = _txn_orphans(audit.PROVIDER_KEY)
audit_txn_orphan_provider.__doc__ = "Transactions whose provider matches no provider row."
audit_txn_orphan_procedure = _txn_orphans(audit.PROCEDURE_KEY)
audit_txn_orphan_procedure.__doc__ = "Transactions whose procedure code is not listed."
audit_txn_orphan_date = _txn_orphans(audit.DATE_KEY)
audit_txn_orphan_date.__doc__ = "Transactions without a paid date."
audit_claim_orphan_patient = _claim_orphans(audit.PATIENT_KEY)
audit_claim_orphan_patient.__doc__ = "Claim rows whose patient matches no patient dimension row."
audit_claim_orphan_provider = _claim_orphans(audit.PROVIDER_KEY)
audit_claim_orphan_provider.__doc__ = "Claim rows whose provider matches no provider row."
audit_claim_orphan_procedure = _claim_orphans(audit.PROCEDURE_KEY)
audit_claim_orphan_procedure.__doc__ = "Claim rows whose procedure code is not listed."
audit_claim_orphan_date = _claim_orphans(audit.DATE_KEY)
audit_claim_orphan_date.__doc__ = "Claim rows whose claim date is null or not a valid date."


def audit_txn_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with any unresolved dimension key, flagged per key."""
    return audit.transaction_null_keys(
        tables.hospital_transactions(spark, base_dir), key_sets(spark, base_dir)
    )


def audit_claim_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows with any unresolved dimension key, flagged per key."""
    return audit.claim_null_keys(tables.hospital_claims(spark, base_dir), key_sets(spark, base_dir))


def audit_txn_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose paid amount is zero or negative."""
    return audit.transaction_amounts(tables.hospital_transactions(spark, base_dir))


def audit_claim_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows billed at zero or less, or paid a negative amount."""
    return audit.claim_amounts(tables.hospital_claims(spark, base_dir))


def audit_dates(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Date dimension rows that are null or after ``as_of``."""
    dim = dim_date_rows(
        tables.hospital_transactions(spark, base_dir), tables.hospital_claims(spark, base_dir)
    )
    return audit.invalid_dates(dim, as_of)


def required_field_offenders(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return audit.required_fields(clean_patients(_patients(spark, base_dir), as_of))


def required_fields_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """The required-field audit written to the warehouse, and its offending row count."""
    wh = warehouse_for(spark, base_dir)
    n = wh.write_counted("audit_required_fields", required_field_offenders(spark, base_dir))
    return wh.read("audit_required_fields"), n


def audit_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned patients missing any required field, before defaults are filled."""
    return required_fields_report(spark, base_dir)[0]


def first_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five patients, by cross-hospital ID, failing the required-field audit."""
    return audit.first_offenders(required_field_offenders(spark, base_dir))


PRIMARY_KEYS = (
    ("hospital_a_patients", "PatientID"),
    ("hospital_b_patients", "ID"),
    ("hospital_a_providers", "ProviderID"),
    ("hospital_b_providers", "ProviderID"),
    ("hospital_a_transactions", "TransactionID"),
    ("hospital_b_transactions", "TransactionID"),
    ("hospital_a_claims", "ClaimID"),
    ("hospital_b_claims", "ClaimID"),
    ("cpt_codes", "cpt_code"),
)


def _col_named(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.strip().lower() == name.lower():
            return c
    raise KeyError(name)


def audit_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or repeated values of each table's declared or business key."""
    parts = []
    for table_name, key in PRIMARY_KEYS:
        df = tables.read_table(spark, base_dir, table_name)
        parts.append(audit.repeated_keys(df, table_name, _col_named(df, key)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared hospital tables, their undeclared extra columns and longer text limits.
CONSTRAINED_TABLES = (
    "hospital_a_patients",
    "hospital_b_patients",
    "hospital_a_providers",
    "hospital_b_providers",
    "hospital_a_transactions",
    "hospital_b_transactions",
)
UNDECLARED = {"hospital_b_patients": ("Email", "Insurance")}
LONG_TEXT = {"Address": 100}


def audit_column_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaches of the declared not-null and length rules per table, column and rule."""
    parts = []
    for table_name in CONSTRAINED_TABLES:
        df = tables.read_table(spark, base_dir, table_name)
        skip = {c.lower() for c in UNDECLARED.get(table_name, ())}
        declared = [c for c in df.columns if c.lower() not in skip]
        parts.append(audit.column_rule_counts(df, table_name, declared, LONG_TEXT))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDITS = {
    "audit_txn_orphan_patient": audit_txn_orphan_patient,
    "audit_txn_orphan_provider": audit_txn_orphan_provider,
    "audit_txn_orphan_procedure": audit_txn_orphan_procedure,
    "audit_txn_orphan_date": audit_txn_orphan_date,
    "audit_claim_orphan_patient": audit_claim_orphan_patient,
    "audit_claim_orphan_provider": audit_claim_orphan_provider,
    "audit_claim_orphan_procedure": audit_claim_orphan_procedure,
    "audit_claim_orphan_date": audit_claim_orphan_date,
    "audit_txn_amount": audit_txn_amount,
    "audit_claim_amount": audit_claim_amount,
    "audit_dates": audit_dates,
    "audit_claim_null_keys": audit_claim_null_keys,
    "audit_txn_null_keys": audit_txn_null_keys,
    "audit_required_fields": required_field_offenders,
    "audit_primary_keys": audit_primary_keys,
    "audit_column_constraints": audit_column_constraints,
}


def write_audits(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Write every audit's offending rows as its own table; return the counts.

    Each fact is scanned once: the rows with any finding are written as an
    issues table, and the twelve key and amount audits are read off it. Counts
    are observed during each write; for the column rules the count is the
    number of (column, rule) rows with violations.
    """
    wh = warehouse_for(spark, base_dir)
    sets = key_sets(spark, base_dir)
    wh.write("audit_txn_issues", audit.transaction_issues(tables.hospital_transactions(spark, base_dir), sets))
    wh.write("audit_claim_issues", audit.claim_issues(tables.hospital_claims(spark, base_dir), sets))
    frames = {
        **audit.audits_from_transaction_issues(wh.read("audit_txn_issues")),
        **audit.audits_from_claim_issues(wh.read("audit_claim_issues")),
        "audit_dates": audit_dates(spark, base_dir),
        "audit_required_fields": required_field_offenders(spark, base_dir),
        "audit_primary_keys": audit_primary_keys(spark, base_dir),
        "audit_column_constraints": audit_column_constraints(spark, base_dir),
    }
    counts = {}
    for name in AUDITS:
        obs = Observation(f"audit_{name}")
        offending = (
            F.count_if(F.col("violations") > 0)
            if name == "audit_column_constraints"
            else F.count(F.lit(1))
        )
        wh.write(name, frames[name].observe(obs, offending.alias("n")))
        counts[name] = int(obs.get["n"])
    return counts


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every audit, write its rows, and report how many rows each found."""
    counts = write_audits(spark, base_dir)
    return spark.createDataFrame(list(counts.items()), "audit_name string, offending_rows bigint")


_PATIENT_KEYS_CTE = """pkeys AS (
  SELECT 'A-' || PatientID AS k FROM hospital_a_patients WHERE PatientID IS NOT NULL AND DOB IS NOT NULL
  UNION SELECT 'B-' || ID FROM hospital_b_patients WHERE ID IS NOT NULL AND DOB IS NOT NULL),
provkeys AS (SELECT ProviderID AS k FROM hospital_a_providers UNION SELECT ProviderID FROM hospital_b_providers),
codekeys AS (SELECT DISTINCT cpt_code AS k FROM cpt_codes)"""


def _probe_sql(kind: str) -> str:
    return {
        "patient": "upper(replace(source_hospital, 'hospital_', '')) || '-' || patientid",
        "provider": "providerid",
        "procedure": "procedurecode",
    }[kind]


def _keyset_sql(kind: str) -> str:
    return {"patient": "pkeys", "provider": "provkeys", "procedure": "codekeys"}[kind]


def _orphan_sql(rows_cte: str, rows: str, fact: str, id_col: str, kind: str) -> str:
    shown = {"patient": "patientid", "provider": "providerid", "procedure": "procedurecode"}[kind]
    return f"""WITH {rows_cte}, {_PATIENT_KEYS_CTE}
SELECT 'Orphaned {kind}_key in {fact}' AS issue, source_hospital, {id_col}, {shown}
FROM {rows} r WHERE NOT EXISTS (SELECT 1 FROM {_keyset_sql(kind)} s WHERE s.k = {_probe_sql(kind)})"""


AUDIT_TXN_ORPHAN_PATIENT_SQL = _orphan_sql(TRANSACTIONS_CTE, "transactions", "fact_transactions", "transactionid", "patient")
AUDIT_TXN_ORPHAN_PROVIDER_SQL = _orphan_sql(TRANSACTIONS_CTE, "transactions", "fact_transactions", "transactionid", "provider")
AUDIT_TXN_ORPHAN_PROCEDURE_SQL = _orphan_sql(TRANSACTIONS_CTE, "transactions", "fact_transactions", "transactionid", "procedure")
AUDIT_TXN_ORPHAN_DATE_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT 'Orphaned date_key in fact_transactions' AS issue, source_hospital, transactionid, paiddate
FROM transactions WHERE paiddate IS NULL"""
AUDIT_CLAIM_ORPHAN_PATIENT_SQL = _orphan_sql(RAW_CLAIMS_CTE, "raw_claims", "fact_claims", "claimid", "patient")
AUDIT_CLAIM_ORPHAN_PROVIDER_SQL = _orphan_sql(RAW_CLAIMS_CTE, "raw_claims", "fact_claims", "claimid", "provider")
AUDIT_CLAIM_ORPHAN_PROCEDURE_SQL = _orphan_sql(RAW_CLAIMS_CTE, "raw_claims", "fact_claims", "claimid", "procedure")
AUDIT_CLAIM_ORPHAN_DATE_SQL = f"""WITH {RAW_CLAIMS_CTE}
SELECT 'Orphaned date_key in fact_claims' AS issue, source_hospital, claimid, claimdate
FROM raw_claims WHERE {date_text('claimdate')} IS NULL"""


def _null_keys_sql(rows_cte: str, rows: str, fact: str, id_col: str, date_missing: str) -> str:
    flags = ", ".join(
        f"NOT EXISTS (SELECT 1 FROM {_keyset_sql(k)} s WHERE s.k = {_probe_sql(k)}) AS missing_{k}_key"
        for k in ("patient", "provider", "procedure")
    )
    return f"""WITH {rows_cte}, {_PATIENT_KEYS_CTE},
f AS (SELECT source_hospital, {id_col}, {flags}, {date_missing} AS missing_date_key FROM {rows})
SELECT 'NULL foreign keys in {fact}' AS issue, * FROM f
WHERE missing_patient_key OR missing_provider_key OR missing_procedure_key OR missing_date_key"""


AUDIT_TXN_NULL_KEYS_SQL = _null_keys_sql(
    TRANSACTIONS_CTE, "transactions", "fact_transactions", "transactionid", "paiddate IS NULL"
)
AUDIT_CLAIM_NULL_KEYS_SQL = _null_keys_sql(
    RAW_CLAIMS_CTE, "raw_claims", "fact_claims", "claimid", f"{date_text('claimdate')} IS NULL"
)

AUDIT_TXN_AMOUNT_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT 'Invalid transaction amount <= 0' AS issue, source_hospital, transactionid,
       CAST(paidamount AS DECIMAL(18,2)) AS amount
FROM transactions WHERE CAST(paidamount AS DECIMAL(18,2)) <= 0"""

AUDIT_CLAIM_AMOUNT_SQL = f"""WITH {RAW_CLAIMS_CTE}
SELECT 'Invalid claim_amount or paid_amount in claims' AS issue, source_hospital, claimid,
       CAST(claimamount AS DECIMAL(18,2)) AS claim_amount, CAST(paidamount AS DECIMAL(18,2)) AS paid_amount
FROM raw_claims
WHERE CAST(claimamount AS DECIMAL(18,2)) <= 0 OR CAST(paidamount AS DECIMAL(18,2)) < 0"""

AUDIT_DATES_SQL = f"""WITH {TRANSACTIONS_CTE}, {RAW_CLAIMS_CTE},
d AS (SELECT paiddate AS v FROM transactions UNION SELECT {date_text('claimdate')} FROM raw_claims)
SELECT 'Invalid future or null date_value in dim_date' AS issue,
       CAST(strftime(v, '%Y%m%d') AS INTEGER) AS date_key, v AS date_value
FROM d WHERE v IS NOT NULL AND v > DATE '2025-01-01'"""

_REQ_FIELDS_SQL = """SELECT source_hospital, unified_patient_id,
       concat_ws(',', CASE WHEN patientid IS NULL THEN 'patientid' END,
                 CASE WHEN firstname IS NULL THEN 'firstname' END,
                 CASE WHEN lastname IS NULL THEN 'lastname' END,
                 CASE WHEN gender IS NULL THEN 'gender' END,
                 CASE WHEN dateofbirth IS NULL THEN 'dateofbirth' END,
                 CASE WHEN insurance IS NULL THEN 'insurance' END) AS missing_fields
FROM p"""


def _required_sql(patients_sql: str) -> str:
    return f"""WITH p AS ({patients_sql}), r AS ({_REQ_FIELDS_SQL})
SELECT * FROM r WHERE missing_fields <> ''"""


def _first_sql(patients_sql: str) -> str:
    return f"""WITH p AS ({patients_sql}), r AS ({_REQ_FIELDS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY unified_patient_id) AS INTEGER) AS position
FROM r WHERE missing_fields <> '' ORDER BY unified_patient_id LIMIT 5"""


def _pk_sql() -> str:
    parts = [
        f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
        for t, k in PRIMARY_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS_SQL = _pk_sql()


def required_fields_sql(patients_sql: str) -> str:
    return _required_sql(patients_sql)


def first_offenders_sql(patients_sql: str) -> str:
    return _first_sql(patients_sql)


def _extracted_patients_sql() -> str:
    from .staging import EXTRACT_PATIENTS_SQL

    return EXTRACT_PATIENTS_SQL


AUDIT_REQUIRED_FIELDS_SQL = required_fields_sql(_extracted_patients_sql())
FIRST_OFFENDERS_SQL = first_offenders_sql(_extracted_patients_sql())
