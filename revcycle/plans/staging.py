"""Staging jobs: extract the hospital sources, ingest claim files, clean.

Each job writes its table to the warehouse of its input folder, as a new
version, and returns the rows read back from that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.cleaning import clean_claims as clean_claim_rows
from ..operators.cleaning import clean_patients as clean_patient_rows
from ..session import warehouse_root
from ..sources import extract, tables, versioned
from ..sources.claim_files import ingest_claim_files
from ..sources.warehouse import Warehouse
from .common_sql import CLAIMS_CTE, TRANSACTIONS_CTE

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def warehouse_for(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, base_dir))


def extracted_patients(spark: SparkSession, base_dir: str, strict: bool = True) -> extract.Extract:
    return extract.extract_patients(extract.parquet_readers(spark, base_dir, "patients"), strict)


EXTRACT_STATUS = "source string, accepted boolean, rows bigint, error string"


def write_extract(spark: SparkSession, wh: Warehouse, name: str, ex: extract.Extract) -> DataFrame:
    """Write an extracted table, then its per-source status; return the table.

    Row counts are the metrics observed while the table was written.
    """
    wh.write(name, ex.frame)
    wh.write(f"{name}_status", spark.createDataFrame(ex.status_rows(), EXTRACT_STATUS))
    return wh.read(name)


def extract_patients(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Both hospitals' patients on one layout, tagged, with the cross-hospital ID.

    With ``strict``, a source that can't be read stops the job before anything is replaced.
    """
    wh = warehouse_for(spark, base_dir)
    return write_extract(spark, wh, "extracted_patients", extracted_patients(spark, base_dir, strict))


def extract_transactions(spark: SparkSession, base_dir: str, start=None, end=None, strict: bool = False) -> DataFrame:
    """Both hospitals' transactions, optionally within a paid-date range."""
    ex = extract.extract_transactions(
        extract.parquet_readers(spark, base_dir, "transactions"), start=start, end=end, strict=strict
    )
    return write_extract(spark, warehouse_for(spark, base_dir), "extracted_transactions", ex)


def extract_providers(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Both hospitals' providers with a source tag."""
    ex = extract.extract_providers(extract.parquet_readers(spark, base_dir, "providers"), strict)
    return write_extract(spark, warehouse_for(spark, base_dir), "extracted_providers", ex)


def claim_file_readers(spark: SparkSession, folder: str) -> dict:
    """Readers of the claim files in ``folder``: Parquet entries named ``*claims*``."""
    fs_names = versioned.list_entries(spark, folder)
    names = sorted(
        n[: -len(".parquet")] for n in fs_names if n.endswith(".parquet") and "claims" in n
    )
    return {n: (lambda n=n: tables.read_table(spark, folder, n)) for n in names}


def ingest_claim_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept each landed claim file that has the required columns; land each one.

    Every accepted file is written as its own extracted table; the per-file status
    (accepted, rows, missing columns) is written beside them.
    """
    wh = warehouse_for(spark, base_dir)
    ingest = ingest_claim_files(claim_file_readers(spark, base_dir))
    counts = {}
    for name, df in ingest.accepted.items():
        counts[name] = wh.write_counted(f"{name}_extracted", df)
    wh.write("claim_file_status", ingest.status(spark, counts))
    if not ingest.accepted:
        return spark.createDataFrame([], _ingested_schema())
    frames = [wh.read(f"{name}_extracted") for name in ingest.accepted]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _ingested_schema():
    s = schemas.struct_of(schemas.CLAIM_COLUMNS)
    return s.add("source_file", "string")


def clean_patients(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned patients, one row per cross-hospital ID."""
    wh = warehouse_for(spark, base_dir)
    wh.write("cleaned_patients", clean_patient_rows(extracted_patients(spark, base_dir).frame, as_of))
    return wh.read("cleaned_patients")


def clean_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned claims of every landed claim file, appended; an empty table when none exists."""
    wh = warehouse_for(spark, base_dir)
    ingest = ingest_claim_files(claim_file_readers(spark, base_dir))
    rows = ingest.rows if ingest.rows is not None else spark.createDataFrame([], _ingested_schema())
    source = F.regexp_extract(F.col("source_file"), r"^(hospital_[a-z0-9]+)", 1)
    cleaned = clean_claim_rows(rows.withColumn("source_hospital", source))
    wh.write("cleaned_claims", cleaned)
    return wh.read("cleaned_claims")


AGE_BANDS = ((17, "0-17"), (34, "18-34"), (49, "35-49"), (64, "50-64"))


def age_band(age):
    band = F.when(age.isNull(), "unknown").when(age < 0, "invalid")
    for upper, label in AGE_BANDS:
        band = band.when(age <= upper, label)
    return band.otherwise("65+")


def patient_mix_by_age_band(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned patients per hospital and age band on ``as_of``."""
    cleaned = clean_patient_rows(extracted_patients(spark, base_dir).frame, as_of)
    return cleaned.groupBy("source_hospital", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("patients")
    )


def stage_row_counts(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Patient rows per hospital as read, as cleaned and as kept in the dimension.

    Runs the three patient stages, each writing its table, and takes every count
    from metrics observed during those writes.
    """
    from .star import dim_patients_rows

    wh = warehouse_for(spark, base_dir)
    ex = extracted_patients(spark, base_dir)
    wh.write("extracted_patients", ex.frame)
    read = ex.counts()
    cleaned = clean_patient_rows(wh.read("extracted_patients"), as_of)
    cleaned_counts = _write_counted_by_source(wh, "cleaned_patients", cleaned)
    dim = dim_patients_rows(wh.read("cleaned_patients"), as_of)
    dim_counts = _write_counted_by_source(wh, "dim_patients", dim)
    rows = []
    for h in schemas.HOSPITALS:
        c, d = cleaned_counts.get(h, 0), dim_counts.get(h, 0)
        rows.append((h, read.get(h, 0), c, d, c - d))
    return spark.createDataFrame(
        rows,
        "source_hospital string, rows_read bigint, rows_cleaned bigint, "
        "rows_in_dimension bigint, rows_dropped bigint",
    )


def _write_counted_by_source(wh: Warehouse, name: str, df: DataFrame) -> dict[str, int]:
    from pyspark.sql import Observation

    obs = Observation(f"by_source_{name}")
    metrics = [
        F.count_if(F.col("source_hospital") == h).alias(h) for h in schemas.HOSPITALS
    ]
    wh.write(name, df.observe(obs, *metrics))
    return {h: int(v) for h, v in obs.get.items()}


_PATIENT_FIELDS = (
    "patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dateofbirth, "
    "address, modifieddate, email, insurance"
)

EXTRACT_PATIENTS_SQL = f"""SELECT {_PATIENT_FIELDS}, source_hospital,
       upper(replace(source_hospital, 'hospital_', '')) || '-' || patientid AS unified_patient_id
FROM (
  SELECT PatientID AS patientid, FirstName AS firstname, LastName AS lastname,
         MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phonenumber, Gender AS gender,
         DOB AS dateofbirth, Address AS address, ModifiedDate AS modifieddate,
         CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS insurance,
         'hospital_a' AS source_hospital
  FROM hospital_a_patients
  UNION ALL
  SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
         Email, Insurance, 'hospital_b' FROM hospital_b_patients)"""

EXTRACT_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS_CTE} SELECT * FROM transactions"""

EXTRACT_PROVIDERS_SQL = """SELECT ProviderID AS providerid, FirstName AS firstname, LastName AS lastname,
       Specialization AS specialization, DeptID AS deptid, NPI AS npi, 'hospital_a' AS source_hospital
FROM hospital_a_providers
UNION ALL
SELECT ProviderID, FirstName, LastName, Specialization, DeptID, NPI, 'hospital_b' FROM hospital_b_providers"""

INGEST_CLAIM_FOLDER_SQL = """SELECT claimid, transactionid, patientid, encounterid, providerid, deptid,
       servicedate, claimdate, payorid, claimamount, paidamount, claimstatus, payortype,
       procedurecode, insertdate, modifieddate, paiddate, 'hospital_a_claims' AS source_file
FROM hospital_a_claims
UNION ALL
SELECT claimid, transactionid, patientid, encounterid, providerid, deptid,
       servicedate, claimdate, payorid, claimamount, paidamount, claimstatus, payortype,
       procedurecode, insertdate, modifieddate, paiddate, 'hospital_b_claims'
FROM hospital_b_claims"""


def _title(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all({col}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
        f"THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '') END"
    )


# Cleaned patients (as_of 2025-01-01); the inputs hold no repeated patient IDs.
CLEAN_PATIENTS_SQL = f"""WITH p AS ({EXTRACT_PATIENTS_SQL}),
c AS (
  SELECT patientid, {_title('firstname')} AS firstname, {_title('lastname')} AS lastname,
         {_title('middlename')} AS middlename, ssn,
         CASE WHEN length(regexp_replace(phonenumber, '[^\\p{{Nd}}]', '', 'g')) >= 10
              THEN regexp_replace(phonenumber, '[^\\p{{Nd}}]', '', 'g') END AS phonenumber,
         gender, dateofbirth, address, modifieddate, email, insurance, source_hospital,
         unified_patient_id,
         coalesce(regexp_matches(email, '^[^@]+@[^@]+\\.[^@]'), false) AS email_valid,
         CAST(trunc(date_diff('day', dateofbirth, DATE '2025-01-01') / 365.25) AS INTEGER) AS age,
         CAST(year(modifieddate) AS INTEGER) AS year, CAST(month(modifieddate) AS INTEGER) AS month,
         CAST(quarter(modifieddate) AS INTEGER) AS quarter, dayname(modifieddate) AS dayofweek
  FROM p)
SELECT patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dateofbirth, address,
       modifieddate, email, insurance, source_hospital, unified_patient_id, email_valid,
       CASE WHEN email_valid THEN '' ELSE 'Invalid Email' END AS data_quality_flag,
       age, year, month, quarter, dayofweek
FROM c"""

PATIENT_MIX_BY_AGE_BAND_SQL = f"""WITH c AS ({CLEAN_PATIENTS_SQL})
SELECT source_hospital,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'invalid' WHEN age <= 17 THEN '0-17'
            WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64'
            ELSE '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS patients
FROM c GROUP BY 1, 2"""

STAGE_ROW_COUNTS_SQL = f"""WITH p AS ({EXTRACT_PATIENTS_SQL})
SELECT source_hospital, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT patientid) AS BIGINT) AS rows_cleaned,
       CAST(count(DISTINCT CASE WHEN dateofbirth IS NOT NULL THEN patientid END) AS BIGINT)
         AS rows_in_dimension,
       CAST(count(DISTINCT patientid)
            - count(DISTINCT CASE WHEN dateofbirth IS NOT NULL THEN patientid END) AS BIGINT)
         AS rows_dropped
FROM p GROUP BY 1"""

CLEAN_CLAIMS_SQL = f"""WITH {CLAIMS_CTE}
SELECT claimid, patientid, providerid, claim_amount, paid_amount, claim_status,
       CASE WHEN paid_amount IS NULL THEN 'Pending' WHEN paid_amount = 0 THEN 'Denied'
            WHEN paid_amount < claim_amount THEN 'Partial' ELSE 'Paid' END AS payment_category,
       CASE WHEN claim_amount <> 0
            THEN CAST(paid_amount AS DOUBLE) / CAST(claim_amount AS DOUBLE) * 100 END
         AS insurance_coverage_pct,
       claim_date, CAST(year(claim_date) AS INTEGER) AS year,
       CAST(month(claim_date) AS INTEGER) AS month, CAST(quarter(claim_date) AS INTEGER) AS quarter,
       dayname(claim_date) AS weekday, modified_date, paid_date, procedurecode, source_hospital
FROM claims"""
