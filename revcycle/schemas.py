"""Declared layouts of the hospital sources and of the warehouse tables.

Column names here are the normalized (trimmed, lower-cased) forms. Source tables
are read by name, never by position, so a landed file whose headers come in
another order or case still lines up.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Hospital sources in precedence order: the name tags every row as source_hospital
# and its last letter, upper-cased, prefixes the cross-hospital patient ID.
HOSPITALS = ("hospital_a", "hospital_b")


def source_table(hospital: str, entity: str) -> str:
    """Name of a hospital's raw table, e.g. ``hospital_a_claims``."""
    return f"{hospital}_{entity}"


# Patient layout after conforming (extract_patients' output order, before the tags).
PATIENT_COLUMNS = (
    ("patientid", T.StringType()),
    ("firstname", T.StringType()),
    ("lastname", T.StringType()),
    ("middlename", T.StringType()),
    ("ssn", T.StringType()),
    ("phonenumber", T.StringType()),
    ("gender", T.StringType()),
    ("dateofbirth", T.DateType()),
    ("address", T.StringType()),
    ("modifieddate", T.DateType()),
    ("email", T.StringType()),
    ("insurance", T.StringType()),
)

# Hospital B's patient headers that differ from the shared layout.
PATIENT_RENAMES = {
    "id": "patientid",
    "f_name": "firstname",
    "l_name": "lastname",
    "m_name": "middlename",
    "phone_number": "phonenumber",
    "dob": "dateofbirth",
}

PROVIDER_COLUMNS = (
    ("providerid", T.StringType()),
    ("firstname", T.StringType()),
    ("lastname", T.StringType()),
    ("specialization", T.StringType()),
    ("deptid", T.StringType()),
    ("npi", T.LongType()),
)

TRANSACTION_COLUMNS = (
    ("transactionid", T.StringType()),
    ("encounterid", T.StringType()),
    ("patientid", T.StringType()),
    ("providerid", T.StringType()),
    ("deptid", T.StringType()),
    ("visitdate", T.DateType()),
    ("servicedate", T.DateType()),
    ("paiddate", T.DateType()),
    ("visittype", T.StringType()),
    ("amount", T.DoubleType()),
    ("amounttype", T.StringType()),
    ("paidamount", T.DoubleType()),
    ("claimid", T.StringType()),
    ("payorid", T.StringType()),
    ("procedurecode", T.LongType()),
    ("icdcode", T.StringType()),
    ("lineofbusiness", T.StringType()),
    ("medicaidid", T.StringType()),
    ("medicareid", T.StringType()),
    ("insertdate", T.DateType()),
    ("modifieddate", T.DateType()),
)

# Landed claim files, in hospital A's column order. Dates arrive as text.
CLAIM_COLUMNS = (
    ("claimid", T.StringType()),
    ("transactionid", T.StringType()),
    ("patientid", T.StringType()),
    ("encounterid", T.StringType()),
    ("providerid", T.StringType()),
    ("deptid", T.StringType()),
    ("servicedate", T.StringType()),
    ("claimdate", T.StringType()),
    ("payorid", T.StringType()),
    ("claimamount", T.DoubleType()),
    ("paidamount", T.DoubleType()),
    ("claimstatus", T.StringType()),
    ("payortype", T.StringType()),
    ("procedurecode", T.LongType()),
    ("insertdate", T.StringType()),
    ("modifieddate", T.StringType()),
    ("paiddate", T.StringType()),
)

# A claim file is accepted only with these columns.
CLAIM_REQUIRED = ("claimid", "patientid", "claimamount", "paidamount", "claimstatus")

# Patient snapshot layout fed to history tracking.
SNAPSHOT_COLUMNS = (
    ("load_date", T.DateType()),
    ("patientid", T.StringType()),
    ("firstname", T.StringType()),
    ("lastname", T.StringType()),
    ("gender", T.StringType()),
    ("dateofbirth", T.DateType()),
    ("insurance", T.StringType()),
)

# Columns whose change opens a new patient version.
TRACKED_COLUMNS = ("firstname", "lastname", "gender", "dateofbirth", "insurance")

# Fields a patient record must have; reported before defaults are filled.
REQUIRED_PATIENT_FIELDS = (
    "patientid",
    "firstname",
    "lastname",
    "gender",
    "dateofbirth",
    "insurance",
)

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


# Warehouse (star schema) layouts.
DIM_PATIENTS = T.StructType(
    [
        T.StructField("patient_key", T.LongType()),
        T.StructField("patientid", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dateofbirth", T.DateType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("unified_patient_id", T.StringType()),
        T.StructField("source_hospital", T.StringType()),
    ]
)

DIM_PROVIDERS = T.StructType(
    [
        T.StructField("provider_key", T.LongType()),
        T.StructField("providerid", T.StringType()),
        T.StructField("providername", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("source_hospital", T.StringType()),
    ]
)

DIM_PROCEDURES = T.StructType(
    [
        T.StructField("procedure_key", T.LongType()),
        T.StructField("procedurecode", T.StringType()),
        T.StructField("proceduredescription", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date_value", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month_name", T.StringType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_key", T.LongType()),
        T.StructField("transactionid", T.StringType()),
        T.StructField("patient_key", T.LongType()),
        T.StructField("provider_key", T.LongType()),
        T.StructField("procedure_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("billed_amount", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("source_hospital", T.StringType()),
    ]
)

FACT_CLAIMS = T.StructType(
    [
        T.StructField("claim_key", T.LongType()),
        T.StructField("claimid", T.StringType()),
        T.StructField("patient_key", T.LongType()),
        T.StructField("provider_key", T.LongType()),
        T.StructField("procedure_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("claim_amount", MONEY),
        T.StructField("paid_amount", MONEY),
        T.StructField("claim_status", T.StringType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("modified_date", T.DateType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("source_hospital", T.StringType()),
    ]
)

PATIENT_HISTORY = T.StructType(
    [
        T.StructField("patient_key", T.LongType()),
        T.StructField("patientid", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dateofbirth", T.DateType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

STAR_TABLES = {
    "dim_patients": DIM_PATIENTS,
    "dim_providers": DIM_PROVIDERS,
    "dim_procedures": DIM_PROCEDURES,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_claims": FACT_CLAIMS,
}

# Output folder of each star table when exported as text.
STAR_FOLDERS = {
    "dim_patients": "dim_outputs",
    "dim_providers": "dim_outputs",
    "dim_procedures": "dim_outputs",
    "dim_date": "dim_outputs",
    "fact_transactions": "fact_outputs",
    "fact_claims": "fact_outputs",
}
