"""Claim and service-line reports over both hospitals' raw tables.

The SQL constants state, for DuckDB over the raw tables, what each job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..operators.cleaning import clean_claims
from ..operators.latest import latest_claims, latest_raw_claims
from ..session import warehouse_root
from ..sources import tables, versioned
from .common_sql import CLAIM_FIELDS, CLAIMS_CTE, RAW_CLAIMS_CTE, TRANSACTIONS_CTE, date_text, pct

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def revenue_by_hospital(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed, paid and collection rate per hospital."""
    return reports.revenue_by_hospital(clean_claims(tables.hospital_claims(spark, base_dir)))


def payer_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, billed and paid per claim month and payer type."""
    claims = clean_claims(tables.hospital_claims(spark, base_dir), extra_columns=("payortype",))
    return reports.payer_mix_monthly(claims)


def denial_rate_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim volume, denials and denial rate per provider."""
    return reports.denial_rate_by_provider(clean_claims(tables.hospital_claims(spark, base_dir)))


def monthly_claims_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly claim volume, approvals, denials, amounts and collection rate."""
    return reports.monthly_claims_trend(clean_claims(tables.hospital_claims(spark, base_dir)))


def specialty_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service lines, billed and paid per hospital and provider specialty."""
    return reports.specialty_revenue(
        tables.hospital_transactions(spark, base_dir), tables.hospital_providers(spark, base_dir)
    )


def top_procedures_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k procedure codes with the most paid revenue across both hospitals."""
    return reports.top_procedures_by_revenue(
        tables.hospital_transactions(spark, base_dir), tables.procedure_codes(spark, base_dir), k
    )


def duplicate_claim_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows landed more than once, identical in every column."""
    return reports.duplicate_rows(tables.hospital_claims(spark, base_dir))


def cross_hospital_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bare patient IDs used at both hospitals."""
    pats = tables.hospital_patients_raw(spark, base_dir)
    return reports.cross_hospital_collisions(
        pats.where("source_hospital = 'hospital_a'"), pats.where("source_hospital = 'hospital_b'")
    )


def provider_npi_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """NPIs listed under more than one provider ID across both hospitals."""
    return reports.npi_duplicates(tables.hospital_providers(spark, base_dir))


def claim_transaction_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims versus billed service lines per hospital and claim ID."""
    return reports.claim_transaction_match(
        tables.hospital_claims(spark, base_dir), tables.hospital_transactions(spark, base_dir)
    )


def ar_aging(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open latest claims per hospital and age bucket on ``as_of``."""
    return reports.ar_aging(latest_claims(tables.hospital_claims(spark, base_dir)), as_of)


def patient_balance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, billed, paid and outstanding balance per patient and hospital."""
    return reports.patient_balances(latest_claims(tables.hospital_claims(spark, base_dir)))


def late_lines_by_service_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service lines recorded more than 30 days after service, per hospital and month."""
    return reports.late_lines_by_service_month(tables.hospital_transactions(spark, base_dir))


def claim_submission_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from service to claim over each claim's latest record, per hospital and service month."""
    return reports.submission_lag_by_service_month(latest_raw_claims(tables.hospital_claims(spark, base_dir)))


def provider_productivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service lines, distinct encounters and patients, billed and paid per provider and month."""
    return reports.provider_productivity(tables.hospital_transactions(spark, base_dir))


def payer_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, denials, amounts, collection rate and days to pay per hospital and payer type."""
    latest = clean_claims(latest_raw_claims(tables.hospital_claims(spark, base_dir)), ("payortype",))
    return reports.payer_scorecard(latest)


def denial_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, denials, denial rate and denied billed amount per payer type and procedure code."""
    latest = clean_claims(latest_raw_claims(tables.hospital_claims(spark, base_dir)), ("payortype",))
    return reports.denial_drivers(latest)


def merge_latest_claims(spark: SparkSession, target_root: str, incoming_raw: DataFrame) -> DataFrame:
    """Upsert landed claim rows into the stored latest-record table at ``target_root``.

    The stored table keeps each key's winning landed row in full, so a later merge
    can rank it against new rows; the new state is written as a new version and
    then becomes current. Merging rows already applied writes an equal table.
    """
    store = versioned.table(spark, target_root)
    merged_input = incoming_raw
    if store.exists():
        merged_input = store.read().unionByName(incoming_raw)
    merged = latest_raw_claims(merged_input)
    store.write(merged)
    return store.read()


def upsert_latest_claims(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Merge all claim rows into the latest-record claims table; return its rows."""
    target = target_root or f"{warehouse_root(spark, base_dir)}/claims_latest"
    stored = merge_latest_claims(spark, target, tables.hospital_claims(spark, base_dir))
    return clean_claims(stored).select(*LATEST_OUTPUT)


LATEST_OUTPUT = (
    "source_hospital",
    "claimid",
    "patientid",
    "providerid",
    "claim_amount",
    "paid_amount",
    "claim_status",
    "claim_date",
    "modified_date",
    "paid_date",
    "procedurecode",
)

REVENUE_BY_HOSPITAL_SQL = f"""WITH {CLAIMS_CTE}
SELECT source_hospital, CAST(count(*) AS BIGINT) AS claim_rows,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid,
       {pct('sum(paid_amount)', 'sum(claim_amount)')} AS collection_rate_percent
FROM claims GROUP BY source_hospital"""

PAYER_MIX_MONTHLY_SQL = f"""WITH {CLAIMS_CTE}
SELECT strftime(claim_date, '%Y-%m') AS month, payortype, CAST(count(*) AS BIGINT) AS claim_rows,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid
FROM claims GROUP BY 1, 2"""

DENIAL_RATE_BY_PROVIDER_SQL = f"""WITH {CLAIMS_CTE}
SELECT providerid, CAST(count(*) AS BIGINT) AS total_claims,
       CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims,
       {pct("count(*) FILTER (WHERE claim_status = 'Denied')", 'count(*)')} AS denial_rate_percent
FROM claims GROUP BY providerid"""

MONTHLY_CLAIMS_TREND_SQL = f"""WITH {CLAIMS_CTE}
SELECT strftime(claim_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid,
       {pct('sum(paid_amount)', 'sum(claim_amount)')} AS collection_rate_percent
FROM claims GROUP BY 1"""

SPECIALTY_REVENUE_SQL = f"""WITH {TRANSACTIONS_CTE},
prov AS (
  SELECT ProviderID AS providerid, min(Specialization) AS specialty FROM (
    SELECT ProviderID, Specialization FROM hospital_a_providers
    UNION ALL SELECT ProviderID, Specialization FROM hospital_b_providers) GROUP BY 1)
SELECT t.source_hospital, p.specialty, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(t.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS billed,
       CAST(sum(CAST(t.paidamount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS paid
FROM transactions t LEFT JOIN prov p ON t.providerid = p.providerid
GROUP BY 1, 2"""

TOP_PROCEDURES_BY_REVENUE_SQL = f"""WITH {TRANSACTIONS_CTE},
per_code AS (
  SELECT procedurecode, CAST(sum(CAST(paidamount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue,
         CAST(count(*) AS BIGINT) AS lines
  FROM transactions GROUP BY 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, procedurecode NULLS FIRST)
                 AS INTEGER) AS rank
  FROM per_code),
descr AS (
  SELECT cpt_code, min(procedure_code_description COLLATE "binary") AS description
  FROM cpt_codes WHERE procedure_code_description IS NOT NULL GROUP BY 1)
SELECT r.rank, r.procedurecode, d.description, r.revenue, r.lines
FROM ranked r LEFT JOIN descr d ON r.procedurecode = d.cpt_code
WHERE r.rank <= 10 ORDER BY r.rank"""

DUPLICATE_CLAIM_ROWS_SQL = f"""WITH {RAW_CLAIMS_CTE}
SELECT source_hospital, claimid, CAST(count(*) AS BIGINT) AS copies
FROM raw_claims GROUP BY source_hospital, {CLAIM_FIELDS} HAVING count(*) > 1"""

CROSS_HOSPITAL_ID_COLLISIONS_SQL = """SELECT a.PatientID AS patientid, a.DOB AS a_dob, b.DOB AS b_dob,
       coalesce(a.SSN IS NOT NULL AND b.SSN IS NOT NULL
                AND regexp_replace(a.SSN, '[^0-9]', '', 'g') = regexp_replace(b.SSN, '[^0-9]', '', 'g'),
                false) AS same_ssn
FROM hospital_a_patients a JOIN hospital_b_patients b ON a.PatientID = b.ID"""

PROVIDER_NPI_DUPLICATES_SQL = """SELECT NPI AS npi, CAST(count(*) AS BIGINT) AS provider_count,
       array_to_string(list_sort(list(ProviderID)), ',') AS providerids
FROM (SELECT ProviderID, NPI FROM hospital_a_providers
      UNION ALL SELECT ProviderID, NPI FROM hospital_b_providers)
WHERE NPI IS NOT NULL GROUP BY NPI HAVING count(*) > 1"""

# Latest record per (hospital, claim ID): newest valid modification date, then
# paid, status, billed, then the other landed columns in hospital A's order.
LATEST_RAW_CTE = f"""{RAW_CLAIMS_CTE},
ranked_claims AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_hospital, claimid
    ORDER BY {date_text('modifieddate')} DESC NULLS LAST, paidamount DESC NULLS LAST,
             claimstatus DESC NULLS LAST, claimamount DESC NULLS LAST,
             transactionid DESC NULLS LAST, patientid DESC NULLS LAST, encounterid DESC NULLS LAST,
             providerid DESC NULLS LAST, deptid DESC NULLS LAST, servicedate DESC NULLS LAST,
             claimdate DESC NULLS LAST, payorid DESC NULLS LAST, payortype DESC NULLS LAST,
             procedurecode DESC NULLS LAST, insertdate DESC NULLS LAST,
             modifieddate DESC NULLS LAST, paiddate DESC NULLS LAST) AS rn
  FROM raw_claims),
latest AS (
  SELECT source_hospital, claimid, patientid, providerid,
         CAST(claimamount AS DECIMAL(18,2)) AS claim_amount,
         CAST(paidamount AS DECIMAL(18,2)) AS paid_amount,
         claimstatus AS claim_status,
         {date_text('claimdate')} AS claim_date,
         {date_text('modifieddate')} AS modified_date,
         {date_text('paiddate')} AS paid_date,
         procedurecode
  FROM ranked_claims WHERE rn = 1)"""

UPSERT_LATEST_CLAIMS_SQL = f"""WITH {LATEST_RAW_CTE}
SELECT * FROM latest"""

AR_AGING_SQL = f"""WITH {LATEST_RAW_CTE}
SELECT source_hospital,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE '120+' END AS bucket,
       CAST(count(*) AS BIGINT) AS open_claims,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS open_billed
FROM (SELECT *, date_diff('day', claim_date, DATE '2025-01-01') AS age FROM latest
      WHERE paid_amount IS NULL AND claim_date IS NOT NULL AND claim_date <= DATE '2025-01-01')
GROUP BY 1, 2"""

PATIENT_BALANCE_SUMMARY_SQL = f"""WITH {LATEST_RAW_CTE}
SELECT source_hospital, patientid, CAST(count(*) AS BIGINT) AS claims,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(sum(CASE WHEN paid_amount < claim_amount THEN claim_amount - paid_amount END), 0)
            AS DECIMAL(38,2)) AS balance
FROM latest GROUP BY 1, 2"""

CLAIM_TRANSACTION_MATCH_SQL = f"""WITH {LATEST_RAW_CTE}, {TRANSACTIONS_CTE},
c AS (SELECT source_hospital, claimid, count(*) AS claim_rows FROM raw_claims GROUP BY 1, 2),
l AS (SELECT source_hospital, claimid, claim_amount FROM latest),
t AS (SELECT source_hospital, claimid, count(*) AS line_count,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS lines_billed
      FROM transactions GROUP BY 1, 2),
k AS (SELECT source_hospital, claimid FROM c UNION SELECT source_hospital, claimid FROM t)
SELECT k.source_hospital, k.claimid, CAST(coalesce(c.claim_rows, 0) AS BIGINT) AS claim_rows,
       CAST(coalesce(t.line_count, 0) AS BIGINT) AS line_count, t.lines_billed,
       l.claim_amount AS latest_claim_amount
FROM k LEFT JOIN c ON k.source_hospital = c.source_hospital AND k.claimid IS NOT DISTINCT FROM c.claimid
LEFT JOIN t ON k.source_hospital = t.source_hospital AND k.claimid IS NOT DISTINCT FROM t.claimid
LEFT JOIN l ON k.source_hospital = l.source_hospital AND k.claimid IS NOT DISTINCT FROM l.claimid"""

LATE_LINES_BY_SERVICE_MONTH_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT source_hospital, strftime(servicedate, '%Y-%m') AS service_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE date_diff('day', servicedate, insertdate) > 30) AS BIGINT) AS late_lines,
       CAST(sum(CASE WHEN date_diff('day', servicedate, insertdate) > 30
                     THEN CAST(amount AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS late_billed,
       CAST(max(date_diff('day', servicedate, insertdate)) AS INTEGER) AS max_lag_days
FROM transactions GROUP BY 1, 2"""

CLAIM_SUBMISSION_LAG_SQL = f"""WITH {LATEST_RAW_CTE},
dated AS (
  SELECT source_hospital, {date_text('servicedate')} AS service_date,
         {date_text('claimdate')} AS claim_date
  FROM ranked_claims WHERE rn = 1),
lags AS (
  SELECT source_hospital, strftime(service_date, '%Y-%m') AS service_month,
         date_diff('day', service_date, claim_date) AS lag
  FROM dated WHERE service_date IS NOT NULL AND claim_date IS NOT NULL)
SELECT source_hospital, service_month, CAST(count(*) AS BIGINT) AS claims,
       CAST(round(avg(CAST(lag AS DECIMAL(38,0))), 2) AS DOUBLE) AS avg_lag_days,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_claims,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS claims_before_service,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1, 2"""

PROVIDER_PRODUCTIVITY_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT source_hospital, providerid, strftime(servicedate, '%Y-%m') AS service_month,
       CAST(count(*) AS BIGINT) AS service_lines,
       CAST(count(DISTINCT encounterid) AS BIGINT) AS encounters,
       CAST(count(DISTINCT patientid) AS BIGINT) AS patients,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS billed,
       CAST(sum(CAST(paidamount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS paid
FROM transactions GROUP BY 1, 2, 3"""

PAYER_SCORECARD_SQL = f"""WITH {LATEST_RAW_CTE},
lp AS (
  SELECT l.*, r.payortype
  FROM latest l JOIN ranked_claims r
    ON r.rn = 1 AND r.source_hospital = l.source_hospital AND r.claimid IS NOT DISTINCT FROM l.claimid),
d AS (
  SELECT *, CASE WHEN paid_amount > 0 AND paid_date IS NOT NULL AND claim_date IS NOT NULL
                 THEN date_diff('day', claim_date, paid_date) END AS days
  FROM lp)
SELECT source_hospital, payortype, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims,
       {pct("count(*) FILTER (WHERE claim_status = 'Denied')", 'count(*)')} AS denial_rate_percent,
       CAST(sum(claim_amount) AS DECIMAL(38,2)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid,
       {pct('sum(paid_amount)', 'sum(claim_amount)')} AS collection_rate_percent,
       CAST(round(avg(CAST(days AS DECIMAL(38,0))), 2) AS DOUBLE) AS avg_days_to_pay
FROM d GROUP BY 1, 2"""

DENIAL_DRIVERS_SQL = f"""WITH {LATEST_RAW_CTE},
lp AS (
  SELECT l.*, r.payortype
  FROM latest l JOIN ranked_claims r
    ON r.rn = 1 AND r.source_hospital = l.source_hospital AND r.claimid IS NOT DISTINCT FROM l.claimid)
SELECT payortype, procedurecode, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims,
       {pct("count(*) FILTER (WHERE claim_status = 'Denied')", 'count(*)')} AS denial_rate_percent,
       CAST(sum(CASE WHEN claim_status = 'Denied' THEN claim_amount END) AS DECIMAL(38,2)) AS denied_billed
FROM lp GROUP BY 1, 2"""
