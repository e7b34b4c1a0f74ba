"""Claim KPI jobs over both hospitals' landed claim files.

Each job reads the raw claim tables, cleans them lazily (one projection) and
aggregates. Column pruning reaches the Parquet scan, so a KPI reads only the
columns it uses. The SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpi
from ..operators.cleaning import clean_claims
from ..sources.tables import hospital_claims
from .common_sql import CLAIMS_CTE, pct


def cleaned_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """All claim rows of both hospitals in cleaned form (lazy)."""
    return clean_claims(hospital_claims(spark, base_dir))


def kpi_total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of paid amounts over all claim rows."""
    return kpi.total_revenue(cleaned_claims(spark, base_dir))


def kpi_revenue_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue per provider, largest first."""
    return kpi.revenue_by_provider(cleaned_claims(spark, base_dir))


def kpi_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue per calendar month of the claim date."""
    return kpi.monthly_revenue(cleaned_claims(spark, base_dir))


def kpi_approval_denial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and rates of approved and denied claims among all claims."""
    return kpi.approval_denial(cleaned_claims(spark, base_dir))


def kpi_processing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days from claim date to last modification over approved claims."""
    return kpi.processing_days(cleaned_claims(spark, base_dir))


def kpi_patient_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct patient IDs with claims."""
    return kpi.patient_volume(cleaned_claims(spark, base_dir))


def kpi_days_in_ar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days from claim to payment over paid claims."""
    return kpi.days_in_ar(cleaned_claims(spark, base_dir))


def kpi_collection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue as a percentage of billed amounts."""
    return kpi.collection_rate(cleaned_claims(spark, base_dir))


def kpi_write_off(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed minus paid over claims paid less than billed."""
    return kpi.write_off(cleaned_claims(spark, base_dir))


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scalar claim KPI in one row, from one scan of the claims."""
    return kpi.scorecard(cleaned_claims(spark, base_dir))


TOTAL_REVENUE_SQL = f"""WITH {CLAIMS_CTE}
SELECT CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_revenue FROM claims"""

REVENUE_BY_PROVIDER_SQL = f"""WITH {CLAIMS_CTE}
SELECT providerid, CAST(sum(paid_amount) AS DECIMAL(38,2)) AS total_revenue
FROM claims GROUP BY providerid
ORDER BY total_revenue DESC NULLS LAST, providerid NULLS FIRST"""

MONTHLY_REVENUE_SQL = f"""WITH {CLAIMS_CTE}
SELECT strftime(claim_date, '%Y-%m') AS month,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS monthly_revenue
FROM claims GROUP BY 1 ORDER BY 1 NULLS FIRST"""

APPROVAL_DENIAL_SQL = f"""WITH {CLAIMS_CTE}, c AS (
  SELECT CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved_claims,
         CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims,
         CAST(count(*) AS BIGINT) AS total_claims
  FROM claims)
SELECT approved_claims, denied_claims, total_claims,
       {pct('approved_claims', 'total_claims')} AS approval_rate_percent,
       {pct('denied_claims', 'total_claims')} AS denial_rate_percent
FROM c"""

PROCESSING_DAYS_SQL = f"""WITH {CLAIMS_CTE}
SELECT CAST(round(avg(CAST(date_diff('day', claim_date, modified_date) AS DECIMAL(38,0))), 2)
            AS DOUBLE) AS avg_processing_days
FROM claims WHERE claim_status = 'Approved'"""

PATIENT_VOLUME_SQL = f"""WITH {CLAIMS_CTE}
SELECT CAST(count(DISTINCT patientid) AS BIGINT) AS total_patients FROM claims"""

DAYS_IN_AR_SQL = f"""WITH {CLAIMS_CTE}
SELECT CAST(round(avg(CAST(date_diff('day', claim_date, paid_date) AS DECIMAL(38,0))), 2)
            AS DOUBLE) AS avg_days_in_ar
FROM claims WHERE paid_amount > 0"""

COLLECTION_RATE_SQL = f"""WITH {CLAIMS_CTE}
SELECT {pct('sum(paid_amount)', 'sum(claim_amount)')} AS collection_rate_percent FROM claims"""

WRITE_OFF_SQL = f"""WITH {CLAIMS_CTE}
SELECT CAST(sum(claim_amount - paid_amount) AS DECIMAL(38,2)) AS total_write_off
FROM claims WHERE paid_amount < claim_amount"""

SCORECARD_SQL = f"""SELECT * FROM
 ({TOTAL_REVENUE_SQL}) a, ({APPROVAL_DENIAL_SQL}) b, ({PROCESSING_DAYS_SQL}) c,
 ({PATIENT_VOLUME_SQL}) d, ({DAYS_IN_AR_SQL}) e, ({COLLECTION_RATE_SQL}) f,
 ({WRITE_OFF_SQL}) g"""
