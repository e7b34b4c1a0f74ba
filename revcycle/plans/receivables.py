"""Jobs on payers' payments, and the claims data set for outside use."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from ..operators import deidentify, receivables
from ..sources import tables
from .staging import extracted_patients, warehouse_for


def reconcile_remittances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and adjustments of every claim against its billed amount.

    Remittances of claims that were never submitted are written to
    ``remittances_of_unknown_claims`` for follow-up.
    """
    wh = warehouse_for(spark, base_dir)
    submissions = tables.read_table(spark, base_dir, "claim_submissions")
    remittances = tables.read_table(spark, base_dir, "remittances")
    wh.write("remittances_of_unknown_claims", remittances.join(submissions.select("submission_id"), "submission_id", "left_anti"))
    return receivables.reconcile(submissions, remittances)


def receivables_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """What payers owe each hospital at the end of each month, and what changed it."""
    return receivables.roll_forward(tables.read_table(spark, base_dir, "claim_submissions"), tables.read_table(spark, base_dir, "remittances"))


RECEIVABLES_ROLLFORWARD_SQL = """WITH s AS (SELECT *, CAST(billed_amount AS DECIMAL(18,2)) AS billed FROM claim_submissions),
r AS (
  SELECT s.source_hospital, date_trunc('month', remittance_date) AS m, CAST(paid_amount AS DECIMAL(18,2)) AS paid,
         list_sum(list_transform(adjustments, lambda a: CAST(a.amount AS DECIMAL(18,2)))) AS adjusted
  FROM remittances JOIN s USING (submission_id)),
e AS (
  SELECT source_hospital, date_trunc('month', submitted_date) AS m, billed AS c, 0 AS p, 0 AS a FROM s
  UNION ALL SELECT source_hospital, m, 0, coalesce(paid, 0), coalesce(adjusted, 0) FROM r),
months AS (
  SELECT source_hospital, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM e GROUP BY 1),
t AS (
  SELECT source_hospital, months.m, coalesce(sum(c), 0) AS c, coalesce(sum(p), 0) AS p, coalesce(sum(a), 0) AS a
  FROM months LEFT JOIN e USING (source_hospital, m) GROUP BY 1, 2),
k AS (SELECT *, sum(c - p - a) OVER (PARTITION BY source_hospital ORDER BY m) AS closing FROM t)
SELECT source_hospital, strftime(m, '%Y-%m') AS month, closing - c + p + a AS opening, c AS charges, p AS payments, a AS adjustments, closing FROM k"""


def payment_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What each service month was paid by ``as_of`` and is expected to be paid in the end."""
    return receivables.forecast_payments(tables.hospital_transactions(spark, base_dir), as_of)


def deidentified_claims(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Every claim row without identifiers.

    The same ``secret`` gives a patient the same token in every release. Without one, a fresh
    secret is drawn, so that the release can't be linked with any other.
    """
    patients = extracted_patients(spark, base_dir).frame
    return deidentify.deidentify_claims(tables.hospital_claims(spark, base_dir), patients, secret or secrets.token_hex(32))
