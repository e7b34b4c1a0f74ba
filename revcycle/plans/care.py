"""Jobs on patients' care over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import care
from ..sources import tables


def care_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each inpatient stay, what was billed in the 30 days after it, and whether the patient was readmitted."""
    return care.care_episodes(tables.hospital_transactions(spark, base_dir))


CARE_EPISODES_SQL = """WITH t AS (
  SELECT 'hospital_a' AS h, PatientID AS p, * FROM hospital_a_transactions
  UNION ALL SELECT 'hospital_b', PatientID, * FROM hospital_b_transactions),
l AS (
  SELECT h, p, ServiceDate AS service, CAST(Amount AS DECIMAL(18,2)) AS cents, lower(trim(VisitType)) = 'inpatient' AS inpatient,
         least(VisitDate, ServiceDate) AS a, greatest(VisitDate, ServiceDate) AS b FROM t),
d AS (SELECT h, p, a, b, count(*) AS n, sum(cents) AS billed FROM l WHERE inpatient GROUP BY 1, 2, 3, 4),
o AS (
  SELECT *, max(b) OVER (PARTITION BY h, p ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM d),
n AS (
  SELECT *, sum(CASE WHEN reached IS NULL OR a > reached + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY h, p ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stay FROM o),
s AS (SELECT h, p, stay, min(a) AS a, max(b) AS b, CAST(sum(n) AS BIGINT) AS lines, sum(billed) AS billed FROM n GROUP BY 1, 2, 3)
SELECT h AS source_hospital, p AS patientid, a AS start_date, b AS end_date, lines, billed,
       coalesce((SELECT sum(cents) FROM l WHERE l.h = s.h AND l.p = s.p AND service BETWEEN s.b + 1 AND s.b + 30), 0) AS billed_after,
       EXISTS (SELECT 1 FROM s AS z WHERE z.h = s.h AND z.p = s.p AND z.a BETWEEN s.b + 1 AND s.b + 30) AS readmitted
FROM s"""
