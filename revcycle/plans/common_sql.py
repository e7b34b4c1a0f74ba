"""Shared pieces of the DuckDB SQL that states what several jobs return.

The SQL runs on DuckDB over the raw tables, registered as views under
their table names. It is a second, independent statement of each job's result,
used by the tests; the jobs themselves never run it.
"""

from __future__ import annotations


def date_text(col: str) -> str:
    """SQL for a date parsed from text that is yyyy-MM-dd or MM/dd/yyyy, else null."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


CLAIM_FIELDS = (
    "claimid, transactionid, patientid, encounterid, providerid, deptid, servicedate, "
    "claimdate, payorid, claimamount, paidamount, claimstatus, payortype, procedurecode, "
    "insertdate, modifieddate, paiddate"
)

# Every landed claim row of both hospitals, lower-cased names, with its hospital.
RAW_CLAIMS_CTE = f"""raw_claims AS (
  SELECT {CLAIM_FIELDS}, 'hospital_a' AS source_hospital FROM hospital_a_claims
  UNION ALL
  SELECT {CLAIM_FIELDS}, 'hospital_b' AS source_hospital FROM hospital_b_claims
)"""

# Cleaned claims: cents, parsed dates, status as given.
CLAIMS_CTE = f"""{RAW_CLAIMS_CTE},
claims AS (
  SELECT claimid, patientid, providerid, payortype, procedurecode, source_hospital,
         CAST(claimamount AS DECIMAL(18,2)) AS claim_amount,
         CAST(paidamount AS DECIMAL(18,2)) AS paid_amount,
         claimstatus AS claim_status,
         {date_text('claimdate')} AS claim_date,
         {date_text('modifieddate')} AS modified_date,
         {date_text('paiddate')} AS paid_date
  FROM raw_claims
)"""

_TXN_FIELDS = (
    "transactionid, encounterid, patientid, providerid, deptid, visitdate, servicedate, "
    "paiddate, visittype, amount, amounttype, paidamount, claimid, payorid, procedurecode, "
    "icdcode, lineofbusiness, medicaidid, medicareid, insertdate, modifieddate"
)

# Every service line of both hospitals with its hospital.
TRANSACTIONS_CTE = f"""transactions AS (
  SELECT {_TXN_FIELDS}, 'hospital_a' AS source_hospital FROM hospital_a_transactions
  UNION ALL
  SELECT {_TXN_FIELDS}, 'hospital_b' AS source_hospital FROM hospital_b_transactions
)"""


def pct(num: str, den: str) -> str:
    """SQL for 100 × num / den rounded half-up to 2 places, null for a zero divisor."""
    return (
        f"CAST(round(CAST({num} AS DECIMAL(38,2)) * 100 / "
        f"NULLIF(CAST({den} AS DECIMAL(38,2)), 0), 2) AS DOUBLE)"
    )
