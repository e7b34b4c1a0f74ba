"""Cleaning of extracted patients and landed claims.

Both are one projection over the input (no shuffle), except the patient dedupe,
which is one aggregate keyed by the cross-hospital patient ID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates as fd
from ..functions import money as fm
from ..functions import text as ft
from .dedupe import greatest_per_key

def clean_claims(claims: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Standard claim layout: cents, coverage, payment category, parsed dates.

    One output row per input row; nothing is dropped. ``extra_columns`` are passed
    through after the standard ones.
    """
    billed = fm.cents("claimamount")
    paid = fm.cents("paidamount")
    staged = claims.select(
        "claimid",
        "patientid",
        "providerid",
        billed.alias("claim_amount"),
        paid.alias("paid_amount"),
        F.col("claimstatus").alias("claim_status"),
        fd.parse_date_text("claimdate").alias("claim_date"),
        fd.parse_date_text("modifieddate").alias("modified_date"),
        fd.parse_date_text("paiddate").alias("paid_date"),
        F.col("procedurecode").cast("bigint").alias("procedurecode"),
        "source_hospital",
        *extra_columns,
    )
    b, p, d = F.col("claim_amount"), F.col("paid_amount"), F.col("claim_date")
    return staged.select(
        "claimid",
        "patientid",
        "providerid",
        "claim_amount",
        "paid_amount",
        "claim_status",
        fm.payment_category(p, b).alias("payment_category"),
        fm.coverage_percent(p, b).alias("insurance_coverage_pct"),
        "claim_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        fd.day_name(d).alias("weekday"),
        "modified_date",
        "paid_date",
        "procedurecode",
        "source_hospital",
        *extra_columns,
    )


def patient_age(dob, as_of: dt.date) -> "F.Column":
    """Whole days from birth to ``as_of`` over 365.25, truncated toward zero."""
    return (F.datediff(F.lit(as_of), dob) / F.lit(365.25)).cast("int")


def clean_patients(patients: DataFrame, as_of: dt.date, key: str = "unified_patient_id") -> DataFrame:
    """Proper-cased names, digit-only phones, e-mail flag, age and calendar parts.

    One row per ``key``: when a key repeats, the row with the latest
    ``modifieddate`` is kept (ties broken by the other columns), so the choice does
    not depend on file order.
    """
    valid = ft.email_is_valid("email")
    cleaned = patients.withColumns(
        {
            "firstname": ft.title_case_letters("firstname"),
            "lastname": ft.title_case_letters("lastname"),
            "middlename": ft.title_case_letters("middlename"),
            "phonenumber": ft.clean_phone("phonenumber"),
        }
    )
    m = F.col("modifieddate")
    cleaned = cleaned.select(
        *patients.columns,
        valid.alias("email_valid"),
        ft.quality_flag(valid).alias("data_quality_flag"),
        patient_age(F.col("dateofbirth"), as_of).alias("age"),
        F.year(m).alias("year"),
        F.month(m).alias("month"),
        F.quarter(m).alias("quarter"),
        fd.day_name(m).alias("dayofweek"),
    )
    return greatest_per_key(cleaned, [key], [F.col("modifieddate")])
