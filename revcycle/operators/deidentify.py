"""Claims without personal identifiers, for use outside the hospitals."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import clean_claims

OLDEST_SHOWN = 90
_BLOCK = 64  # bytes in a block of SHA-256


def keyed_token(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal; null for null.

    The padded key is part of the query plan: keep plans and event logs of such a job as
    secret as the key.
    """
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def deidentify_claims(claims: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """One row per claim row, with a token for the patient and the year for the date.

    Ages over ``OLDEST_SHOWN`` are shown as that age. ``patients`` has one row per hospital
    and patient ID.
    """
    if not secret:
        raise ValueError("tokens need a secret that is not empty")
    people = patients.select(F.col("source_hospital").alias("_hospital"), F.col("patientid").alias("_patient"), "dateofbirth", "gender")
    rows = clean_claims(claims, extra_columns=("payortype",))
    joined = rows.join(people, (F.col("source_hospital") == F.col("_hospital")) & (F.col("patientid") == F.col("_patient")), "left")
    days = F.datediff("claim_date", "dateofbirth")
    age = F.when(days >= 0, F.least(F.lit(OLDEST_SHOWN), (days / F.lit(365.25)).cast("int")))
    return joined.select(
        keyed_token(secret, F.concat("source_hospital", F.lit("|"), "patientid")).alias("patient_token"),
        "source_hospital",
        F.col("year").alias("claim_year"),
        age.alias("age"),
        "gender",
        F.col("payortype").alias("payer_type"),
        "procedurecode",
        "claim_amount",
        "paid_amount",
        "claim_status",
    )
