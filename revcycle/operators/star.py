"""Star schema builders: four dimensions and two facts with resolved keys.

Dimension keys are gapless (see :mod:`keys`). Facts resolve each dimension key
with a left join, so unmatched rows stay with a null key and the fact keeps its
input's row count. The provider and procedure lookups are first reduced to one
row per natural key (the lowest key), so a repeated natural key can never
multiply fact rows. Each lookup is broadcast only when its estimated size is
small; the patient lookup, which grows with the data, then falls back to a
shuffle join that adaptive execution can split when a patient is skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates as fd
from ..functions import money as fm
from ..functions.text import full_name, unified_patient_id
from .conform import fill_defaults
from .joins import lookup_key
from .keys import assign_keys

PATIENT_DEFAULTS = {"firstname": "Unknown", "lastname": "Unknown", "gender": "Other"}


def dim_patients_rows(cleaned_patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Initial patient dimension: usable rows, defaults filled, version 1 each."""
    kept = cleaned_patients.where(
        F.col("patientid").isNotNull() & F.col("dateofbirth").isNotNull()
    )
    filled = fill_defaults(kept, PATIENT_DEFAULTS)
    staged = filled.select(
        "patientid",
        "firstname",
        "lastname",
        "gender",
        "dateofbirth",
        "insurance",
        F.lit(as_of).alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.lit(1).alias("version"),
        "unified_patient_id",
        "source_hospital",
    )
    return assign_keys(staged, ["unified_patient_id"], "patient_key")


def dim_providers_rows(providers: DataFrame) -> DataFrame:
    """One row per provider row, keyed in order of hospital then provider ID."""
    staged = providers.select(
        "providerid",
        full_name("firstname", "lastname").alias("providername"),
        F.col("specialization").alias("specialty"),
        F.col("deptid").alias("department"),
        F.col("npi").cast("string").alias("npi"),
        "source_hospital",
    )
    return assign_keys(staged, ["source_hospital", "providerid"], "provider_key")


def dim_procedures_rows(codes: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs keyed by code value, then description."""
    pairs = codes.select("code", "description").distinct()
    keyed = assign_keys(pairs, ["code", "description"], "procedure_key")
    return keyed.select(
        "procedure_key",
        F.col("code").cast("string").alias("procedurecode"),
        F.col("description").alias("proceduredescription"),
    )


def observed_dates(transactions: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Distinct non-null paid dates of service lines and valid claim dates."""
    paid = transactions.select(F.col("paiddate").alias("date_value"))
    claimed = raw_claims.select(fd.parse_date_text("claimdate").alias("date_value"))
    return paid.unionByName(claimed).where(F.col("date_value").isNotNull()).distinct()


def dim_date_rows(transactions: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """One row per observed date with its key, parts and English names."""
    d = F.col("date_value")
    return (
        observed_dates(transactions, raw_claims)
        .select(
            fd.date_key(d).alias("date_key"),
            d,
            F.dayofmonth(d).alias("day"),
            F.month(d).alias("month"),
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            fd.day_name(d).alias("day_name"),
            fd.month_name(d).alias("month_name"),
        )
        .orderBy("date_value")
    )


def _lowest_key(dim: DataFrame, natural: str, key: str, as_name: str) -> DataFrame:
    return dim.groupBy(F.col(natural).alias(as_name)).agg(F.min(key).alias(key))


def _resolve(fact: DataFrame, dims: "StarDims") -> DataFrame:
    """Attach patient, provider and procedure keys to fact rows (left joins)."""
    providers = _lowest_key(dims.providers, "providerid", "provider_key", "providerid")
    procedures = _lowest_key(dims.procedures, "procedurecode", "procedure_key", "procedurecode")
    out = fact.withColumns(
        {
            "__upid": unified_patient_id("source_hospital", "patientid"),
            "__proc": F.col("procedurecode").cast("string"),
        }
    )
    out = lookup_key(out, dims.patients, [("__upid", "unified_patient_id")], "patient_key", broadcast=True)
    out = lookup_key(out, providers, [("providerid", "providerid")], "provider_key", broadcast=True)
    out = lookup_key(out, procedures, [("__proc", "procedurecode")], "procedure_key", broadcast=True)
    return out.drop("__upid", "__proc")


class StarDims:
    """The dimensions a fact resolves its keys against."""

    def __init__(self, patients: DataFrame, providers: DataFrame, procedures: DataFrame):
        self.patients = patients
        self.providers = providers
        self.procedures = procedures


def fact_transactions_rows(transactions: DataFrame, dims: StarDims) -> DataFrame:
    """One row per service line with keys, amounts in cents and payment status.

    Lines are numbered before the lookups, so that finding the key ranges reads the
    lines' order columns only and the joins run once.
    """
    lines = transactions.select(
        "transactionid",
        "patientid",
        "providerid",
        "procedurecode",
        "paiddate",
        "paidamount",
        "amount",
        "amounttype",
        "source_hospital",
    )
    keyed = assign_keys(lines, ["source_hospital", "transactionid"], "transaction_key")
    return _resolve(keyed, dims).select(
        "transaction_key",
        "transactionid",
        "patient_key",
        "provider_key",
        "procedure_key",
        fd.date_key(F.col("paiddate")).alias("date_key"),
        fm.cents("paidamount").alias("amount"),
        fm.cents("amount").alias("billed_amount"),
        F.col("amounttype").alias("payment_status"),
        "source_hospital",
    )


LANDED_POSITION = "__landed_position"


def with_landed_position(raw_claims: DataFrame) -> DataFrame:
    """Tag each landed claim row with its position in the scanned files.

    Taken directly over the file scan, the position is the same whenever a scan
    task is retried, and it tells apart identical copies of one claim row. The
    claim fact uses it as the last tie-break of its key order, so a large group
    of copies is spread over many range partitions instead of one task.
    """
    return raw_claims.withColumn(LANDED_POSITION, F.monotonically_increasing_id())


def fact_claims_rows(cleaned_claims: DataFrame, dims: StarDims) -> DataFrame:
    """One row per cleaned claim row with keys and its three dates.

    When the cleaned rows carry :data:`LANDED_POSITION` (see
    :func:`with_landed_position`), rows tied on the key order are numbered in
    landed order; otherwise ties take consecutive keys in an arbitrary order.
    """
    tiebreak = [LANDED_POSITION] if LANDED_POSITION in cleaned_claims.columns else []
    order = [
        "source_hospital",
        "claimid",
        "modified_date",
        "paid_amount",
        "claim_status",
        "claim_amount",
        *tiebreak,
    ]
    claims = cleaned_claims.select(*order, "patientid", "providerid", "procedurecode", "claim_date", "paid_date")
    keyed = _resolve(assign_keys(claims, order, "claim_key"), dims)
    return keyed.withColumn("date_key", fd.date_key(F.col("claim_date"))).select(*schemas.FACT_CLAIMS.fieldNames())
