"""Data quality audits: orphaned keys, bad amounts and dates, missing fields,
repeated primary keys and declared column rules.

Each audit returns the offending rows (an empty result means clean data) with a
constant ``issue`` label first. Orphan checks are anti-joins against the distinct
natural keys a dimension would hold, so they need no surrogate keys and never
multiply rows. Each key set is broadcast only when the planner's size estimate
is small; a larger one (the patient set grows with the data) is joined by
shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import dates as fd
from ..functions import money as fm
from ..functions.text import unified_patient_id
from .joins import broadcast_if_small


def resolvable_patients(patients: DataFrame) -> DataFrame:
    """Cross-hospital IDs the patient dimension keeps: an ID and a birth date."""
    return (
        patients.where(F.col("patientid").isNotNull() & F.col("dateofbirth").isNotNull())
        .select(F.col("unified_patient_id").alias("__key"))
        .distinct()
    )


def provider_ids(providers: DataFrame) -> DataFrame:
    return providers.select(F.col("providerid").alias("__key")).distinct()


def procedure_code_set(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("code").alias("__key")).distinct()


class KeySets:
    """Natural keys each dimension resolves."""

    def __init__(self, patients: DataFrame, providers: DataFrame, procedures: DataFrame):
        self.patients = broadcast_if_small(patients)
        self.providers = broadcast_if_small(providers)
        self.procedures = broadcast_if_small(procedures)


def _flag(df: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: true when ``key`` is null or matches no key in ``keys``."""
    marked = keys.select("__key", F.lit(True).alias("__hit"))
    out = df.withColumn("__probe", key).join(
        marked, F.col("__probe") == marked["__key"], "left"
    )
    return out.withColumn(name, F.col("__hit").isNull()).drop("__probe", "__key", "__hit")


def _orphans(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    probe = df.withColumn("__probe", key)
    return probe.join(keys, probe["__probe"] == keys["__key"], "left_anti").drop("__probe")


PATIENT_KEY = "patient"
PROVIDER_KEY = "provider"
PROCEDURE_KEY = "procedure"
DATE_KEY = "date"


def _probe(kind: str, claims: bool) -> Column:
    if kind == PATIENT_KEY:
        return unified_patient_id("source_hospital", "patientid")
    if kind == PROVIDER_KEY:
        return F.col("providerid")
    if kind == PROCEDURE_KEY:
        return F.col("procedurecode")
    raise ValueError(kind)


_SHOWN = {
    PATIENT_KEY: "patientid",
    PROVIDER_KEY: "providerid",
    PROCEDURE_KEY: "procedurecode",
}


def _key_set(sets: KeySets, kind: str) -> DataFrame:
    return {PATIENT_KEY: sets.patients, PROVIDER_KEY: sets.providers, PROCEDURE_KEY: sets.procedures}[kind]


def transaction_orphans(transactions: DataFrame, sets: KeySets, kind: str) -> DataFrame:
    """Service lines whose patient, provider, procedure or paid date resolves to no row."""
    issue = F.lit(f"Orphaned {kind}_key in fact_transactions").alias("issue")
    if kind == DATE_KEY:
        rows = transactions.where(F.col("paiddate").isNull())
        return rows.select(issue, "source_hospital", "transactionid", "paiddate")
    rows = _orphans(transactions, _probe(kind, False), _key_set(sets, kind))
    return rows.select(issue, "source_hospital", "transactionid", _SHOWN[kind])


def claim_orphans(raw_claims: DataFrame, sets: KeySets, kind: str) -> DataFrame:
    """Claim rows (repeats kept) whose patient, provider, procedure or claim date resolves to no row."""
    issue = F.lit(f"Orphaned {kind}_key in fact_claims").alias("issue")
    if kind == DATE_KEY:
        rows = raw_claims.where(fd.parse_date_text("claimdate").isNull())
        return rows.select(issue, "source_hospital", "claimid", "claimdate")
    rows = _orphans(raw_claims, _probe(kind, True), _key_set(sets, kind))
    return rows.select(issue, "source_hospital", "claimid", _SHOWN[kind])


def _null_key_flags(df: DataFrame, sets: KeySets, date_missing: Column) -> DataFrame:
    out = _flag(df, _probe(PATIENT_KEY, False), sets.patients, "missing_patient_key")
    out = _flag(out, _probe(PROVIDER_KEY, False), sets.providers, "missing_provider_key")
    out = _flag(out, _probe(PROCEDURE_KEY, False), sets.procedures, "missing_procedure_key")
    out = out.withColumn("missing_date_key", date_missing)
    return out.where(
        F.col("missing_patient_key")
        | F.col("missing_provider_key")
        | F.col("missing_procedure_key")
        | F.col("missing_date_key")
    )


_FLAGS = ("missing_patient_key", "missing_provider_key", "missing_procedure_key", "missing_date_key")


def transaction_null_keys(transactions: DataFrame, sets: KeySets) -> DataFrame:
    """Service lines with any unresolved key, with one flag per key."""
    rows = _null_key_flags(transactions, sets, F.col("paiddate").isNull())
    return rows.select(
        F.lit("NULL foreign keys in fact_transactions").alias("issue"),
        "source_hospital",
        "transactionid",
        *_FLAGS,
    )


def claim_null_keys(raw_claims: DataFrame, sets: KeySets) -> DataFrame:
    """Claim rows (repeats kept) with any unresolved key, with one flag per key."""
    rows = _null_key_flags(raw_claims, sets, fd.parse_date_text("claimdate").isNull())
    return rows.select(
        F.lit("NULL foreign keys in fact_claims").alias("issue"),
        "source_hospital",
        "claimid",
        *_FLAGS,
    )


def transaction_amounts(transactions: DataFrame) -> DataFrame:
    """Service lines whose fact amount (the paid amount in cents) is zero or negative."""
    amount = fm.cents("paidamount")
    return transactions.where(amount <= 0).select(
        F.lit("Invalid transaction amount <= 0").alias("issue"),
        "source_hospital",
        "transactionid",
        amount.alias("amount"),
    )


def claim_amounts(raw_claims: DataFrame) -> DataFrame:
    """Claim rows billed at zero or less, or paid a negative amount."""
    billed, paid = fm.cents("claimamount"), fm.cents("paidamount")
    return raw_claims.where((billed <= 0) | (paid < 0)).select(
        F.lit("Invalid claim_amount or paid_amount in claims").alias("issue"),
        "source_hospital",
        "claimid",
        billed.alias("claim_amount"),
        paid.alias("paid_amount"),
    )


def invalid_dates(dim_date: DataFrame, as_of: dt.date) -> DataFrame:
    """Date dimension rows that are null or later than ``as_of``."""
    d = F.col("date_value")
    return dim_date.where(d.isNull() | (d > F.lit(as_of))).select(
        F.lit("Invalid future or null date_value in dim_date").alias("issue"),
        "date_key",
        "date_value",
    )


def required_fields(
    cleaned_patients: DataFrame, fields: Sequence[str] = schemas.REQUIRED_PATIENT_FIELDS
) -> DataFrame:
    """Patients missing any required field (null only; empty text counts as present)."""
    missing = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return (
        cleaned_patients.select(
            "source_hospital", "unified_patient_id", missing.alias("missing_fields")
        )
        .where(F.col("missing_fields") != "")
    )


def first_offenders(offenders: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` offenders by cross-hospital ID, with their position.

    The ordered limit is planned as a per-partition top-n; the numbering window
    then runs over at most ``n`` rows.
    """
    top = offenders.orderBy(F.asc_nulls_first("unified_patient_id")).limit(n)
    return top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.asc_nulls_first("unified_patient_id"))).cast("int"),
    ).orderBy("position")


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Values of ``key`` that are null or occur in more than one row."""
    counted = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("__k").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("__k").cast("string").alias("key_value"),
        "row_count",
    )


def column_rule_counts(
    df: DataFrame,
    table_name: str,
    declared: Sequence[str],
    max_lengths: Mapping[str, int],
    default_max: int = 50,
) -> DataFrame:
    """Breaches of not-null and length rules per column, zero counts included.

    One aggregate computes every rule's count in a single scan; the one-row result
    is then unpivoted into one row per (column, rule).
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    checks: list[tuple[str, str, Column]] = []
    for c in declared:
        checks.append((c, "not_null", F.count_if(F.col(c).isNull())))
        if c in text_cols:
            limit = max_lengths.get(c, default_max)
            checks.append(
                (c, f"max_length_{limit}", F.count_if(F.char_length(F.col(c)) > limit))
            )
    aliases = [f"__r{i}" for i in range(len(checks))]
    wide = df.agg(*[expr.cast("bigint").alias(a) for (_, _, expr), a in zip(checks, aliases)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(a).alias("violations")
                )
                for (c, rule, _), a in zip(checks, aliases)
            ]
        )
    ).alias("__s")
    return wide.select(stacked).select(
        F.lit(table_name).alias("table_name"), "__s.column_name", "__s.rule", "__s.violations"
    )


def transaction_issues(transactions: DataFrame, sets: KeySets) -> DataFrame:
    """One pass over the service lines: every line with any audit finding.

    Carries the four missing-key flags and the invalid-amount flag with the
    columns the individual audits report, so those audits can be read off this
    (small) table instead of each scanning the facts again.
    """
    flagged = _flag(transactions, _probe(PATIENT_KEY, False), sets.patients, "missing_patient_key")
    flagged = _flag(flagged, _probe(PROVIDER_KEY, False), sets.providers, "missing_provider_key")
    flagged = _flag(flagged, _probe(PROCEDURE_KEY, False), sets.procedures, "missing_procedure_key")
    amount = fm.cents("paidamount")
    flagged = flagged.withColumns(
        {
            "missing_date_key": F.col("paiddate").isNull(),
            "amount": amount,
            "bad_amount": F.coalesce(amount <= 0, F.lit(False)),
        }
    )
    return flagged.where(
        F.col("missing_patient_key")
        | F.col("missing_provider_key")
        | F.col("missing_procedure_key")
        | F.col("missing_date_key")
        | F.col("bad_amount")
    ).select(
        "source_hospital", "transactionid", "patientid", "providerid", "procedurecode", "paiddate",
        "amount", *_FLAGS, "bad_amount",
    )


def claim_issues(raw_claims: DataFrame, sets: KeySets) -> DataFrame:
    """One pass over the claim rows: every row with any audit finding, with flags."""
    flagged = _flag(raw_claims, _probe(PATIENT_KEY, True), sets.patients, "missing_patient_key")
    flagged = _flag(flagged, _probe(PROVIDER_KEY, True), sets.providers, "missing_provider_key")
    flagged = _flag(flagged, _probe(PROCEDURE_KEY, True), sets.procedures, "missing_procedure_key")
    billed, paid = fm.cents("claimamount"), fm.cents("paidamount")
    flagged = flagged.withColumns(
        {
            "missing_date_key": fd.parse_date_text("claimdate").isNull(),
            "claim_amount": billed,
            "paid_amount": paid,
            "bad_amount": F.coalesce((billed <= 0) | (paid < 0), F.lit(False)),
        }
    )
    return flagged.where(
        F.col("missing_patient_key")
        | F.col("missing_provider_key")
        | F.col("missing_procedure_key")
        | F.col("missing_date_key")
        | F.col("bad_amount")
    ).select(
        "source_hospital", "claimid", "patientid", "providerid", "procedurecode", "claimdate",
        "claim_amount", "paid_amount", *_FLAGS, "bad_amount",
    )


_FLAG_OF = {
    PATIENT_KEY: "missing_patient_key",
    PROVIDER_KEY: "missing_provider_key",
    PROCEDURE_KEY: "missing_procedure_key",
    DATE_KEY: "missing_date_key",
}
_SHOWN_TXN = {**_SHOWN, DATE_KEY: "paiddate"}
_SHOWN_CLAIM = {**_SHOWN, DATE_KEY: "claimdate"}


def audits_from_transaction_issues(issues: DataFrame) -> dict[str, DataFrame]:
    """The six service-line audits, read off :func:`transaction_issues`."""
    out = {}
    for kind, flag in _FLAG_OF.items():
        out[f"audit_txn_orphan_{kind}"] = issues.where(F.col(flag)).select(
            F.lit(f"Orphaned {kind}_key in fact_transactions").alias("issue"),
            "source_hospital",
            "transactionid",
            _SHOWN_TXN[kind],
        )
    any_key = F.col(_FLAGS[0]) | F.col(_FLAGS[1]) | F.col(_FLAGS[2]) | F.col(_FLAGS[3])
    out["audit_txn_null_keys"] = issues.where(any_key).select(
        F.lit("NULL foreign keys in fact_transactions").alias("issue"),
        "source_hospital",
        "transactionid",
        *_FLAGS,
    )
    out["audit_txn_amount"] = issues.where(F.col("bad_amount")).select(
        F.lit("Invalid transaction amount <= 0").alias("issue"),
        "source_hospital",
        "transactionid",
        "amount",
    )
    return out


def audits_from_claim_issues(issues: DataFrame) -> dict[str, DataFrame]:
    """The six claim audits, read off :func:`claim_issues`."""
    out = {}
    for kind, flag in _FLAG_OF.items():
        out[f"audit_claim_orphan_{kind}"] = issues.where(F.col(flag)).select(
            F.lit(f"Orphaned {kind}_key in fact_claims").alias("issue"),
            "source_hospital",
            "claimid",
            _SHOWN_CLAIM[kind],
        )
    any_key = F.col(_FLAGS[0]) | F.col(_FLAGS[1]) | F.col(_FLAGS[2]) | F.col(_FLAGS[3])
    out["audit_claim_null_keys"] = issues.where(any_key).select(
        F.lit("NULL foreign keys in fact_claims").alias("issue"),
        "source_hospital",
        "claimid",
        *_FLAGS,
    )
    out["audit_claim_amount"] = issues.where(F.col("bad_amount")).select(
        F.lit("Invalid claim_amount or paid_amount in claims").alias("issue"),
        "source_hospital",
        "claimid",
        "claim_amount",
        "paid_amount",
    )
    return out
