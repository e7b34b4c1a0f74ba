"""Latest record per claim: the rule behind upserts, aging and balances.

Per (source_hospital, claimid) the surviving landed row has the latest valid
modification date (null or invalid lowest); ties go to the row greatest by paid
amount, then status, then billed amount, then the remaining landed columns in
hospital A's order, nulls lowest. "Greatest" is an associative, commutative and
idempotent merge, so applying rows in one merge or many, in any order, or twice
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import parse_date_text
from .cleaning import clean_claims
from .dedupe import greatest_per_key

CLAIM_KEY = ("source_hospital", "claimid")

LATEST_CLAIM_COLUMNS = (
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


def latest_rank() -> list[Column]:
    """Ranking of landed claim rows that share a key, most recent first."""
    first = ["paidamount", "claimstatus", "claimamount"]
    rest = [c for c, _ in schemas.CLAIM_COLUMNS if c not in first and c != "claimid"]
    return [parse_date_text("modifieddate"), *[F.col(c) for c in first + rest]]


def latest_raw_claims(raw_claims: DataFrame) -> DataFrame:
    """One landed row per claim key, chosen by :func:`latest_rank` (raw layout).

    One aggregate, partially combined before the shuffle, so a claim ID landed
    very many times is reduced on the map side.
    """
    return greatest_per_key(raw_claims, list(CLAIM_KEY), latest_rank())


def latest_claims(raw_claims: DataFrame) -> DataFrame:
    """Latest record per claim key in cleaned form (cents, parsed dates)."""
    return clean_claims(latest_raw_claims(raw_claims)).select(*LATEST_CLAIM_COLUMNS)
