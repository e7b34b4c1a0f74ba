"""Money and ratio expressions.

Source amounts are doubles; they become exact cents (``decimal(18,2)``) before any
sum, and sums are reported as ``decimal(38,2)``. Ratios are computed in decimal
arithmetic and rounded half-up, so a stored figure does not depend on binary
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY, MONEY_SUM


def cents(c: Column | str) -> Column:
    """Round an amount to cents (half-up) as ``decimal(18,2)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Exact sum of cent amounts; null when nothing is summed."""
    return F.sum(c).cast(MONEY_SUM)


def percent_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 × numerator / denominator rounded half-up; null when the divisor is 0 or null.

    Amounts are whole cents, so the quotient is rounded once, in whole numbers:
    floor((2 * n * scale + d) / (2 * d)) on magnitudes, with the sign put back.
    """
    whole = lambda c: F.abs(c.cast("decimal(20,2)") * 100).cast("decimal(22,0)")
    n, d = whole(numerator), whole(denominator)
    doubled = n * F.lit(2 * 100 * 10**places) + d
    rounded = F.call_function("div", doubled, F.when(d != 0, 2 * d)).cast("double") / float(10**places)
    return F.when((numerator < 0) != (denominator < 0), -rounded).otherwise(rounded)


def count_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 × part / whole for counts, rounded half-up; null when whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(100)
    den = whole.cast("decimal(20,0)")
    return F.round(F.when(den != 0, num / den), places).cast("double")


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integers as total / count, rounded half-up; null when count is 0."""
    num = total.cast("decimal(20,0)")
    den = count.cast("decimal(20,0)")
    return F.round(F.when(den != 0, num / den), places).cast("double")


def coverage_percent(paid: Column, billed: Column) -> Column:
    """paid / billed × 100, unrounded; null if either is null or billed is 0."""
    return F.when(billed != 0, paid.cast("double") / billed.cast("double") * 100.0)


def payment_category(paid: Column, billed: Column) -> Column:
    """First match wins: no payment → Pending; zero → Denied; short → Partial; else Paid."""
    return (
        F.when(paid.isNull(), F.lit("Pending"))
        .when(paid == 0, F.lit("Denied"))
        .when(paid < billed, F.lit("Partial"))
        .otherwise(F.lit("Paid"))
    )
