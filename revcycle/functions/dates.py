"""Date column expressions: lenient parsing of landed date text, keys and parts.

All are native Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text layouts: ISO (yyyy-MM-dd) and US (MM/dd/yyyy), digits only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_date_text(c: Column | str) -> Column:
    """Date from text that, trimmed, is yyyy-MM-dd or MM/dd/yyyy naming a real day.

    Anything else (junk, impossible days such as 2024-02-30, null) becomes null.
    The layout check comes first so the formatter never sees partial matches.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(
        text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd")
    ).when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd; null stays null."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_label(d: Column) -> Column:
    """The date's month as 'yyyy-MM' text."""
    return F.date_format(d, "yyyy-MM")


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(end, start)
