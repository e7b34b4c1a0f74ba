"""Text column expressions used when cleaning patient and provider records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters (any script) and runs of everything else, in order.
_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case_letters(c: Column | str) -> Column:
    """Each maximal run of letters gets its first letter upper-cased, the rest lower.

    Other characters, spaces included, stay as they are, so ``o'NEIL mary-jane``
    becomes ``O'Neil Mary-Jane``. Spark's ``initcap`` splits on spaces only, hence
    the split into letter and non-letter runs. Null stays null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def digits_only(c: Column | str) -> Column:
    """Remove every character that is not a digit of any script."""
    return F.regexp_replace(_col(c), r"(?U)\D", "")


def clean_phone(c: Column | str, min_digits: int = 10) -> Column:
    """Digits of the phone number; null when fewer than ``min_digits`` remain."""
    d = digits_only(c)
    return F.when(F.char_length(d) >= min_digits, d)


# Loose e-mail shape check, anchored only at the start: text, '@', text, '.', one more.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]"


def email_is_valid(c: Column | str) -> Column:
    """True when the text begins with the e-mail shape; null is false."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def quality_flag(email_valid: Column) -> Column:
    """'Invalid Email' for an invalid e-mail, else the empty text."""
    return F.when(~email_valid, F.lit("Invalid Email")).otherwise(F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a null part counts as empty text."""
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )


def unified_patient_id(source: Column | str, patient_id: Column | str) -> Column:
    """Cross-hospital ID: 'hospital_b' and 'PT1' give 'B-PT1'."""
    return F.concat(
        F.upper(F.regexp_replace(_col(source), "^hospital_", "")),
        F.lit("-"),
        _col(patient_id),
    )
