"""Standardization expressions used by the silver models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaned order statuses that the gold models count; every other spelling
# (for example 'CANCELED' or ' COMPLETED') only counts toward the totals.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
PENDING = "PENDING"
RECOGNIZED_STATUSES = (COMPLETED, PENDING, CANCELLED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(status: Column | str) -> Column:
    """Upper-case the raw status character by character; spaces are kept.

    A character without a single upper-case one ('ß') stays as it is.
    """
    text = _col(status)
    one_by_one = F.array_join(F.transform(
        F.split(text, ""), lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)), "")
    return F.when(F.length(F.upper(text)) == F.length(text), F.upper(text)).otherwise(one_by_one)


# Characters whose whole-string lower case differs from their own lower case:
# dotted capital I becomes 'i' plus a combining dot, and a word-final capital
# sigma becomes a final sigma. Mapping them first keeps lower-casing one
# character to one character.
_LOWER_ONE_TO_ONE = ("\u0130\u03a3", "i\u03c3")


def lower_by_char(text: Column | str) -> Column:
    """Lower-case each character on its own (simple case mapping), as a built-in expression."""
    return F.lower(F.translate(_col(text), *_LOWER_ONE_TO_ONE))


def upper_ascii(code: Column | str) -> Column:
    """Upper-case the letters a-z of a code and keep every other character."""
    return F.translate(_col(code), ascii_lowercase, ascii_uppercase)


def clean_email(email: Column | str) -> Column:
    """Lower-case the raw email character by character; no trim, no validation."""
    return lower_by_char(email)


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp without time zone (23:59:59.999999 stays on its day)."""
    return _col(ts).cast("date")


def strip_outer_spaces(text: Column | str, chars: str = "  ") -> Column:
    """Remove leading and trailing characters of ``chars`` (space and no-break space by default)."""
    pattern = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in chars) + "]"
    return F.regexp_replace(_col(text), f"^{pattern}+|{pattern}+$", "")


def email_key(email: Column | str) -> Column:
    """Email with outer ASCII spaces removed, then lower-cased: the identity of an address."""
    return lower_by_char(F.trim(_col(email)))


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of a timestamp without time zone, computed from its own fields.

    Unlike ``date_trunc`` (which returns a zoned timestamp), the result does not
    depend on the session time zone, including around daylight-saving changes.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
