"""Strict conversion of text values delivered by the order change feed.

A value converts only when it has exactly the accepted shape; Spark's own
lenient casts (which accept '1e3', 'NaN' or '2026/08/13') are applied only
after the shape check, and through ``try_cast`` so that a value naming no real
calendar time (``2026-02-30``) yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, applied to the value after trimming spaces.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Amount text -> decimal(precision, scale), rounded half up; NULL unless it converts."""
    t = F.trim(_col(text))
    # Half up is decided by the first digit beyond the scale, so later ones are cut, not rounded, before.
    exact = F.regexp_replace(t, rf"(\.[0-9]{{{scale + 1}}})[0-9]+\z", "$1").try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(AMOUNT_PATTERN), rounded)


def amount_converts(text: Column | str) -> Column:
    """True when a non-NULL amount text converts (NULL input gives NULL)."""
    return F.when(_col(text).isNotNull(), parse_amount(text).isNotNull())


def parse_timestamp(text: Column | str) -> Column:
    """Timestamp text -> timestamp_ntz; NULL unless it has the accepted shape and names a real time."""
    t = F.trim(_col(text))
    cleaned = F.regexp_replace(t, "Z$", "")
    return F.when(t.rlike(TIMESTAMP_PATTERN), cleaned.try_cast("timestamp_ntz"))


def timestamp_converts(text: Column | str) -> Column:
    """True when a non-NULL timestamp text converts (NULL input gives NULL)."""
    return F.when(_col(text).isNotNull(), parse_timestamp(text).isNotNull())


def normalize_op(op: Column | str) -> Column:
    """Change operation, trimmed and lower-cased ('UPDATE ' -> 'update')."""
    return F.lower(F.trim(_col(op)))


def timestamp_ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal from a ``datetime`` or ISO text, independent of any time zone.

    ``F.lit(datetime)`` builds a zoned timestamp, which shifts against
    zone-free columns whenever the session zone is not UTC.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
