"""Column expressions shared by the models and jobs."""

from strata.functions.cleaning import (
    CANCELLED,
    COMPLETED,
    PENDING,
    RECOGNIZED_STATUSES,
    calendar_date,
    clean_email,
    clean_status,
    email_key,
    hour_start,
    strip_outer_spaces,
    upper_ascii,
)
from strata.functions.conversion import (
    amount_converts,
    normalize_op,
    parse_amount,
    parse_timestamp,
    timestamp_converts,
    timestamp_ntz_literal,
)
from strata.functions.segments import ACTIVE_ABOVE, VIP_FROM, customer_segment

__all__ = [
    "ACTIVE_ABOVE",
    "CANCELLED",
    "COMPLETED",
    "PENDING",
    "RECOGNIZED_STATUSES",
    "VIP_FROM",
    "amount_converts",
    "calendar_date",
    "clean_email",
    "clean_status",
    "customer_segment",
    "email_key",
    "hour_start",
    "normalize_op",
    "parse_amount",
    "parse_timestamp",
    "strip_outer_spaces",
    "timestamp_converts",
    "timestamp_ntz_literal",
    "upper_ascii",
]
