"""Column expressions shared by the operators."""

from adlens.functions.cleaning import (
    NULL_MARKERS,
    is_null_marker,
    null_if_marker,
    strict_decimal,
    strict_int,
)
from adlens.functions.time import hour_start, utc_day

__all__ = [
    "NULL_MARKERS",
    "is_null_marker",
    "null_if_marker",
    "strict_decimal",
    "strict_int",
    "hour_start",
    "utc_day",
]
