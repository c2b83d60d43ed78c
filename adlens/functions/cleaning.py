"""Cleaning expressions for raw text fields.

Producers send every field as text. These expressions decide which texts mean
"no value" and which parse as numbers, with rules strict enough that a value
is never guessed: padded, fractional or out-of-range integers become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value", compared after upper-casing the whole text;
# nothing is trimmed first, so " NA" is a value. "NA" is also a real country
# code (Namibia), which the feed cannot tell apart from the marker.
NULL_MARKERS = ("", "NULL", "NA")

# An optional sign and ASCII digits, nothing else (no padding, no fraction).
_INT_TEXT = r"\A[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent, padded with
# white space at most.
_DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_marker(c: Column | str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """True when the text is a null marker in any letter case, null for null."""
    return F.upper(_col(c)).isin(*markers)


def null_if_marker(c: Column | str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """The text itself, or null when it is null or a null marker."""
    c = _col(c)
    return F.when(~is_null_marker(c, markers), c)


def strict_int(c: Column | str) -> Column:
    """32-bit integer of a text that is only a sign and ASCII digits, else null.

    '+17' and '017' give 17; ' 17', '17.0', '#17' and '2147483648' give null.
    """
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def strict_decimal(c: Column | str) -> Column:
    """Finite double of a decimal text, else null.

    Surrounding white space is allowed and exponents are accepted; markers,
    'NaN', 'Infinity', decimal commas, currency signs, trailing text and
    values that overflow a double give null.
    """
    c = _col(c)
    value = F.regexp_replace(c, r"\A\s+|\s+\z", "").try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(c.rlike(_DECIMAL_TEXT) & finite, value)
