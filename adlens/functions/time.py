"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour [h, h + 1 hour) holding a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def floor_div_micros(delta_micros: Column, unit_micros: int) -> Column:
    """Floor of a microsecond difference divided by a unit, as bigint."""
    unit = F.lit(unit_micros)
    return ((delta_micros - F.pmod(delta_micros, unit)) / unit).cast("bigint")
