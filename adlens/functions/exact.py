"""Sums of doubles that do not depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = 1 << 52


def exact_sum(column: Column | str) -> Column:
    """Aggregate: the exact sum of a double column, rounded once to the nearest double; null if all are null.

    Adding doubles one by one rounds after each, so the last digits depend on
    how rows are partitioned, and near-equal sums can change places. Here every
    value is cut into three whole numbers: its integer part and two times 52
    bits behind the point (smaller bits, below 10^-31, are cut off). Their sums
    are exact. Groups with values or sums of 10^18 and more are added as doubles.
    """
    x = F.col(column) if isinstance(column, str) else column
    x = x.cast("double")
    value = F.when(F.abs(x) < float(1 << 60), x)
    whole = value.cast("bigint")
    upper = (value - whole) * float(_STEP)
    lower = (upper - upper.cast("bigint")) * float(_STEP)
    add = lambda part: F.sum(part.cast("bigint").cast("decimal(20,0)")).cast("decimal(38,0)")
    number = lambda n: F.lit(str(n)).cast("decimal(20,0)")

    wholes, uppers, lowers = add(whole), add(upper), add(lower)
    carried = F.floor(lowers.cast("decimal(30,0)") / number(_STEP)).cast("decimal(20,0)")
    rest = (lowers - carried * number(_STEP)).cast("double")
    total = (wholes.cast("decimal(21,0)") * number(_STEP).cast("decimal(16,0)")).cast("decimal(38,0)") + uppers + carried
    total = total.cast("decimal(38,0)")
    # two more bits tell a total halfway between two doubles from one just above
    large = (total * F.lit(4).cast("decimal(1,0)") + F.when(rest > 0, 1).otherwise(0)).cast("double") / float(_STEP * 4)
    small = total.cast("double") / float(_STEP) + rest / float(_STEP) / float(_STEP)
    exact = F.when(F.abs(total) < number(2 * _STEP), small).otherwise(large)
    fits = (F.max(F.abs(x)) < float(1 << 60)) & (F.abs(wholes) < number(10**18))
    return F.when(fits, exact).otherwise(F.sum(x))
