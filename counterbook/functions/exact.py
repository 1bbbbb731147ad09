"""Exact decimal arithmetic for percentages and money.

Dividing wide decimals in Spark keeps only six fractional digits, and rounding a
double can land on the wrong side of a half. Percentages are therefore computed
in whole hundredths with integer division, which rounds half away from zero
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_2dp(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 rounded half away from zero to 2 places, as decimal(38,2).

    NULL when either side is NULL or the denominator is zero. Both inputs must be
    exact numbers (integers or decimals with at most 2 fractional digits).
    """
    n = (_col(num).cast(DecimalType(38, 2)) * 100).cast(DecimalType(38, 0))
    d = (_col(den).cast(DecimalType(38, 2)) * 100).cast(DecimalType(38, 0))
    d = F.nullif(d, F.lit(0).cast(DecimalType(38, 0)))
    hundredths = F.call_function("div", F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    sign = F.signum(n).cast("int") * F.signum(d).cast("int")
    return (hundredths * sign / F.lit(100)).cast(DecimalType(38, 2))


def round_money(c: str | Column, precision: int = 10) -> Column:
    """Round half away from zero to cents and store as decimal(precision, 2)."""
    return F.round(_col(c), 2).cast(DecimalType(precision, 2))
