"""Exact money arithmetic.

Amounts arrive as 8-byte floats. They are cast to ``decimal(23,8)`` before any
arithmetic, and rates to ``decimal(14,8)``, so that a product of the two is an
exact ``decimal(38,16)`` that can be rounded once.  Spark silently drops scale
when a result would need more than 38 digits, so every sum is cast back to
``decimal(23,8)`` before it is multiplied again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def zero() -> Column:
    """A money zero, ``decimal(23,8)``."""
    return F.lit(0).cast(MONEY)


def one_rate() -> Column:
    """The rate 1 as ``decimal(14,8)``, used when no rate applies."""
    return F.lit(1).cast(RATE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round a float or decimal amount half away from zero to 8 places."""
    return _col(c).cast(MONEY)


def rate(c: Column | str) -> Column:
    """An exchange rate as ``decimal(14,8)``: below one million, 8 places."""
    return _col(c).cast(RATE)


def convert(amount: Column | str, rate_col: Column | str) -> Column:
    """Amount times rate, rounded half away from zero to 8 places.

    A NULL amount gives NULL; a NULL rate counts as 1.
    """
    return (money(amount) * F.coalesce(rate(rate_col), one_rate())).cast(MONEY)


def in_thousands(c: Column | str) -> Column:
    """Divide by 1000 and keep 8 places (rounded half away from zero)."""
    return (money(c) * F.lit(0.001).cast(DecimalType(3, 3))).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum of money values, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(money(c)), zero()).cast(MONEY)


def coalesce_zero(c: Column | str) -> Column:
    return F.coalesce(money(c), zero())
