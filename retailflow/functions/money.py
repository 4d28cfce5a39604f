"""Exact money arithmetic and rounding.

Totals carry at most two decimals once cleaned, so money is summed as integer
cents: the sum is exact and the same however the rows are partitioned. Means,
shares and growth rates are then rounded half away from zero from exact integer
ratios, never from an intermediate double, so a true ``x.xx5`` always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def cents(c: Column) -> Column:
    """An amount with at most two decimals as a whole number of cents (bigint)."""
    return F.rint(c * F.lit(100.0)).cast("long")


def from_cents(c: Column) -> Column:
    """Cents back to a money amount as a double."""
    return c.cast("double") / F.lit(100.0)


def _round_half_away(n: Column, d: Column) -> Column:
    """n / d rounded half away from zero to an integer, for integer n and d; null when d is 0 or null."""
    n = n.cast(_INT)
    d = d.cast(_INT)
    num = F.lit(2).cast(_INT) * F.abs(n) + F.abs(d)
    den = F.lit(2).cast(_INT) * F.abs(d)
    whole = ((num - F.pmod(num, den)) / den).cast(_INT)
    negative = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None).cast(_INT)).when(negative, -whole).otherwise(whole)


def ratio_round(n: Column, d: Column, factor: int = 1, places: int = 2) -> Column:
    """``factor * n / d`` rounded half away from zero to ``places`` decimals, as a double.

    ``n`` and ``d`` must hold whole numbers (counts, cents, units). Division by
    zero gives null rather than an error.
    """
    scaled = n.cast(_INT) * F.lit(10**places * factor).cast(_INT)
    return _round_half_away(scaled, d).cast("double") / F.lit(float(10**places))


def ratio_2dp(n: Column, d: Column, factor: int = 1) -> Column:
    """``factor * n / d`` rounded half away from zero to 2 decimals, as a double."""
    return ratio_round(n, d, factor, 2)


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals, as numpy and pandas do."""
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
