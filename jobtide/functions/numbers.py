"""Exact rounding of averages and ratios.

Reports round half away from zero.  Rounding a pre-computed average (a
decimal already cut at 6 places, or a double) can round twice and land on
the wrong side of a .5 boundary once groups grow past a few thousand rows,
so these helpers round the exact ratio with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    # Exact floor of a / b for non-negative integral decimals: the numerator
    # is first made a multiple of b, so the decimal division is exact.
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` places, as DOUBLE.

    Both arguments must be integral (BIGINT or DECIMAL with scale 0); a zero
    or NULL denominator gives NULL.
    """
    num = numerator.cast(_INT) * F.lit(10**scale).cast(_INT)
    den = denominator.cast(_INT)
    q = _floor_div((F.abs(num) * 2 + F.abs(den)).cast(_INT), (F.abs(den) * 2).cast(_INT))
    signed = F.when(F.signum(num) * F.signum(den) < 0, -q).otherwise(q)
    return F.when(den != 0, (signed / F.lit(10**scale)).cast("double"))


def cents(amount: Column) -> Column:
    """A DECIMAL(12,2) amount as whole cents."""
    return (amount * 100).cast(_INT)


def median_cents(amount: Column) -> Column:
    """Exact median of amounts, in cents (DOUBLE, possibly ending in .5)."""
    return F.percentile(cents(amount).cast("long"), F.lit(0.5))


def cents_to_amount(c: Column) -> Column:
    """Cents (DOUBLE, integral or .5) as an amount, DOUBLE."""
    return c / 100


def cents_rounded(c: Column, scale: int) -> Column:
    """Round an amount given in (half-)cents half away from zero to `scale` places, as DOUBLE."""
    half_cents = (c * 2).cast("long")  # exact: c is integral or ends in .5
    return round_ratio(half_cents, F.lit(200).cast("long"), scale)
