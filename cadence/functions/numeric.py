"""Exact decimal rounding on integers.

Rates are reported to 3 places, rounded half up. Doing that with floating
point `round` disagrees with the decimal value on ties, so ratios and means are
computed in integer units, in decimal(38,0), and divided once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Completion rates from here on, sent by broken clients, are summed as doubles.
LARGE_RATE = 1e6


def _exact_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly, as a long."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def _half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, for den > 0, as a long."""
    up = _exact_quotient(num * 2 + den, den * 2)
    down = -_exact_quotient(-num * 2 + den, den * 2)
    return F.when(num >= 0, up).otherwise(down)


def ratio_half_up(num: Column, den: Column, places: int = 3) -> Column:
    """num / den rounded half up to `places` decimals, as a double.

    Null when either side is null or den is 0. Int inputs such as played
    milliseconds never overflow.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    neg = d < 0
    q = _half_up_div(F.when(neg, -n).otherwise(n), F.abs(d))
    return F.when(d != 0, q / F.lit(float(scale)))


def exact_rate(rate: Column) -> Column:
    """A rate as a decimal with 18 places, exact for any rate a play can have; null beyond a million."""
    return F.when(F.abs(rate) < LARGE_RATE, rate.cast("decimal(28,18)"))


def large_rate(rate: Column) -> Column:
    """A rate that is too large for `exact_rate`, as it is; null otherwise and for NaN."""
    return F.when(~F.isnan(rate) & (F.abs(rate) >= LARGE_RATE), rate)


def mean_half_up(exact_sum: Column, large_sum: Column, count: Column, places: int = 3) -> Column:
    """Mean of rates from the sums of both kinds and the number of rates; null for none.

    Rounded half up to `places` decimals, exactly unless a large rate takes
    part, whose own precision then limits the sum.
    """
    step = count.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places))
    size = F.abs(exact_sum)
    rest = F.pmod(size, step).cast("decimal(36,18)")
    steps = ((size - rest) / step).cast("decimal(38,0)").cast("double") + F.when(rest + rest >= step, 1).otherwise(0)
    exact = F.signum(exact_sum).cast("double") * steps / F.lit(float(10**places))
    mixed = (large_sum + F.coalesce(exact_sum.cast("double"), F.lit(0.0))) / count
    return F.when(count > 0, F.when(large_sum.isNull(), exact + F.lit(0.0)).otherwise(F.round(mixed, places)))
