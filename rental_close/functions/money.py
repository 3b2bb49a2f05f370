"""Exact decimal arithmetic of the close: fees, net revenue, occupancy and margin.

Money is ``decimal(18,2)`` throughout and every rounding is half away from zero,
which is what Spark's ``round`` does on decimals. Averages are computed from
exact sums with an integer formula, so a tie is never decided by a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rental_close.schemas import MONEY, PCT

#: Days every month is assumed to have when occupancy is computed.
OCCUPANCY_DAYS = 30


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_revenue(gross: Column | str, fee_pct: Column | str, extra: Column | str) -> Column:
    """``gross - gross * fee_pct / 100 - extra``, exact, rounded once to cents."""
    g, f, e = _c(gross), _c(fee_pct), _c(extra)
    exact = g - g * f * F.lit(0.01).cast("decimal(2,2)") - e
    return F.round(exact, 2).cast(MONEY)


def margin_pct(net: Column | str, gross: Column | str) -> Column:
    """``net * 100 / gross`` rounded to two places when gross is positive, else NULL."""
    n, g = _c(net), _c(gross)
    return F.when(g > 0, F.round(n * 100 / g, 2)).cast(PCT)


def occupancy_pct(occupied_days: Column | str, days: int = OCCUPANCY_DAYS) -> Column:
    """``occupied_days * 100 / days`` rounded to two places; never capped."""
    d = _c(occupied_days).cast("decimal(10,0)")
    return F.round(d * 100 / F.lit(days).cast("decimal(10,0)"), 2).cast(PCT)


def reconciled_gross(financial: Column | str, booking: Column | str) -> Column:
    """The financial gross when known, else the booking gross."""
    return F.coalesce(_c(financial), _c(booking)).cast(MONEY)


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips NULLs and is 0.00 when nothing is summed."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast(MONEY)


def exact_mean(col: Column | str, scale: int = 2, dtype=PCT) -> Column:
    """Mean of the non-NULL values of a decimal column of ``scale`` places; NULL without any."""
    c = _c(col)
    return mean_of_total(F.sum(c), F.count(c), scale, dtype)


def mean_of_total(total: Column, count: Column, scale: int = 2, dtype=PCT) -> Column:
    """``total / count`` for an exact total of ``scale`` places, rounded half away from zero.

    In units of the last place the total is an exact integer ``s``; the mean is
    ``sign(s) * ((2|s| + n) div 2n)`` in those units. NULL when the count is 0.
    """
    units = (total * (10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    x, d = F.abs(units) * 2 + n, n * 2
    q = (x - F.pmod(x, d)) / d
    mean = F.signum(units).cast("decimal(1,0)") * q / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(n > 0, mean).cast(dtype)
