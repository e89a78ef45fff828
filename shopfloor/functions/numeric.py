"""Exact rounding of ratios of integers.

Means and shares are rounded at a tie (x.5) in the reports, so they are computed
as integer numerator over integer denominator and rounded with integer
arithmetic. Floating point would turn some exact halves into x.4999... and round
them the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(col)


def trunc_div(num, den) -> Column:
    """Integer division truncating toward zero (``den`` > 0)."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    return F.call_function("div", n, d)


def floor_div(num, den) -> Column:
    """Integer division rounding down (``den`` > 0)."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    return F.call_function("div", n - F.pmod(n, d), d)


def div_half_even(num, den) -> Column:
    """``num / den`` rounded half to even, as a long; NULL when ``den`` is 0 or NULL."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    q = floor_div(n, d)
    twice_rest = F.pmod(n, d) * 2
    rounded = (F.when(twice_rest > d, q + 1)
               .when(twice_rest < d, q)
               .otherwise(q + F.pmod(q, F.lit(2))))
    return F.when(d > 0, rounded)


def div_half_up(num, den) -> Column:
    """``num / den`` rounded half away from zero, as a long; NULL when ``den`` is 0 or NULL."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    rest = F.abs(n) % d  # compared without doubling the numerator, which could overflow
    mag = trunc_div(F.abs(n), d) + F.when(rest >= d - rest, 1).otherwise(0)
    return F.when(d > 0, F.when(n < 0, -mag).otherwise(mag))


def ratio_half_up(num, den, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, as ``decimal(20, scale)``."""
    units = div_half_up(_c(num).cast("long") * (10 ** scale), den)
    return (units.cast("decimal(20,0)") / F.lit(10 ** scale).cast("decimal(20,0)")).cast(
        f"decimal(20,{scale})")


def percent_half_up(part, whole, scale: int) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` decimals, as ``decimal(20, scale)``."""
    return ratio_half_up(_c(part).cast("long") * 100, whole, scale)
