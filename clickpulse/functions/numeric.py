"""Rounding and percentages computed in doubles.

round_half_up multiplies by 10^p, rounds half away from zero and divides back;
this matches SQL engines' ROUND on doubles. round_half_even does the same with
ties to even, as pandas does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(x: Column | str, places: int) -> Column:
    scale = float(10**places)
    return F.round(_c(x) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(x: Column | str, places: int) -> Column:
    scale = float(10**places)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def ratio_pct(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 in doubles; NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(100.0)


def pct_of(num: Column | str, den: Column | str) -> Column:
    """num * 100 / den in doubles; NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double"))
