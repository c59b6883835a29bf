"""Clinical feature expressions used by the risk models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(x: Column) -> Column:
    """NaN as null, so that means, extremes and rules skip it."""
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def finite(x: Column) -> Column:
    """A number as it is; NaN and infinite ones as null."""
    return F.when(F.abs(x) < float("inf"), x)  # NaN counts as larger than any number


def bmi(weight_kg: Column, height_cm: Column, digits: int) -> Column:
    """Body-mass index rounded half-to-even; null for a null, NaN or zero input."""
    w = clean(weight_kg)
    h = clean(height_cm) / 100.0
    return F.bround(F.try_divide(w, h * h), digits)


def high_bp(pressure: Column, threshold: float = 12.0) -> Column:
    """1 when pressure is strictly above the threshold, else 0; null stays null."""
    p = clean(pressure)
    return F.when(p.isNotNull(), (p > F.lit(threshold)).cast("int"))


# Age bands of the diabetes model: 18-24 is band 1, then five-year bands from
# 25-29 (band 2) to 65-69 (band 10), 70-75 is 11, 76-79 is 12 and 80-99 is 13.
# Any other age falls back to band 1.
AGE_BANDS = [
    (18, 24, 1), (25, 29, 2), (30, 34, 3), (35, 39, 4), (40, 44, 5), (45, 49, 6),
    (50, 54, 7), (55, 59, 8), (60, 64, 9), (65, 69, 10), (70, 75, 11), (76, 79, 12),
    (80, 99, 13),
]


def age_band(age: Column) -> Column:
    """The age band; a null age stays null."""
    a = age.cast("int")
    expr = None
    for lo, hi, band in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return F.when(a.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(1)))
