"""Numeric column helpers: half-to-even rounding, clipping and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, unscale; 1.015 at 2 digits gives 1.01 as in NumPy.

    Spark's ``round`` and ``bround`` work on the decimal text of the double
    and disagree with the scaled rule on values such as 1.015.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value; a NULL stays NULL (``greatest`` alone would turn it into the bound)."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNotNull(), out)


def per_100(litres: Column, km: Column) -> Column:
    """Litres per 100 km as ``litres / km * 100``; NULL when km is 0 or NULL."""
    return F.try_divide(litres, km) * F.lit(100.0)


def ratio_l100(litres: Column, km: Column) -> Column:
    """Fleet ratio of sums, rounded to 2 decimals half to even; NULL at zero km."""
    return round_even(per_100(litres, km), 2)


def tonkm(tons: Column, km: Column, litres: Column) -> Column:
    """Ton-kilometres per litre of period totals; NULL unless tons > 0 and litres > 0."""
    return F.when((tons > 0) & (litres > 0), tons * km / litres)


def exact_sum(c: Column, scale: int = 9) -> Column:
    """Sum accumulated as a decimal, so the result does not depend on row order.

    Export values carry a few decimals; cast to a decimal with ``scale``
    digits they add up exactly, and the total is then rounded once to the
    nearest double. Used where the same total must come out identically
    however rows are split into batches or partitions.
    """
    return F.sum(c.cast(f"decimal(38,{scale})")).cast("double")


def exact_avg(c: Column | str, scale: int = 9) -> Column:
    """Mean accumulated as a decimal and rounded once to the nearest double.

    Means of short decimals (readings with two decimals, scores with one)
    often sit exactly on a rounding half; a plain double mean lands on
    either side of it depending on summation order. The exact mean does not.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast(f"decimal(38,{scale})")).cast("double")
