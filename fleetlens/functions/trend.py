"""Least-squares polynomial trends on evenly spaced monthly series, as grouped aggregates.

A series is a set of rows ``(keys..., t, y...)`` with ``t = 0..n-1``. Because
``t`` is evenly spaced, the least-squares polynomial of degree ``min(2, n-1)``
has a closed form in discrete orthogonal (Gram) polynomials:

    u  = t - (n - 1) / 2
    p  = u^2 - (n^2 - 1) / 12
    b0 = avg(y)
    b1 = sum(u * y) / (n (n^2 - 1) / 12)
    b2 = sum(p * y) / (n (n^2 - 1) (n^2 - 4) / 180)      (0 when n = 2)
    y(t) = b0 + b1 u + b2 p

so one ``groupBy`` fits every series at once (the whole fleet, each model or
each unit) and the fitted coefficients stay in a DataFrame, never on the
Spark driver. The series' length is attached with a window over the group
keys; series are monthly, so each group holds at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _n(df: DataFrame) -> Column:
    return F.col("_n").cast("double")


def fit(history: DataFrame, keys: Sequence[str], targets: Sequence[str], t: str = "t") -> DataFrame:
    """Fit each target per group; returns keys, n, degree and ``{y}_b0/_b1/_b2`` per target.

    Groups with fewer than 2 points are absent.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    rows = history.withColumn("_n", F.count("*").over(w))
    n = F.col("_n").cast("double")
    u = F.col(t).cast("double") - (n - 1.0) / 2.0
    p = u * u - (n * n - 1.0) / 12.0
    rows = rows.withColumn("_u", u).withColumn("_p", p)
    aggs = [F.first("_n").alias("n")]
    for y in targets:
        aggs += [
            F.avg(y).alias(f"{y}_b0"),
            F.sum(F.col("_u") * F.col(y)).alias(f"_{y}_suy"),
            F.sum(F.col("_p") * F.col(y)).alias(f"_{y}_spy"),
        ]
    grouped = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    nd = F.col("n").cast("double")
    suu = nd * (nd * nd - 1.0) / 12.0
    spp = nd * (nd * nd - 1.0) * (nd * nd - 4.0) / 180.0
    out = grouped.filter(F.col("n") >= 2).withColumn("degree", F.least(F.lit(2), F.col("n") - 1).cast("int"))
    for y in targets:
        out = (
            out.withColumn(f"{y}_b1", F.col(f"_{y}_suy") / suu)
            .withColumn(f"{y}_b2", F.when(F.col("n") >= 3, F.try_divide(F.col(f"_{y}_spy"), spp)).otherwise(0.0))
            .drop(f"_{y}_suy", f"_{y}_spy")
        )
    return out.withColumn("n", F.col("n").cast("int"))


def fit_each_prefix(history: DataFrame, keys: Sequence[str], y: str, t: str = "t") -> DataFrame:
    """Add to every row the fit of its group's rows up to and including it, as ``fit`` gives it.

    The sums that a fit needs follow from running sums of y, t*y and t^2*y, so
    all refits of a series take one pass over it. Needs ``t = 0..n-1`` without gaps.
    """
    so_far = Window.partitionBy(*keys).orderBy(t)
    at = F.col(t).cast("double")
    sums = history.withColumns(
        {
            "n": F.col(t) + 1,
            "_s0": F.sum(y).over(so_far),
            "_s1": F.sum(at * F.col(y)).over(so_far),
            "_s2": F.sum(at * at * F.col(y)).over(so_far),
        }
    )
    n = F.col("n").cast("double")
    c, k = (n - 1.0) / 2.0, (n * n - 1.0) / 12.0
    s0, s1, s2 = F.col("_s0"), F.col("_s1"), F.col("_s2")
    spp = n * (n * n - 1.0) * (n * n - 4.0) / 180.0
    return sums.withColumns(
        {
            f"{y}_b0": s0 / n,
            f"{y}_b1": F.coalesce(F.try_divide(s1 - c * s0, n * k), F.lit(0.0)),
            f"{y}_b2": F.coalesce(F.try_divide(s2 - 2.0 * c * s1 + (c * c - k) * s0, spp), F.lit(0.0)),
        }
    ).drop("_s0", "_s1", "_s2")


def predict(y: str, at: Column) -> Column:
    """Value of target y's fitted polynomial at position ``at``; needs the columns of ``fit``."""
    nd = F.col("n").cast("double")
    u = at.cast("double") - (nd - 1.0) / 2.0
    p = u * u - (nd * nd - 1.0) / 12.0
    return F.col(f"{y}_b0") + F.col(f"{y}_b1") * u + F.col(f"{y}_b2") * p


def power_coefficients(y: str) -> list[Column]:
    """Coefficients of t^0, t^1, t^2 of target y's polynomial."""
    nd = F.col("n").cast("double")
    c = (nd - 1.0) / 2.0
    k = (nd * nd - 1.0) / 12.0
    b0, b1, b2 = F.col(f"{y}_b0"), F.col(f"{y}_b1"), F.col(f"{y}_b2")
    return [
        (b0 - b1 * c + b2 * (c * c - k)).alias(f"{y}_c0"),
        (b1 - F.lit(2.0) * b2 * c).alias(f"{y}_c1"),
        b2.alias(f"{y}_c2"),
    ]


def residual_stats(history: DataFrame, fitted: DataFrame, keys: Sequence[str], y: str, t: str = "t") -> DataFrame:
    """R squared and population sigma of the residuals of target y, per group.

    R squared is NULL when y is constant in the group.
    """
    keys = list(keys)
    joined = history.join(fitted, on=keys, how="inner") if keys else history.crossJoin(F.broadcast(fitted))
    resid = F.col(y) - predict(y, F.col(t))
    joined = joined.withColumn("_resid", resid)
    aggs = [
        F.stddev_pop("_resid").alias("sigma"),
        F.sum(F.col("_resid") * F.col("_resid")).alias("_ssres"),
        F.sum(F.pow(F.col(y) - F.col(f"{y}_b0"), 2)).alias("_sstot"),
        F.max(y).alias("_ymax"),
        F.min(y).alias("_ymin"),
    ]
    grouped = joined.groupBy(*keys).agg(*aggs) if keys else joined.agg(*aggs)
    r2 = F.when(F.col("_ymax") > F.col("_ymin"), F.lit(1.0) - F.col("_ssres") / F.col("_sstot"))
    return grouped.withColumn("r2", r2).select(*keys, "r2", "sigma")
