"""Consumption forecasts, bands, deviation alerts and price scenarios.

Every operator takes ``by``: the series key. ``by=()`` forecasts the whole
fleet; ``("unit",)`` or ``("model",)`` fit every unit's or model's own
series in the same job. Fitted coefficients stay in DataFrames.

The deviation alert keeps three properties of its definition:

* the actual value comes from the scoped monthly consumption, while the
  fit uses the unscoped monthly history;
* the threshold uses the sigma of the full-history fit, which includes the
  month under test and any later ones;
* the prediction is at the next position and is clipped to [0, 100]; the
  percent deviation is 0 when the prediction is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import trend
from fleetlens.functions.numeric import clip, round_even

# Band half-widths, in residual sigmas.
BAND_SIGMAS = 1.5
ALERT_SIGMAS = 1.5
# Forecast horizon: to the end of the year, at least this many months.
MIN_HORIZON = 3
# Bounds of a plausible l100 forecast.
L100_BOUNDS = (0.0, 100.0)
# Months ahead that the backtest checks, and the fewest known months it forecasts from.
BACKTEST_STEPS = 3
BACKTEST_MIN_MONTHS = 3

TREND_COLUMNS = (
    "n_months", "degree", "l100_c0", "l100_c1", "l100_c2", "litres_c0", "litres_c1", "litres_c2", "r2", "sigma",
)


def _on(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    by = list(by)
    return left.join(right, on=by, how=how) if by else left.crossJoin(F.broadcast(right))


def fit_history(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Polynomial fits of l100 and litres per series, with r2 and sigma of the l100 fit."""
    by = list(by)
    fitted = trend.fit(history, by, ["l100", "litres"])
    stats = trend.residual_stats(history.select(*by, "t", "l100"), fitted.select(*by, "n", "l100_b0", "l100_b1", "l100_b2"), by, "l100")
    return _on(fitted, stats, by)


def trend_fit(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Coefficients of t^0..t^2 for l100 and litres, R squared and residual sigma per series."""
    by = list(by)
    f = fit_history(history, by)
    return f.select(
        *by, F.col("n").alias("n_months"), "degree",
        *trend.power_coefficients("l100"), *trend.power_coefficients("litres"), "r2", "sigma",
    )


def forecast(history: DataFrame, price: DataFrame, by: Sequence[str] = (), fitted: DataFrame | None = None) -> DataFrame:
    """Monthly l100, litres and cost to the end of the last history month's year (at least 3 months)."""
    by = list(by)
    fitted = fitted if fitted is not None else fit_history(history, by)
    last = history.groupBy(*by).agg(F.max("month").alias("_last")) if by else history.agg(F.max("month").alias("_last"))
    f = _on(fitted, last, by)
    horizon = F.greatest(F.lit(MIN_HORIZON), F.lit(12) - F.month("_last"))
    f = f.withColumn("step", F.explode(F.sequence(F.lit(1), horizon)))
    at = F.col("n") - 1 + F.col("step")
    f = f.crossJoin(F.broadcast(price.select("price")))
    litres = clip(trend.predict("litres", at), lo=0.0)
    return f.select(
        *by,
        F.col("step").cast("int").alias("step"),
        F.add_months("_last", F.col("step")).alias("month"),
        clip(trend.predict("l100", at), *L100_BOUNDS).alias("l100"),
        litres.alias("litres"),
        (litres * F.col("price")).alias("cost"),
    )


def forecast_bands(history: DataFrame, forecast_rows: DataFrame, fitted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """History then forecast, with a constant 1.5-sigma band from the last actual month on."""
    by = list(by)
    last = history.groupBy(*by).agg(F.max_by(F.struct("month", "l100"), F.col("month")).alias("_last")) if by else history.agg(
        F.max_by(F.struct("month", "l100"), F.col("month")).alias("_last")
    )
    ctx = _on(last, fitted.select(*by, "sigma"), by)
    actual = history.select(*by, "month", F.lit("actual").alias("kind"), "l100", F.lit(None).cast("int").alias("step"))
    fc = forecast_rows.select(*by, "month", F.lit("forecast").alias("kind"), "l100", "step")
    rows = _on(actual.unionByName(fc), ctx, by)
    banded = (F.col("kind") == "forecast") | (F.col("month") == F.col("_last.month"))
    first = F.col("step") == 1
    sigma = F.col("sigma")
    return rows.select(
        *by,
        "month",
        "kind",
        "l100",
        F.when(banded, F.col("l100") - BAND_SIGMAS * sigma).alias("lower"),
        F.when(banded, F.col("l100") + BAND_SIGMAS * sigma).alias("upper"),
        F.when(first, F.col("l100") - sigma).alias("lower_1s"),
        F.when(first, F.col("l100") + sigma).alias("upper_1s"),
        F.when(first, F.col("l100") - F.col("_last.l100")).alias("change"),
    )


def deviation_alert(last_scoped: DataFrame, history: DataFrame, by: Sequence[str] = (), fitted: DataFrame | None = None) -> DataFrame:
    """Does the last scoped month depart from the trend of the months before it by > 1.5 sigma?

    ``last_scoped`` has ``by``, ``eval_month`` and ``actual``: one row per series.
    Series with fewer than 3 earlier months have no row.
    """
    by = list(by)
    fitted = fitted if fitted is not None else fit_history(history, by)
    earlier = _on(history, last_scoped.select(*by, "eval_month"), by).filter(F.col("month") < F.col("eval_month"))
    refit = trend.fit(earlier.select(*by, "t", "l100"), by, ["l100"]).filter(F.col("n") >= 3)
    predicted = clip(trend.predict("l100", F.col("n")), *L100_BOUNDS)
    refit = refit.select(*by, predicted.alias("predicted"))
    j = _on(_on(last_scoped, refit, by), fitted.select(*by, "sigma"), by)
    dev = F.col("actual") - F.col("predicted")
    return j.select(
        *by,
        "eval_month",
        "actual",
        "predicted",
        dev.alias("deviation"),
        F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(dev / F.col("predicted") * 100.0).alias("pct"),
        (F.lit(ALERT_SIGMAS) * F.col("sigma")).alias("threshold"),
        (F.abs(dev) > F.lit(ALERT_SIGMAS) * F.col("sigma")).alias("alert"),
        F.when(dev > 0, "above").otherwise("below").alias("direction"),
    )


def price_scenarios(forecast_rows: DataFrame, price: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every forecast month repriced under each scenario; costs in millions, rounded to 2 decimals.

    The forecast has at most 12 months per series and the price one row, so
    the product grows only with the scenario table; the planner chooses how
    to join it from that table's size.
    """
    j = forecast_rows.crossJoin(F.broadcast(price.select("price"))).crossJoin(scenarios)
    sp = F.col("price") * (F.lit(1.0) + F.col("pct_change") / 100.0)
    base = F.col("litres") * F.col("price") / 1e6
    alt = F.col("litres") * sp / 1e6
    return j.select(
        "month",
        "scenario",
        "pct_change",
        sp.alias("scenario_price"),
        round_even(base, 2).alias("base_cost_m"),
        round_even(alt, 2).alias("scenario_cost_m"),
        round_even(alt - base, 2).alias("diff_m"),
    )


def backtest(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Errors of past l100 forecasts per series and step, beside those of repeating the last known month.

    Every month from the third on is taken as the last one known; the trend is
    refitted to the months up to it and compared with the calendar months that follow.
    """
    by = list(by)
    ahead = Window.partitionBy(*by).orderBy("t")
    later = F.array(*[F.lead(F.struct("month", "l100"), k).over(ahead) for k in range(1, BACKTEST_STEPS + 1)])
    known = trend.fit_each_prefix(history.withColumn("_later", later), by, "l100").filter(F.col("n") >= BACKTEST_MIN_MONTHS)
    tests = known.withColumn("_next", F.explode("_later")).withColumn("step", F.months_between("_next.month", "month").cast("int"))
    tests = tests.filter(F.col("step").between(1, BACKTEST_STEPS))
    actual = F.col("_next.l100")
    error = clip(trend.predict("l100", F.col("n") - 1 + F.col("step")), *L100_BOUNDS) - actual
    return tests.groupBy(*by, "step").agg(
        F.count("*").alias("tests"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("l100") - actual)).alias("naive_mae"),
    )
