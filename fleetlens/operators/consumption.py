"""Fuel consumption reports: monthly series, fleet and model KPIs, unit summaries.

"Average consumption" has four meanings here and they are kept apart:
the ratio of sums (``litres / km * 100`` over a period), the mean of the
positive per-reading l100 values, the mean of a unit's rounded monthly
ratios, and the plain mean of rounded unit ratios.

Reading-level data is always reduced to (unit, month) or unit grain before
any join, so the only shuffles of raw readings are partial-aggregated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import whole_days
from fleetlens.functions.numeric import exact_avg, ratio_l100, round_even
from fleetlens.functions.ranking import number_rows
from fleetlens.operators.scope import assign_model, fleet_models


def monthly_consumption(scoped: DataFrame) -> DataFrame:
    """Fleet litres, km and ratio per month present in scope; zero-km readings included."""
    m = scoped.groupBy("month").agg(F.sum("litres").alias("litres"), F.sum("km").alias("km"))
    return m.select("month", "litres", "km", ratio_l100(F.col("litres"), F.col("km")).alias("l100"))


def monthly_history(telemetry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly training series over all dates: readings with a date and km > 0.

    ``t`` numbers the months present from 0 (calendar gaps collapse) and
    ``n_months`` is the series length, per group ``by``. A series has one row
    per month, so the numbering windows hold few rows.
    """
    by = list(by)
    rows = telemetry.filter(F.col("ts").isNotNull() & (F.col("km") > 0))
    m = rows.groupBy(*by, F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        F.sum("litres").alias("litres"), F.sum("km").alias("km")
    )
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return m.select(
        *by,
        "month",
        (F.row_number().over(w.orderBy("month")) - 1).cast("int").alias("t"),
        "litres",
        "km",
        ratio_l100(F.col("litres"), F.col("km")).alias("l100"),
        F.count("*").over(w).cast("int").alias("n_months"),
    )


def fleet_kpis(scoped: DataFrame, price: DataFrame) -> DataFrame:
    """Headline figures of the scope (readings or their monthly sums); always one row."""
    last = "last_ts" if "last_ts" in scoped.columns else "ts"
    k = scoped.agg(
        F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"),
        F.count_distinct("unit").alias("units"),
        (whole_days(F.min("ts"), F.max(last)) + 1).cast("long").alias("days"),
    )
    k = k.crossJoin(F.broadcast(price.select("price")))
    return k.select(
        "litres",
        "km",
        F.coalesce(ratio_l100(F.col("litres"), F.col("km")), F.lit(0.0)).alias("l100"),
        "price",
        (F.col("litres") * F.col("price")).alias("cost"),
        "units",
        "days",
        F.coalesce(F.try_divide(F.col("km"), F.col("days").cast("double")), F.lit(0.0)).alias("km_per_day"),
    )


def unit_month_totals(scoped: DataFrame) -> DataFrame:
    """Per (unit, month) totals; the NULL unit forms its own group. The workhorse aggregate."""
    return scoped.groupBy("unit", "month").agg(
        F.sum("litres").alias("litres"),
        F.sum("km").alias("km"),
        F.min(F.struct("ts", "brand")).alias("_first"),
    )


def model_performance(scoped: DataFrame, fleet: DataFrame) -> DataFrame:
    """Fuel, distance, ratio and units per model in scope; models without readings report zeros."""
    per_unit = scoped.groupBy("unit").agg(F.sum("litres").alias("litres"), F.sum("km").alias("km"))
    per_model = assign_model(per_unit, fleet).groupBy("model").agg(
        F.sum("litres").alias("litres"), F.sum("km").alias("km"), F.count("unit").alias("units")
    )
    out = fleet_models(fleet).join(per_model, on="model", how="left")
    litres = F.coalesce(F.col("litres"), F.lit(0.0))
    km = F.coalesce(F.col("km"), F.lit(0.0))
    return out.select(
        "model",
        litres.alias("litres"),
        km.alias("km"),
        F.coalesce(ratio_l100(litres, km), F.lit(0.0)).alias("l100"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
    )


def model_monthly_consumption(scoped: DataFrame, fleet: DataFrame) -> DataFrame:
    """Monthly fuel, distance, ratio and active units per model in scope."""
    um = assign_model(unit_month_totals(scoped), fleet)
    m = um.groupBy("model", "month").agg(
        F.sum("litres").alias("litres"), F.sum("km").alias("km"), F.count("unit").alias("units")
    )
    return m.select(
        "model", "month", "litres", "km", ratio_l100(F.col("litres"), F.col("km")).alias("l100"),
        F.col("units").cast("long").alias("units"),
    )


def unit_monthly(scoped: DataFrame, fleet: DataFrame) -> DataFrame:
    """Each unit's monthly consumption with its headline averages, for all units at once."""
    um = unit_month_totals(scoped).filter(F.col("unit").isNotNull())
    um = um.withColumn("l100", ratio_l100(F.col("litres"), F.col("km")))
    w = Window.partitionBy("unit")
    out = um.select(
        "unit",
        "month",
        "litres",
        "km",
        "l100",
        F.avg(F.col("l100").cast("decimal(38,9)")).over(w).cast("double").alias("avg_l100"),
        F.sum("litres").over(w).alias("total_litres"),
        F.sum("km").over(w).alias("total_km"),
        F.min("_first").over(w).getField("brand").alias("brand"),
    )
    return assign_model(out, fleet).select(
        "unit", "month", "litres", "km", "l100", "avg_l100", "total_litres", "total_km", "brand", "model"
    )


def unit_vs_model_monthly(scoped: DataFrame, fleet: DataFrame) -> DataFrame:
    """Each unit's monthly ratio beside its model's ratio in the same month, and the gap."""
    units = unit_monthly(scoped, fleet).select("unit", "month", "model", F.col("l100").alias("unit_l100"))
    models = model_monthly_consumption(scoped, fleet).select("model", "month", F.col("l100").alias("model_l100"))
    j = units.join(models, on=["model", "month"], how="left")
    return j.select("unit", "month", "model", "unit_l100", "model_l100", (F.col("unit_l100") - F.col("model_l100")).alias("diff"))


def unit_totals(scoped: DataFrame) -> DataFrame:
    """Per non-NULL unit with total km > 0: totals, months, ratio, active days and rates."""
    u = scoped.filter(F.col("unit").isNotNull()).groupBy("unit").agg(
        F.sum("litres").alias("litres"),
        F.sum("km").alias("km"),
        F.count_distinct("month").alias("months"),
        (whole_days(F.min("ts"), F.max("ts")) + 1).cast("long").alias("days"),
    )
    u = u.filter(F.col("km") > 0)
    return u.select(
        "unit",
        "litres",
        "km",
        F.col("months").cast("long").alias("months"),
        ratio_l100(F.col("litres"), F.col("km")).alias("l100"),
        round_even(F.col("litres") / F.col("months"), 0).alias("litres_per_month"),
        "days",
        round_even(F.col("km") / F.col("days"), 0).alias("km_per_day"),
    )


def unit_summary(scoped: DataFrame, fleet: DataFrame, index: DataFrame, severity: DataFrame) -> DataFrame:
    """One row per active unit with its index, class and speeding; highest ratio first."""
    u = assign_model(unit_totals(scoped), fleet)
    u = u.join(index.select("unit", "index", "class"), on="unit", how="left")
    u = u.join(severity.select("unit", "events", "max_speed"), on="unit", how="left")
    u = u.withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("long"))
    u = number_rows(u, [F.col("l100").desc(), F.col("unit").asc()])
    return u.select(
        "rank", "unit", "model", "litres", "km", "months", "l100", "litres_per_month", "days", "km_per_day",
        "index", "class", "events", "max_speed",
    )


def unit_mean_l100(scoped: DataFrame) -> DataFrame:
    """Per non-NULL unit: mean of its positive per-reading l100 (unrounded)."""
    pos = scoped.filter(F.col("unit").isNotNull() & (F.col("l100") > 0))
    return pos.groupBy("unit").agg(exact_avg("l100").alias("l100"))


def consumption_pivot(scoped: DataFrame) -> DataFrame:
    """Unit-by-month mean positive l100, long form, for units of the unit summary; gaps absent."""
    active = unit_totals(scoped).select("unit")
    pos = scoped.filter(F.col("l100") > 0).join(active, on="unit", how="left_semi")
    cells = pos.groupBy("unit", "month").agg(exact_avg("l100").alias("l100"))
    return cells.select("unit", "month", round_even(F.col("l100"), 2).alias("l100"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change of the ratio from the previous present month to the last one; no rows under 2 months."""
    # Monthly rows of one scope: a few dozen at most, so one window is fine.
    w = Window.orderBy("month")
    m = monthly.select(
        "month",
        "l100",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("l100").over(w).alias("prev_l100"),
        F.row_number().over(Window.orderBy(F.col("month").desc())).alias("_from_end"),
    )
    m = m.filter((F.col("_from_end") == 1) & F.col("prev_month").isNotNull())
    change = F.col("l100") - F.col("prev_l100")
    return m.select(
        "month", "prev_month", "l100", "prev_l100", change.alias("change"),
        F.when(change > 0, "up").otherwise("down").alias("direction"),
    )


def consumption_ranking(scoped: DataFrame, k: int = 10) -> DataFrame:
    """The k most and least frugal units by rounded mean per-reading l100, with a 0-100 position.

    Each list is a top-k (``orderBy().limit(k)``), which Spark computes per
    partition before merging; only 2k rows are ever ranked together.
    """
    per_unit = unit_mean_l100(scoped).select("unit", round_even(F.col("l100"), 2).alias("l100"))
    best = per_unit.orderBy(F.col("l100").asc(), F.col("unit").asc()).limit(k).withColumn("list", F.lit("best"))
    worst = per_unit.orderBy(F.col("l100").desc(), F.col("unit").asc()).limit(k).withColumn("list", F.lit("worst"))
    both = best.unionByName(worst)
    w = Window.partitionBy("list")
    rank = F.row_number().over(
        w.orderBy(F.when(F.col("list") == "best", F.col("l100")).otherwise(-F.col("l100")), F.col("unit"))
    )
    lo, hi = F.min("l100").over(w), F.max("l100").over(w)
    position = F.when(hi == lo, F.lit(50)).otherwise(F.floor((F.col("l100") - lo) / (hi - lo) * 100))
    return both.select("list", rank.cast("int").alias("rank"), "unit", "l100", position.cast("int").alias("position"))


def consumption_extremes(scoped: DataFrame) -> DataFrame:
    """Highest and lowest unit ratio of the unit summary, and the plain mean of unit ratios."""
    u = unit_totals(scoped)
    k = u.agg(
        F.count("*").alias("_n"),
        F.min_by(F.struct("unit", "l100"), F.struct(-F.col("l100"), F.col("unit"))).alias("top"),
        F.min_by(F.struct("unit", "l100"), F.struct(F.col("l100"), F.col("unit"))).alias("low"),
        F.avg("l100").alias("mean_l100"),
    )
    return k.filter(F.col("_n") > 0).select(
        F.col("top.unit").alias("top_unit"),
        F.col("top.l100").alias("top_l100"),
        F.col("low.unit").alias("low_unit"),
        F.col("low.l100").alias("low_l100"),
        "mean_l100",
    )



def monthly_cost(monthly: DataFrame, purchases: DataFrame, fallback: float = 2300.0) -> DataFrame:
    """Each scoped month's fuel cost at that month's own diesel price.

    The price of a month is the mean purchase amount in it; a month without
    purchases takes the latest earlier month's price (an as-of lookup), and
    a month with no earlier purchase takes the fallback price. Both inputs
    are monthly series, so the as-of window runs over a few dozen rows.
    """
    prices = purchases.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        exact_avg("amount").alias("_month_price")
    )
    both = monthly.withColumn("_in_scope", F.lit(True)).join(prices, on="month", how="full")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.select(
        "*",
        F.last("_month_price", ignorenulls=True).over(upto).alias("_price"),
        F.last(F.when(F.col("_month_price").isNotNull(), F.col("month")), ignorenulls=True).over(upto).alias("price_month"),
    )
    both = both.filter(F.col("_in_scope"))
    price = F.coalesce(F.col("_price"), F.lit(float(fallback)))
    origin = (
        F.when(F.col("_month_price").isNotNull(), "month").when(F.col("_price").isNotNull(), "earlier").otherwise("fallback")
    )
    return both.select(
        "month", "litres", "km", "l100", price.alias("price"), "price_month", origin.alias("price_origin"),
        (F.col("litres") * price).alias("cost"),
    )
