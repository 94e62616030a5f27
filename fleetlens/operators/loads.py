"""Load productivity: tons moved, empty trips, load density and ton-km per litre.

Ton-km per litre multiplies period totals (tons times km, over litres), so
it grows with the period length; each report states which months it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.median import exact_medians
from fleetlens.functions.numeric import exact_avg, exact_sum, round_even, tonkm
from fleetlens.functions.ranking import number_rows

# Fleet empty-trip rating thresholds, in percent of trips.
EMPTY_HIGH = 30.0
EMPTY_MEDIUM = 15.0
# Quadrants and their priority (1 = act first).
QUADRANT_PRIORITY = {"critical": 1, "high_consumption": 2, "underused": 3, "ideal": 4}


def load_rows(scoped_loads: DataFrame) -> DataFrame:
    return scoped_loads.filter(F.col("source") == "loads").select("unit", "month", "tons")


def trip_rows(scoped_loads: DataFrame) -> DataFrame:
    return scoped_loads.filter(F.col("source") == "trips").select("unit", "month", "tons", "loaded")


def empty_trip_rate(trips: DataFrame) -> DataFrame:
    """Empty-trip share per unit and for the whole fleet, with the fleet's rating."""
    per_unit = trips.groupBy("unit").agg(
        F.count("*").alias("trips"), F.count_if(F.col("loaded") == 1).alias("loaded")
    )
    units = per_unit.filter(F.col("unit").isNotNull()).select(
        F.lit("unit").alias("level"),
        "unit",
        F.col("trips").cast("long").alias("trips"),
        F.col("loaded").cast("long").alias("loaded"),
        (F.col("trips") - F.col("loaded")).cast("long").alias("empty"),
        round_even((F.col("trips") - F.col("loaded")) / F.col("trips") * 100.0, 1).alias("empty_pct"),
        F.lit(None).cast("string").alias("rating"),
    )
    fleet = per_unit.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.sum("loaded"), F.lit(0)).cast("long").alias("loaded"),
    )
    pct = F.coalesce(F.try_divide((F.col("trips") - F.col("loaded")).cast("double"), F.col("trips").cast("double")) * 100.0, F.lit(0.0))
    fleet = fleet.select(
        F.lit("fleet").alias("level"),
        F.lit(None).cast("string").alias("unit"),
        "trips",
        "loaded",
        (F.col("trips") - F.col("loaded")).alias("empty"),
        pct.alias("empty_pct"),
    ).withColumn(
        "rating",
        F.when(F.col("empty_pct") >= EMPTY_HIGH, "high").when(F.col("empty_pct") >= EMPTY_MEDIUM, "medium").otherwise("low"),
    )
    return units.unionByName(fleet)


def load_density(scoped: DataFrame, loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Per unit with distance, positive consumption and load: kg per km and empty-trip share."""
    per_unit = scoped.filter(F.col("unit").isNotNull()).groupBy("unit").agg(
        F.sum(F.when(F.col("km") > 0, F.col("km"))).alias("km"),
        exact_avg(F.when(F.col("l100") > 0, F.col("l100"))).alias("l100"),
    )
    per_unit = per_unit.filter((F.col("km") > 0) & F.col("l100").isNotNull())
    tons = loads.groupBy("unit").agg(F.sum("tons").alias("tons"))
    unit_rates = rates.filter(F.col("level") == "unit").select("unit", "trips", "empty", "empty_pct")
    d = per_unit.join(tons, on="unit", how="inner").join(unit_rates, on="unit", how="left")
    return d.select(
        "unit",
        "km",
        round_even(F.col("l100"), 2).alias("l100"),
        "tons",
        round_even(F.col("tons") * 1000.0 / F.col("km"), 2).alias("kg_km"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("empty"), F.lit(0)).cast("long").alias("empty"),
        F.coalesce(F.col("empty_pct"), F.lit(0.0)).alias("empty_pct"),
    )


def _quadrants(density: DataFrame, medians: DataFrame) -> DataFrame:
    d = density.crossJoin(F.broadcast(medians)).filter(F.col("_n") >= 2)
    frugal = F.col("l100") <= F.col("med_l100")
    full = F.col("kg_km") >= F.col("med_kg_km")
    quadrant = (
        F.when(frugal & full, "ideal").when(frugal, "underused").when(full, "high_consumption").otherwise("critical")
    )
    priority = F.create_map(*[x for q, p in QUADRANT_PRIORITY.items() for x in (F.lit(q), F.lit(p))])
    return d.withColumn("quadrant", quadrant).withColumn("priority", priority[F.col("quadrant")].cast("int"))


def load_productivity(density: DataFrame) -> DataFrame:
    """Quadrant of consumption versus load per km, split at exact fleet medians; needs 2 units.

    The medians take a few passes over ``density``, so it should be stored.
    """
    med = exact_medians(density, ["l100", "kg_km"]).withColumnRenamed("n", "_n")
    q = _quadrants(density, med)
    return q.select("unit", "l100", "kg_km", "med_l100", "med_kg_km", "quadrant", "priority", "empty_pct")


def approx_load_quadrants(density: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quadrants with approximate medians: rank error at most n / accuracy, in bounded memory."""
    med = density.agg(
        F.percentile_approx("l100", 0.5, accuracy).alias("med_l100"),
        F.percentile_approx("kg_km", 0.5, accuracy).alias("med_kg_km"),
        F.count("*").alias("_n"),
    )
    q = _quadrants(density, med)
    return q.select("unit", "l100", "kg_km", "med_l100", "med_kg_km", "quadrant", "priority")


def monthly_productivity(scoped: DataFrame, loads: DataFrame) -> DataFrame:
    """Per unit and month with km > 0: km, litres, tons and rounded ton-km per litre."""
    um = scoped.filter(F.col("unit").isNotNull()).groupBy("unit", "month").agg(
        F.sum("km").alias("km"), F.sum("litres").alias("litres")
    )
    um = um.filter(F.col("km") > 0)
    lt = loads.groupBy("unit", "month").agg(F.sum("tons").alias("tons"))
    j = um.join(lt, on=["unit", "month"], how="left").withColumn("tons", F.coalesce(F.col("tons"), F.lit(0.0)))
    return j.select(
        "unit", "month", "km", "litres", "tons",
        round_even(tonkm(F.col("tons"), F.col("km"), F.col("litres")), 2).alias("tonkm"),
    )


def productivity_kpis(monthly: DataFrame) -> DataFrame:
    """Mean, best and worst monthly ton-km per litre with their units, and months covered."""
    has = F.col("tonkm").isNotNull()
    return monthly.agg(
        F.avg("tonkm").alias("mean_tonkm"),
        F.max("tonkm").alias("max_tonkm"),
        F.min_by("unit", F.when(has, F.struct(-F.col("tonkm"), F.col("unit"), F.col("month")))).alias("max_unit"),
        F.min("tonkm").alias("min_tonkm"),
        F.min_by("unit", F.when(has, F.struct(F.col("tonkm"), F.col("unit"), F.col("month")))).alias("min_unit"),
        F.count_distinct("month").cast("long").alias("months"),
    ).select("mean_tonkm", "max_tonkm", "max_unit", "min_tonkm", "min_unit", "months")


def productivity_ranking(monthly: DataFrame) -> DataFrame:
    """Units by ton-km per litre over their months with distance, with the fleet mean."""
    u = monthly.groupBy("unit").agg(F.sum("km").alias("km"), F.sum("litres").alias("litres"), F.sum("tons").alias("tons"))
    u = u.withColumn("tonkm", round_even(tonkm(F.col("tons"), F.col("km"), F.col("litres")), 2)).filter(
        F.col("tonkm").isNotNull()
    )
    mean = u.agg(F.avg("tonkm").alias("fleet_mean"))
    u = number_rows(u, [F.col("tonkm").desc(), F.col("unit").asc()]).crossJoin(F.broadcast(mean))
    return u.select("rank", "unit", "km", "litres", "tons", "tonkm", "fleet_mean")


def load_kpis(loads: DataFrame, scoped: DataFrame) -> DataFrame:
    """Tons moved, loaded and active units, tons per loaded unit, months with load; one row."""
    k = loads.agg(
        F.coalesce(F.sum("tons"), F.lit(0.0)).alias("total_tons"),
        F.count_distinct(F.when(F.col("tons") > 0, F.col("unit"))).cast("long").alias("loaded_units"),
        F.count_distinct("month").cast("long").alias("months_with_load"),
    )
    a = scoped.agg(F.count_distinct("unit").cast("long").alias("active_units"))
    j = k.crossJoin(a)
    return j.select(
        "total_tons",
        "loaded_units",
        "active_units",
        F.coalesce(F.try_divide(F.col("total_tons"), F.col("loaded_units").cast("double")), F.lit(0.0)).alias(
            "tons_per_loaded_unit"
        ),
        "months_with_load",
    )


def load_pivot(loads: DataFrame) -> DataFrame:
    """Unit-by-month tons over all units and months of the loads, gaps as 0, with totals and rank.

    The grid's month list is the scope's months with load (a calendar-bounded
    list); it is attached to every unit as one small array and exploded.
    """
    months = loads.agg(F.array_sort(F.collect_set("month")).alias("_months"))
    units = loads.groupBy("unit").agg(exact_sum(F.col("tons")).alias("total"))
    units = number_rows(units, [F.col("total").desc(), F.col("unit").asc()])
    grid = units.crossJoin(F.broadcast(months)).select("unit", "total", "rank", F.explode("_months").alias("month"))
    cells = loads.groupBy("unit", "month").agg(F.sum("tons").alias("tons"))
    j = grid.join(cells, on=["unit", "month"], how="left")
    return j.select("unit", "month", F.coalesce(F.col("tons"), F.lit(0.0)).alias("tons"), "total", "rank")

