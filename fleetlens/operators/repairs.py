"""Repair spending reports over the scoped repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_sum
from fleetlens.functions.ranking import number_rows, number_with_copies
from fleetlens.operators.scope import assign_model


def unit_spend(scoped_repairs: DataFrame) -> DataFrame:
    """Spend and repair count per unit."""
    return scoped_repairs.groupBy("unit").agg(exact_sum(F.col("amount")).alias("spend"), F.count("*").cast("long").alias("repairs"))


def repair_spend(scoped_repairs: DataFrame, fleet: DataFrame) -> DataFrame:
    """Spend and repair count per unit, with model; highest spender first."""
    per_unit = number_rows(assign_model(unit_spend(scoped_repairs), fleet), [F.col("spend").desc(), F.col("unit").asc()])
    return per_unit.select("rank", "unit", "model", "spend", "repairs")


def repair_kpis(spend: DataFrame) -> DataFrame:
    """Total spend and repairs, top spender, mean spend per unit and unit count; one row."""
    k = spend.agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum("repairs"), F.lit(0)).cast("long").alias("total_repairs"),
        F.min_by(F.struct("unit", "spend"), F.struct(-F.col("spend"), "unit")).alias("top"),
        F.count("*").cast("long").alias("units"),
    )
    return k.select(
        "total_spend",
        "total_repairs",
        F.col("top.unit").alias("top_unit"),
        F.col("top.spend").alias("top_spend"),
        F.coalesce(F.try_divide(F.col("total_spend"), F.col("units").cast("double")), F.lit(0.0)).alias("mean_spend"),
        "units",
    )


def repair_listing(scoped_repairs: DataFrame) -> DataFrame:
    """Every scoped repair, newest first, undated last, ties by order id; numbered 1, 2, ...

    Repairs grow with the fleet's history, so the numbering is distributed,
    and exact repeats of one order are collapsed before sorting and
    expanded afterwards into consecutive positions.
    """
    order = [F.col("ts").desc_nulls_last(), F.col("order_id").asc()]
    numbered = number_with_copies(scoped_repairs, order, name="position")
    return numbered.select("position", "order_id", "unit", "ts", "amount", "description")


def repair_cost_per_km(scoped_repairs: DataFrame, unit_km: DataFrame, fleet: DataFrame) -> DataFrame:
    """Repair spend per 1,000 km driven in scope, per unit, beside its model's figure.

    ``unit_km`` holds each unit's scoped km. Units without distance have no
    rate; the model figure divides the model's total spend by its total km.
    """
    spend = scoped_repairs.groupBy("unit").agg(F.sum("amount").alias("spend"), F.count("*").alias("repairs"))
    u = assign_model(unit_km.join(spend, on="unit", how="left"), fleet)
    u = u.withColumn("spend", F.coalesce(F.col("spend"), F.lit(0.0))).withColumn(
        "repairs", F.coalesce(F.col("repairs"), F.lit(0)).cast("long")
    )
    per_model = u.groupBy("model").agg(F.sum("spend").alias("_ms"), F.sum("km").alias("_mk"))
    u = u.join(per_model, on="model", how="left")
    return u.select(
        "unit",
        "model",
        "km",
        "spend",
        "repairs",
        F.try_divide(F.col("spend") * 1000.0, F.col("km")).alias("cost_per_1000km"),
        F.try_divide(F.col("_ms") * 1000.0, F.col("_mk")).alias("model_cost_per_1000km"),
    )
