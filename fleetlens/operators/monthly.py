"""Readings summed by unit, month and brand, and the reports that need nothing finer.

The sums can be added again, so those of single files make up those of the whole table. Their
number depends on the fleet and the calendar, not on how often trackers report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start, whole_days
from fleetlens.functions.numeric import ratio_l100

_SUMS = ("n_rows", "litres", "km", "litres_moving", "km_moving", "litres_pos", "km_pos", "l100_sum", "n_pos")


def month_sums(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sums of cleaned readings by unit, month and brand (each may be NULL) and ``keys``.

    ``*_moving`` take readings with km above 0, ``*_pos`` those with l100 above 0; ``ts`` and
    ``last_ts`` are the first and last reading. The sum of l100 is exact, so means do not
    depend on how readings were grouped.
    """
    moving, positive = F.col("km") > 0, F.col("l100") > 0
    return readings.groupBy(*keys, "unit", month_start(F.col("ts")).alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("litres").alias("litres"), F.sum("km").alias("km"),
        F.sum(F.when(moving, F.col("litres"))).alias("litres_moving"), F.sum(F.when(moving, F.col("km"))).alias("km_moving"),
        F.sum(F.when(positive, F.col("litres"))).alias("litres_pos"), F.sum(F.when(positive, F.col("km"))).alias("km_pos"),
        F.sum(F.when(positive, F.col("l100").cast("decimal(28,9)"))).alias("l100_sum"), F.count_if(positive).alias("n_pos"),
        F.min("ts").alias("ts"), F.max("ts").alias("last_ts"),
    )


def merged_months(parts: DataFrame) -> DataFrame:
    """One row for each unit, month and brand from the sums of several files."""
    sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in _SUMS]
    return parts.groupBy("unit", "month", "brand").agg(*sums, F.min("ts").alias("ts"), F.max("last_ts").alias("last_ts"))


def history_rows(months: DataFrame) -> DataFrame:
    """The sums of moving readings as if they were readings, for the monthly training series."""
    return months.select("unit", "ts", "brand", F.col("km_moving").alias("km"), F.col("litres_moving").alias("litres"))


def dashboard_cube(months: DataFrame) -> DataFrame:
    """Headline figures of every year, month range and brand (NULL: all brands).

    A range runs between two months of one year that both have readings. All brands means
    every named brand, or the readings without one where the range has no other.

    Units active in several months count once. For that, a unit's active months in a year become
    the bits of one number; units with equal numbers are counted together, and a range adds up the
    counts of the numbers that share a month with it. So no list of units is built for a range,
    and the largest table has one row per year, brand, and set of months that occurs.
    """
    dated = months.where("month IS NOT NULL").withColumns({"year": F.year("month"), "_bit": F.expr("shiftleft(1, month(month) - 1)")})
    # Every reading counts for its own brand, and for all: under _named whether it has one.
    level = F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col("brand")), F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("brand"))))
    rows = dated.withColumns({"_named": F.col("brand").isNotNull(), "_level": level}).where("_level.all OR _named")
    keys = ["year", F.col("_level.all").alias("_all"), F.col("_level.brand").alias("_brand"), "_named"]
    present = rows.select("year", "month", "_bit").distinct()

    last = present.select("year", F.col("month").alias("to_month"), F.col("_bit").alias("_to"))
    ranges = present.withColumnRenamed("month", "from_month").join(last, "year").where("from_month <= to_month")
    ranges = ranges.select("year", "from_month", "to_month", (2 * F.col("_to") - F.col("_bit")).alias("_months"))

    by_month = rows.groupBy(*keys, "month").agg(
        F.sum("litres").alias("litres"), F.sum("km").alias("km"), F.min("ts").alias("ts"), F.max("last_ts").alias("last_ts")
    )
    figures = ranges.join(by_month, "year").where("month BETWEEN from_month AND to_month")
    scope = ["year", "from_month", "to_month", "_all", "_brand", "_named"]
    figures = figures.groupBy(*scope).agg(
        F.sum("litres").alias("litres"), F.sum("km").alias("km"), (whole_days(F.min("ts"), F.max("last_ts")) + 1).cast("long").alias("days")
    )
    active = rows.where("unit IS NOT NULL").groupBy(*keys, "unit").agg(F.bit_or("_bit").alias("_active"))
    active = active.groupBy("year", "_all", "_brand", "_named", "_active").agg(F.count(F.lit(1)).alias("n"))
    units = ranges.join(active, "year").where("(_active & _months) != 0").groupBy(*scope).agg(F.sum("n").alias("units"))

    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"u.{c}")) for c in scope]
    out = figures.alias("f").join(units.alias("u"), same, "left").select("f.*", F.coalesce("u.units", F.lit(0)).cast("long").alias("units"))
    any_named = out.where("_all AND _named").select("from_month", "to_month", F.lit(True).alias("_has_named"))
    out = out.join(any_named, ["from_month", "to_month"], "left").where("NOT _all OR _named OR _has_named IS NULL")
    return out.select(
        "year", "from_month", "to_month", F.col("_brand").alias("brand"), "litres", "km",
        F.coalesce(ratio_l100(F.col("litres"), F.col("km")), F.lit(0.0)).alias("l100"), "units", "days",
    )
