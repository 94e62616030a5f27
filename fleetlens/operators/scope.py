"""Analysis scope: which readings, events, loads and repairs a report looks at.

The default scope is the latest calendar year with readings, all its months,
every named brand and every unit. The scope's bounds are data-dependent, so
they are computed as a one-row DataFrame (a global aggregate, hence exactly
one row) and attached with a broadcast join; nothing is collected to the
Spark driver. An explicit year is applied as a literal range on ``ts`` so
that it can reach the scan of a month-partitioned readings table.

Other feeds are aligned to the scope through equi-joins: on unit against the
distinct scoped units, and on month against the list of scoped months. Both
lists are bounded by the fleet size and the calendar, whatever the volume of
readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start

# Model of units missing from the fleet list.
DEFAULT_MODEL = "HX-440"
# Country box of usable map coordinates (inclusive), in degrees.
MAP_BOX = {"lat": (-55.0, -21.0), "lon": (-74.0, -53.0)}


@dataclass(frozen=True)
class Scope:
    """Filter selection of a report.

    year: calendar year, or None for the latest year with readings.
    months: inclusive (first, last) month numbers, or None for the whole year.
    brands: brands to keep, or None for every non-NULL brand.
    units: units to keep, or None for every unit.
    """

    year: int | None = None
    months: tuple[int, int] | None = None
    brands: tuple[str, ...] | None = None
    units: tuple[str, ...] | None = None


def _period_bounds(year: Column, months: tuple[int, int] | None) -> tuple[Column, Column]:
    first, last = months if months else (1, 12)
    start = F.make_timestamp_ntz(year, F.lit(first), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.add_months(start.cast("date"), last - first + 1).cast("timestamp_ntz")
    return start, end


def scope_frame(telemetry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row: the scope's year, its [start, end) period and whether brands are tested.

    The brand test applies when the scope year has at least one named brand.
    """
    rows = telemetry.filter(F.col("ts").isNotNull())
    if scope.year is not None:
        lo = dt.datetime(scope.year, 1, 1)
        hi = dt.datetime(scope.year + 1, 1, 1)
        rows = rows.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    years = rows.groupBy(F.year("ts").alias("y")).agg(F.bool_or(F.col("brand").isNotNull()).alias("b"))
    latest = years.agg(F.max_by(F.struct("y", "b"), F.col("y")).alias("s"))
    year = F.col("s.y")
    start, end = _period_bounds(year, scope.months)
    return latest.select(
        year.alias("_year"),
        start.alias("_start"),
        end.alias("_end"),
        F.coalesce(F.col("s.b"), F.lit(False)).alias("_brand_test"),
    )


def in_period(ts: Column) -> Column:
    return (ts >= F.col("_start")) & (ts < F.col("_end"))


def with_frame(df: DataFrame, frame: DataFrame) -> DataFrame:
    """Attach the one-row scope frame to every row (broadcast of a single row)."""
    return df.crossJoin(F.broadcast(frame))


def in_scope(rows: DataFrame, scope: Scope, frame: DataFrame) -> DataFrame:
    """``rows`` with a ``ts``, unit and brand (readings or their monthly sums) that lie inside the scope.

    Rows stored by ``year`` are read from the folders of the scope's year alone. A year that is
    known only when the query runs reaches the scan through the join with the one-row frame.
    """
    rows = rows.filter(F.col("ts").isNotNull())
    if scope.year is not None:
        lo = dt.datetime(scope.year, 1, 1)
        hi = dt.datetime(scope.year + 1, 1, 1)
        rows = rows.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
        if "year" in rows.columns:
            rows = rows.filter(F.col("year") == scope.year)
    if scope.units is not None:
        rows = rows.filter(F.col("unit").isin(list(scope.units)))
    if scope.brands is not None:
        brand_ok = F.col("brand").isin(list(scope.brands))
    else:
        brand_ok = ~F.col("_brand_test") | F.col("brand").isNotNull()
    if scope.year is None and "year" in rows.columns:
        framed = rows.join(F.broadcast(frame.filter("_year > 0")), F.col("year") == F.col("_year"))
    else:
        framed = with_frame(rows, frame)
    return framed.filter(in_period(F.col("ts")) & brand_ok).drop(*frame.columns)


def scope_telemetry(telemetry: DataFrame, scope: Scope = Scope(), frame: DataFrame | None = None) -> DataFrame:
    """Readings inside the scope, with their month; rows with NULL ts go, repeats stay."""
    kept = in_scope(telemetry, scope, frame if frame is not None else scope_frame(telemetry, scope))
    return kept.select(
        "unit", "ts", month_start(F.col("ts")).alias("month"), "km", "litres", "l100", "brand", "company"
    )


def scoped_units(scoped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL units of the scoped readings (per scope key).

    ``scoped`` may be the readings or any summary of them keyed by unit and month.
    """
    return scoped.filter(F.col("unit").isNotNull()).select(*keys, "unit").distinct()


def scoped_months(scoped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every calendar month from the first to the last month present in the scoped readings."""
    keys = list(keys)
    bounds = scoped.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = F.explode(F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MONTH")))
    return bounds.select(*keys, months.alias("month"))


def align_speed_events(events: DataFrame, scoped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Events of scoped units within the months the scoped readings actually cover."""
    keys = list(keys)
    ev = events.withColumn("_month", month_start(F.col("ts")))
    months = scoped_months(scoped, keys).withColumnRenamed("month", "_month")
    # The calendar bounds the month list, so it is broadcast and no month becomes a hot key.
    # Month first: each calendar month maps to the few scopes that cover it,
    # then the (scope, unit) pairs keep only the scoped units.
    return (
        ev.join(F.broadcast(months), on="_month", how="inner")
        .join(scoped_units(scoped, keys), on=keys + ["unit"], how="inner")
        .drop("_month")
    )


def align_driving_scores(scores: DataFrame, scoped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Score rows whose month lies within the months covered by the scoped readings, any unit."""
    return scores.join(scoped_months(scoped, keys), on="month", how="inner")


def scope_loads(loads: DataFrame, trips: DataFrame, scoped: DataFrame, frame: DataFrame) -> DataFrame:
    """Monthly loads and trips of scoped units inside the scope period, tagged by source."""
    units = scoped_units(scoped)
    both = loads.select(
        F.lit("loads").alias("source"), "unit", "month", "tons", F.lit(None).cast("int").alias("loaded")
    ).unionByName(trips.select(F.lit("trips").alias("source"), "unit", "month", "tons", "loaded"))
    in_scope = with_frame(both.join(units, on="unit", how="left_semi"), frame)
    month_ts = F.col("month").cast("timestamp_ntz")
    return in_scope.filter(in_period(month_ts)).select("source", "unit", "month", "tons", "loaded")


def scope_repairs(repairs: DataFrame, telemetry: DataFrame, frame: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Repairs of the selected units, or of units of the selected brands in any reading.

    Dates narrow the result to the scope period only when at least one
    remaining repair is dated; otherwise every undated repair stays.
    """
    if scope.units is not None:
        kept = repairs.filter(F.col("unit").isin(list(scope.units)))
    else:
        brand_ok = F.col("brand").isin(list(scope.brands)) if scope.brands is not None else F.col("brand").isNotNull()
        branded = telemetry.filter(brand_ok & F.col("unit").isNotNull()).select("unit").distinct()
        kept = repairs.join(branded, on="unit", how="left_semi")
    any_dated = kept.agg(F.bool_or(F.col("ts").isNotNull()).alias("_dated"))
    flags = frame.crossJoin(any_dated)
    out = with_frame(kept, flags).filter(~F.coalesce(F.col("_dated"), F.lit(False)) | in_period(F.col("ts")))
    return out.select(*repairs.columns)


def geo_events(
    events: DataFrame,
    fleet: DataFrame,
    frame: DataFrame,
    min_excess: float = 0.0,
    box: dict[str, tuple[float, float]] | None = None,
    units: tuple[str, ...] | None = None,
    models: tuple[str, ...] | None = None,
) -> DataFrame:
    """Events of the scope period with usable coordinates inside the box (inclusive), with model.

    ``units`` and ``models`` optionally narrow the map to some units or models.
    """
    box = box or MAP_BOX
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box["lat"], box["lon"]
    boxed = events.filter(
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").between(lat_lo, lat_hi)
        & F.col("lon").between(lon_lo, lon_hi)
        & (F.col("excess") >= min_excess)
    )
    if units is not None:
        boxed = boxed.filter(F.col("unit").isin(list(units)))
    dated = with_frame(boxed, frame).filter(in_period(F.col("ts")))
    out = assign_model(dated, fleet)
    if models is not None:
        out = out.filter(F.col("model").isin(list(models)))
    return out.select("unit", "model", "ts", "speed", "excess", "lat", "lon", "place")


def detail_listing(df: DataFrame, columns: list[str], order: list[Column], limit: int | None = None) -> DataFrame:
    """Row-level drill-down: chosen columns numbered in ``order`` (distributed), optionally the first rows only."""
    from fleetlens.functions.ranking import number_with_copies

    numbered = number_with_copies(df.select(*columns), order, name="position")
    if limit is not None:
        numbered = numbered.filter(F.col("position") <= limit)
    return numbered.select("position", *columns)


def grade_events(geo: DataFrame) -> DataFrame:
    """Grade each mapped event by its excess; the excess is also its heat weight."""
    grade = F.when(F.col("excess") >= 15, "severe").when(F.col("excess") >= 7, "medium").otherwise("light")
    return geo.select("unit", "ts", "lat", "lon", "excess", grade.alias("grade"), F.col("excess").alias("weight"))


def assign_model(df: DataFrame, fleet: DataFrame, default: str = DEFAULT_MODEL) -> DataFrame:
    """Add the unit's model from the fleet list; unlisted units take the default model.

    The fleet list is unique on unit and small; Spark broadcasts it when its
    size statistics allow and falls back to a shuffle join otherwise.
    """
    return df.join(fleet.select("unit", F.col("model").alias("_fleet_model")), on="unit", how="left").withColumn(
        "model", F.coalesce(F.col("_fleet_model"), F.lit(default))
    ).drop("_fleet_model")


def fleet_models(fleet: DataFrame, default: str = DEFAULT_MODEL) -> DataFrame:
    """Every model of the fleet list, plus the default model."""
    return fleet.select("model").union(fleet.sparkSession.range(1).select(F.lit(default).alias("model"))).distinct()


def scope_facets(telemetry: DataFrame, geo: DataFrame, frame: DataFrame) -> DataFrame:
    """Values still selectable at each filter level, as (facet, value) text pairs."""
    dated = telemetry.filter(F.col("ts").isNotNull())
    years = dated.select(F.lit("year").alias("facet"), F.year("ts").cast("string").alias("value"))
    in_year = with_frame(dated, frame).filter(F.year("ts") == F.col("_year"))
    months = in_year.select(F.lit("month").alias("facet"), F.month("ts").cast("string").alias("value"))
    brands = in_year.filter(F.col("brand").isNotNull()).select(F.lit("brand").alias("facet"), F.col("brand").alias("value"))
    units = in_year.filter(F.col("unit").isNotNull()).select(F.lit("unit").alias("facet"), F.col("unit").alias("value"))
    geo_units = geo.select(F.lit("geo_unit").alias("facet"), F.col("unit").alias("value"))
    geo_models = geo.select(F.lit("geo_model").alias("facet"), F.col("model").alias("value"))
    top = geo.agg(F.max("excess").alias("m")).filter(F.col("m").isNotNull())
    top = top.select(F.lit("geo_max_excess").alias("facet"), F.format_string("%.1f", F.col("m")).alias("value"))
    parts = [years, months, brands, units, geo_units, geo_models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().unionByName(top)
