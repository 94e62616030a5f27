"""Where the fuel goes: purchases against use, and the fuel cost of repairs, speeding and change.

Readings are reduced to (unit, day) or (unit, month) before they are joined, so
a busy unit's readings are summed where they are read, and every join and
window after that works on rows bounded by units times calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import dates as D
from fleetlens.functions import text as X
from fleetlens.functions.dates import month_start
from fleetlens.functions.numeric import exact_sum, per_100
from fleetlens.functions.rows import keep_rows

# Fuel grades that are diesel.
DIESEL_GRADES = ("G2", "G3")
# Calendar days compared on each side of a repair.
REPAIR_WINDOW_DAYS = 30


def diesel_purchases(card_log: DataFrame, grades: tuple[str, ...] = DIESEL_GRADES) -> DataFrame:
    """Every diesel purchase of the card log, typed, each receipt once; ``usable`` ones have a date and a volume."""
    diesel = card_log.filter(F.upper(X.strip(F.col("fuel_type"))).isin(*grades))
    typed = diesel.select(
        "receipt_id",
        X.plate_key(F.col("plate")).alias("unit"),
        D.parse_timestamp(F.col("purchase_date"), D.FUEL_LAYOUTS).alias("ts"),
        X.money(F.col("volume")).alias("litres"),
        X.money(F.col("total")).alias("total"),
        "purchase_date",
        "volume",
    )
    usable = F.coalesce(F.col("ts").isNotNull() & (F.col("litres") > 0), F.lit(False))
    typed = typed.withColumn("usable", usable)
    # A receipt with a usable and an unusable row counts by its usable one.
    best = F.struct(~F.col("usable"), *[F.col(c) for c in ("ts", "unit", "litres", "total", "purchase_date", "volume")])
    row = F.struct(*[F.col(c) for c in typed.columns])
    return typed.groupBy("receipt_id").agg(F.min_by(row, best).alias("_row")).select("_row.*")


def fuel_reconciliation(purchases: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Diesel bought and burned per unit and month, with the gap and its running total.

    Rows without a plate form a unit of their own, NULL, so both totals stay whole.
    """
    zero = F.lit(0.0)
    bought = purchases.filter("usable").select(
        "unit", month_start(F.col("ts")).alias("month"), F.col("litres").alias("bought"), F.coalesce("total", zero).alias("spent"), zero.alias("burned")
    )
    burned = telemetry.filter(F.col("ts").isNotNull()).select(
        "unit", month_start(F.col("ts")).alias("month"), zero.alias("bought"), zero.alias("spent"), F.col("litres").alias("burned")
    )
    totals = bought.unionByName(burned).groupBy("unit", "month").agg(*[exact_sum(F.col(c)).alias(c) for c in ("bought", "spent", "burned")])
    so_far = Window.partitionBy("unit").orderBy("month")
    gap = F.col("bought") - F.col("burned")
    return totals.withColumn("gap", gap).withColumn("running_gap", F.sum("gap").over(so_far))


def daily_use(telemetry: DataFrame, *more: Column) -> DataFrame:
    """Distance and litres per unit and calendar day, for readings with both; ``more`` adds aggregates."""
    known = telemetry.filter(F.col("unit").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy("unit", F.col("ts").cast("date").alias("day")).agg(
        exact_sum(F.col("km")).alias("km"), exact_sum(F.col("litres")).alias("litres"), *more
    )


def repair_fuel_effect(repairs: DataFrame, telemetry: DataFrame, days: int = REPAIR_WINDOW_DAYS) -> DataFrame:
    """Consumption of each repaired unit in the days before and after the repair.

    Time is cut into periods of ``days`` days. A repair meets the daily totals of
    its own period and the two beside it by equality, so no range join is needed
    and no list of single days is built. Both sides grow with the fleet: the join
    sorts them, since sent whole to every task they would fill the driver first.
    """
    dated = repairs.filter(F.col("ts").isNotNull()).select("order_id", "unit", F.col("ts").cast("date").alias("repaired_on"), "amount")
    once = dated.groupBy("order_id").agg(F.min(F.struct("repaired_on", "unit", "amount")).alias("r")).select("order_id", "r.*")
    own = F.floor(F.unix_date("repaired_on") / days)
    near = once.select("unit", "repaired_on").distinct().withColumn("period", F.explode(F.sequence(own - 1, own + 1)))
    daily = daily_use(telemetry).withColumn("period", F.floor(F.unix_date("day") / days))
    offset = F.date_diff("day", "repaired_on")
    before, after = offset.between(-days, -1), offset.between(1, days)
    effect = near.join(daily.hint("merge"), ["unit", "period"]).filter(before | after).groupBy("unit", "repaired_on").agg(
        *[F.sum(F.when(side, F.col(c)).otherwise(0.0)).alias(f"{name}_{c}") for name, side in (("before", before), ("after", after)) for c in ("km", "litres")]
    )
    b, a = per_100(F.col("before_litres"), F.col("before_km")), per_100(F.col("after_litres"), F.col("after_km"))
    return once.join(effect, ["unit", "repaired_on"], "left").select(
        "order_id",
        "unit",
        "repaired_on",
        "amount",
        F.coalesce("before_km", F.lit(0.0)).alias("before_km"),
        b.alias("before_l100"),
        F.coalesce("after_km", F.lit(0.0)).alias("after_km"),
        a.alias("after_l100"),
        (a - b).alias("change"),
    )


def speeding_fuel_cost(events: DataFrame, telemetry: DataFrame, price: DataFrame) -> DataFrame:
    """Extra fuel of each unit's days with speeding events, against its own other days.

    Events are added to the readings as rows without distance or litres, so one grouping by
    unit and day also tells which days had events, and no day is sorted for a join.
    """
    reading, event, none = 1, 2, F.lit(None).cast("double")
    readings = telemetry.select("unit", "ts", "km", "litres", F.lit(reading).alias("_kind"))
    marks = events.select("unit", "ts", none.alias("km"), none.alias("litres"), F.lit(event).alias("_kind"))
    days = daily_use(readings.unionByName(marks), F.bit_or("_kind").alias("_kinds"))
    fast = F.col("_kinds") == reading + event
    sides = days.filter(F.col("_kinds") != event).groupBy("unit").agg(
        F.count_if(fast).alias("speeding_days"),
        F.count_if(~fast).alias("other_days"),
        F.sum(F.when(fast, F.col("km"))).alias("speeding_km"),
        F.sum(F.when(fast, F.col("litres"))).alias("_speeding_litres"),
        F.sum(F.when(~fast, F.col("km"))).alias("_other_km"),
        F.sum(F.when(~fast, F.col("litres"))).alias("_other_litres"),
    )
    both = sides.filter((F.col("speeding_km") > 0) & (F.col("_other_km") > 0))
    rated = both.withColumn("speeding_l100", per_100(F.col("_speeding_litres"), F.col("speeding_km"))).withColumn(
        "other_l100", per_100(F.col("_other_litres"), F.col("_other_km"))
    )
    extra = (F.col("speeding_l100") - F.col("other_l100")) * F.col("speeding_km") / 100.0
    return rated.withColumn("extra_litres", extra).crossJoin(F.broadcast(price.select("price"))).select(
        "unit", "speeding_days", "other_days", "speeding_km", "speeding_l100", "other_l100", "extra_litres",
        (F.col("extra_litres") * F.col("price")).alias("extra_cost"),
    )


def yearly_fuel_change(telemetry: DataFrame) -> DataFrame:
    """Litres each unit used more or less than a year earlier, and what explains the change.

    Only calendar months in which the fleet reports in both years count.
    ``change`` is the sum of the effects of distance, of consumption, and of
    units that drove in one of the years only.
    """
    dated = telemetry.filter(F.col("ts").isNotNull())
    monthly = dated.groupBy("unit", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        exact_sum(F.col("km")).alias("km"), exact_sum(F.col("litres")).alias("litres")
    )
    # One row: the latest year and the calendar months present in it and in the year before.
    present = monthly.groupBy("year").agg(F.collect_set("month").alias("months"))
    years = present.agg(F.max("year").alias("_now"), F.map_from_entries(F.collect_list(F.struct("year", "months"))).alias("_months"))
    common = F.array_intersect(F.try_element_at("_months", F.col("_now")), F.try_element_at("_months", F.col("_now") - 1))
    frame = years.select("_now", common.alias("_common"))
    now, before = F.col("year") == F.col("_now"), F.col("year") == F.col("_now") - 1
    rows = monthly.crossJoin(F.broadcast(frame)).filter((now | before) & F.array_contains("_common", F.col("month")))
    u = rows.groupBy("unit").agg(
        *[F.sum(F.when(side, F.col(c)).otherwise(0.0)).alias(f"{c}_{name}") for c in ("km", "litres") for name, side in (("before", before), ("now", now))]
    )
    change = F.col("litres_now") - F.col("litres_before")
    both = (F.col("km_before") > 0) & (F.col("km_now") > 0)
    rate = F.try_divide(F.col("litres_before"), F.col("km_before"))
    return u.select(
        "unit", "km_before", "km_now", "litres_before", "litres_now",
        change.alias("change"),
        F.when(both, (F.col("km_now") - F.col("km_before")) * rate).otherwise(0.0).alias("distance_effect"),
        F.when(both, F.col("litres_now") - F.col("km_now") * rate).otherwise(0.0).alias("consumption_effect"),
        F.when(both, 0.0).otherwise(change).alias("fleet_effect"),
    )
