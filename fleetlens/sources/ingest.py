"""Cleaning jobs: raw feeds in, typed fleet tables out.

Each job is a row-wise ``select`` and ``filter`` over its feed (plus one
keyed aggregation for monthly loads), contains no action, and can therefore
also be applied to a streaming DataFrame. Repeated rows are never removed:
the fleet's totals count them, as the feeds are exported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import dates as D
from fleetlens.functions import text as X
from fleetlens.functions.numeric import round_even
from fleetlens.functions.rows import keep_rows
from fleetlens.sources.feeds import positional

# Companies whose readings belong to the fleet (matched in upper case, as substrings).
OPERATING_COMPANIES = ("NORTEVIA", "TRANSCAL")
# Speed limit in km/h; events strictly above it are speeding.
SPEED_LIMIT = 88.0
# Trip status of a finished route sheet.
DONE_STATUS = "FINALIZADA"
# Fuel grade whose purchase price is the fleet's diesel price, and the cut-off day.
PRICE_FUEL_TYPE = "G3"
PRICE_AS_OF = dt.date(2025, 12, 15)

SPEED_COLUMNS = ("unit", "ts", "speed", "excess", "lat", "lon", "place", "kind", "vendor_grade")


def company_filter(company, companies: Sequence[str] = OPERATING_COMPANIES):
    up = F.upper(company)
    cond = F.lit(False)
    for name in companies:
        cond = cond | up.contains(name.upper())
    return F.coalesce(cond, F.lit(False))


def clean_telemetry(raw: DataFrame, companies: Sequence[str] = OPERATING_COMPANIES, keep: Sequence[str] = ()) -> DataFrame:
    """Typed fuel readings of the operating companies.

    unit is the cleaned plate; ts the reading time (day-first or ISO, else
    NULL, which never drops a row); km, litres and l100 use the export's
    number rule, where anything unreadable is 0. When the export has no
    l100 column it is derived from litres and km (NULL at zero km); without a
    company column every row stays. ``keep`` carries extra raw columns through
    (such as the export time).

    Normalised texts are computed in a first projection and parsed in the
    next, so each text function runs once per row.
    """
    has_l100 = "l100" in raw.columns
    if "company" in raw.columns:
        raw = raw.filter(company_filter(F.col("company"), companies))
    staged = raw.select(
        "plate",
        "reading_date",
        X.export_number_text(F.col("distance")).alias("_km"),
        X.export_number_text(F.col("litres")).alias("_litres"),
        (X.export_number_text(F.col("l100")) if has_l100 else F.lit(None).cast("string")).alias("_l100"),
        *[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in ("brand", "company")],
        *keep,
    )
    staged = D.with_timestamp(staged, "reading_date", "ts", D.TELEMETRY_LAYOUTS)
    km = X.decimal_or_zero(F.col("_km"))
    litres = X.decimal_or_zero(F.col("_litres"))
    l100 = X.decimal_or_zero(F.col("_l100")) if has_l100 else round_even(F.try_divide(litres, km) * 100.0, 2)
    return staged.select(
        X.plate_key(F.col("plate")).alias("unit"),
        "ts",
        km.alias("km"),
        litres.alias("litres"),
        l100.alias("l100"),
        "brand",
        "company",
        *keep,
    )


def parse_speed_alerts(raw: DataFrame) -> DataFrame:
    """Every speed alert typed, before any row is dropped; coordinates repaired.

    A latitude beyond 90 degrees or a longitude beyond 180 lost its decimal
    point in the export and is divided by 100, once.
    """
    staged = raw.select(
        "unit",
        "event_time",
        X.comma_aware_text(F.col("speed")).alias("_speed"),
        X.comma_aware_text(F.col("latitude")).alias("_lat"),
        X.comma_aware_text(F.col("longitude")).alias("_lon"),
        "location",
        "event_type",
        "severity",
    )
    staged = D.with_timestamp(staged, "event_time", "ts", D.SPEED_LAYOUTS)
    staged = staged.select(
        "unit",
        "ts",
        X.decimal_or_null(F.col("_speed")).alias("speed"),
        X.decimal_or_null(F.col("_lat")).alias("_lat"),
        X.decimal_or_null(F.col("_lon")).alias("_lon"),
        "location",
        "event_type",
        "severity",
    )
    lat, lon = F.col("_lat"), F.col("_lon")
    return staged.select(
        X.plate_key(F.col("unit")).alias("unit"),
        "ts",
        "speed",
        F.when(F.abs(lat) > 90, lat / 100.0).otherwise(lat).alias("lat"),
        F.when(F.abs(lon) > 180, lon / 100.0).otherwise(lon).alias("lon"),
        F.col("location").alias("place"),
        F.col("event_type").alias("kind"),
        F.col("severity").alias("vendor_grade"),
    )


def speeding_events(parsed: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Events with a unit and a time whose speed is strictly over the limit, with their excess."""
    kept = keep_rows(parsed, lambda c: c("unit").isNotNull() & c("ts").isNotNull() & (c("speed") > limit))
    return kept.withColumn("excess", round_even(F.col("speed") - F.lit(limit), 1)).select(*SPEED_COLUMNS)


def clean_speed_events(raw: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Speeding events table from the raw vendor feed."""
    return speeding_events(parse_speed_alerts(raw), limit)


def with_status(raw: DataFrame, done_status: str = DONE_STATUS) -> DataFrame:
    """Trips of an export without a status column count as finished."""
    return raw if "status" in raw.columns else raw.withColumn("status", F.lit(done_status))


def _done_and_dated(raw: DataFrame, done_status: str) -> DataFrame:
    done = with_status(raw, done_status).filter(F.upper(F.col("status")) == done_status)
    dated = D.with_timestamp(done, "trip_date", "_ts", D.TRIP_LAYOUTS)
    return keep_rows(dated, lambda c: c("_ts").isNotNull())


def clean_trips(raw: DataFrame, done_status: str = DONE_STATUS) -> DataFrame:
    """One row per finished, dated trip: first listed plate, month, tons and a loaded flag.

    The status must equal the done status after upper-casing only, so a
    padded status does not count as finished. Without a status column every
    dated trip stays.
    """
    tons = X.plain_number_or_zero(F.col("delivered_kg")) / 1000.0
    return _done_and_dated(raw, done_status).select(
        X.plate_key(F.substring_index(F.col("units"), ",", 1)).alias("unit"),
        D.month_start(F.col("_ts")).alias("month"),
        tons.alias("tons"),
        F.when(tons > 0, 1).otherwise(0).cast("int").alias("loaded"),
    )


def attribute_loads(raw: DataFrame, known_units: DataFrame, done_status: str = DONE_STATUS) -> DataFrame:
    """Monthly delivered tons per tractor.

    A route sheet lists tractor and trailer plates in either order. The load
    goes to the first listed plate that is a known unit (one that reports
    fuel readings), else to the first listed plate, else to ''.

    Trips are first summed per (plate cell, month); the plate choice is made
    once per distinct cell, so the per-trip data is never exploded or joined
    to the unit list.
    """
    trips = _done_and_dated(raw, done_status).withColumn("_kg", X.plain_number_or_zero(F.col("delivered_kg")))
    trips = keep_rows(trips, lambda c: c("_kg") > 0).select(
        F.coalesce(F.col("units"), F.lit("")).alias("cell"),
        D.month_start(F.col("_ts")).alias("month"),
        (F.col("_kg") / 1000.0).alias("tons"),
    )
    per_cell = trips.groupBy("cell", "month").agg(F.sum("tons").alias("tons"))
    cells = per_cell.select("cell").distinct()
    items = cells.select("cell", F.posexplode(F.split(F.col("cell"), ",")).alias("pos", "item"))
    items = items.filter(X.strip(F.col("item")) != "").withColumn("item", X.plate_chars(F.col("item")))
    known = known_units.select(F.col("unit").alias("item")).filter(F.col("item").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    choice = (
        items.join(known, on="item", how="left")
        .groupBy("cell")
        .agg(F.min_by("item", F.struct(F.col("_known").isNull(), F.col("pos"))).alias("unit"))
    )
    return (
        per_cell.join(choice, on="cell", how="left")
        .withColumn("unit", F.coalesce(F.col("unit"), F.lit("")))
        .groupBy("unit", "month")
        .agg(F.sum("tons").alias("tons"))
    )


def parse_score_sheets(raw: DataFrame) -> DataFrame:
    """Every score-sheet row typed, before validity filtering."""
    month = D.parse_timestamp(F.col("month"), D.SCORE_MONTH_LAYOUTS)
    return raw.select(
        X.plate_key(F.col("plate")).alias("unit"),
        D.month_start(month).alias("month"),
        X.score_number(F.col("general_score")).alias("score"),
        F.col("sheet").alias("model"),
    )


def valid_score(df: DataFrame) -> DataFrame:
    """Score rows with a month, a score and a plate longer than 2 characters."""
    return keep_rows(df, lambda c: c("month").isNotNull() & c("score").isNotNull() & (F.length(c("unit")) > 2))


def clean_driving_scores(raw: DataFrame) -> DataFrame:
    """Driving scores of every model's sheet, appended: valid month, score and plate."""
    return valid_score(parse_score_sheets(raw))


def clean_repairs(raw: DataFrame) -> DataFrame:
    """Typed repairs with a plate and a positive amount; undated repairs stay."""
    ts = D.parse_timestamp(F.col("repair_date"), D.REPAIR_LAYOUTS)
    typed = raw.select(
        F.col("order_id"),
        X.plate_key(F.col("plate")).alias("unit"),
        X.money(F.col("amount")).alias("amount"),
        ts.alias("ts"),
        D.month_start(ts).alias("month"),
        F.col("detail").alias("description"),
    )
    return keep_rows(typed, lambda c: (F.length(c("unit")) > 2) & (c("amount") > 0))


def clean_fuel_purchases(raw: DataFrame, fuel_type: str = PRICE_FUEL_TYPE, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Dated, priced purchases of one fuel grade up to midnight starting ``as_of``.

    The card log is read by position: column 0 is the date, 5 the fuel type
    and 8 the unit price.
    """
    by_pos = positional(raw, {0: "_date", 5: "_type", 8: "_price"}, minimum=9)
    cutoff = dt.datetime.combine(as_of, dt.time())
    typed = by_pos.select(
        D.parse_timestamp(F.col("_date"), D.FUEL_LAYOUTS).alias("ts"),
        F.upper(X.strip(F.col("_type"))).alias("fuel_type"),
        X.money(F.col("_price")).alias("amount"),
    )
    return keep_rows(
        typed,
        lambda c: (c("fuel_type") == fuel_type.upper())
        & c("ts").isNotNull()
        & (c("ts") <= F.lit(cutoff).cast("timestamp_ntz"))
        & (c("amount") > 0),
    )


def fuel_price(purchases: DataFrame, fallback: float = 2300.0) -> DataFrame:
    """Current price per litre: mean purchase amount in the latest month; always one row.

    With no purchases the fallback price is used, with origin 'fallback'.
    """
    monthly = purchases.groupBy(D.month_start(F.col("ts")).alias("month")).agg(
        F.avg("amount").alias("price"), F.count("*").alias("n_rows")
    )
    latest = monthly.agg(F.max_by(F.struct("price", "n_rows", "month"), F.col("month")).alias("m"))
    return latest.select(
        F.coalesce(F.col("m.price"), F.lit(float(fallback))).alias("price"),
        F.col("m.month").alias("month"),
        F.coalesce(F.col("m.n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.when(F.col("m.month").isNull(), F.lit("fallback")).otherwise(F.lit("purchases")).alias("origin"),
    )


def clean_fleet(raw: DataFrame) -> DataFrame:
    """Fleet list keyed by plate, as ``unit`` and ``model``."""
    return raw.select(F.col("plate").alias("unit"), F.col("model"))


def detect_speed_column(
    raw: DataFrame,
    known: Sequence[str] = ("unit", "event_time", "latitude", "longitude", "location", "event_type", "severity"),
    lo: float = 50.0,
    hi: float = 200.0,
    share: float = 0.5,
) -> DataFrame:
    """Profile every column not claimed by a known header as a possible speed column.

    One aggregate pass counts, per candidate, the values that parse as
    numbers and those within [lo, hi]. The first candidate in table order
    whose in-range share is strictly above ``share`` is chosen.
    """
    candidates = [c for c in raw.columns if c not in set(known)]
    aggs = []
    for i, c in enumerate(candidates):
        v = X.number_comma_aware(raw[f"`{c}`"].cast("string"))
        aggs += [F.count(v).alias(f"p_{i}"), F.count_if(v.between(lo, hi)).alias(f"r_{i}")]
    counts = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c).alias("column"),
                    F.col(f"p_{i}").alias("parsed"),
                    F.col(f"r_{i}").alias("in_range"),
                )
                for i, c in enumerate(candidates)
            ]
        )
    )
    out = counts.select(rows.alias("c")).select("c.*")
    out = out.withColumn("share", F.try_divide(F.col("in_range").cast("double"), F.col("parsed").cast("double")))
    passing = F.coalesce(F.col("share") > share, F.lit(False))
    # One row per candidate column: an unpartitioned window is bounded by the column count.
    first = F.min(F.when(passing, F.col("pos"))).over(Window.partitionBy())
    return out.select(
        "column",
        F.col("parsed").cast("long").alias("parsed"),
        F.col("in_range").cast("long").alias("in_range"),
        "share",
        F.coalesce(F.col("pos") == first, F.lit(False)).alias("chosen"),
    )


def clean_unlabelled_alerts(raw: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Speeding events of a feed whose speed column has an unknown header.

    The values decide which column holds speeds (``detect_speed_column``, one
    pass over the feed whose result is a row per column). Without such a column
    there are no events.
    """
    chosen = detect_speed_column(raw).filter("chosen").first()
    speed = raw[f"`{chosen['column']}`"].cast("string") if chosen else F.lit(None).cast("string")
    known = ("unit", "event_time", "latitude", "longitude", "location", "event_type", "severity")
    return clean_speed_events(raw.select(*known, speed.alias("speed")), limit)
