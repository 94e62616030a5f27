"""Data-quality reports: feed health, row funnels, key audits, late and repeated rows.

Each report is a single aggregate pass per feed (``count_if`` for every
stage at once) followed by a ``unionByName`` of the small per-feed results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start, whole_days
from fleetlens.functions.text import code_points, plate_key
from fleetlens.operators.scope import in_period, with_frame


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stages(df: DataFrame, feed: str, sheet: Column | str, stages: Mapping[str, Column]) -> DataFrame:
    """Count rows meeting each stage condition in one pass; returns (feed, sheet, stage, n_rows)."""
    aggs = [F.count_if(cond).alias(f"s{i}") for i, cond in enumerate(stages.values())]
    if isinstance(sheet, str):
        counts = df.groupBy(F.col(sheet).alias("sheet")).agg(*aggs)
    else:
        # A global aggregate, so an empty feed still reports its zero counts.
        counts = df.agg(*aggs).withColumn("sheet", sheet)
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), F.col(f"s{i}").alias("n")) for i, name in enumerate(stages)]))
    return counts.select(F.lit(feed).alias("feed"), "sheet", pairs.alias("p")).select(
        "feed", "sheet", F.col("p.stage").alias("stage"), F.col("p.n").cast("long").alias("n_rows")
    )


def ingest_funnel(
    telemetry_raw: DataFrame,
    telemetry: DataFrame,
    speed_parsed: DataFrame,
    limit: float,
    scores_parsed: DataFrame,
    repairs_raw: DataFrame,
    repairs: DataFrame,
    fuel_raw: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Rows read, valid and kept per feed and score sheet."""
    true = F.lit(True)
    speed_kept = F.col("unit").isNotNull() & F.col("ts").isNotNull() & (F.col("speed") > limit)
    parts = [
        _stages(telemetry_raw, "telemetry", F.lit(""), {"raw": true}),
        _stages(telemetry, "telemetry", F.lit(""), {"kept": true}),
        _stages(
            speed_parsed,
            "speed",
            F.lit(""),
            {
                "raw": true,
                "valid_date": F.col("ts").isNotNull(),
                "valid_speed": F.col("speed").isNotNull(),
                "lat_in_range": F.col("lat").between(-90, 90),
                "over_limit": F.col("speed") > limit,
                "kept": speed_kept,
            },
        ),
        _stages(
            scores_parsed,
            "scores",
            "model",
            {
                "raw": true,
                "valid_month": F.col("month").isNotNull(),
                "valid_unit": F.length(F.col("unit")) > 2,
                "valid_score": F.col("score").isNotNull(),
                "kept": F.col("month").isNotNull() & F.col("score").isNotNull() & (F.length(F.col("unit")) > 2),
            },
        ),
        _stages(repairs_raw, "repairs", F.lit(""), {"raw": true}),
        _stages(repairs, "repairs", F.lit(""), {"kept": true}),
        _stages(fuel_raw, "fuel", F.lit(""), {"raw": true}),
        _stages(purchases, "fuel", F.lit(""), {"kept": true}),
    ]
    return _union(parts)


def _profile(df: DataFrame, feed: str, unit: bool, ts: str | None, coords: bool = False, total: str | None = None) -> DataFrame:
    t = F.col(ts).cast("timestamp_ntz") if ts else F.lit(None).cast("timestamp_ntz")
    return df.agg(
        F.lit(feed).alias("feed"),
        (F.count("*") > 0).alias("non_empty"),
        F.count("*").cast("long").alias("n_rows"),
        (F.count_distinct("unit") if unit else F.lit(None)).cast("long").alias("units"),
        F.min(t).alias("first_ts"),
        F.max(t).alias("last_ts"),
        (F.coalesce(F.bool_or(F.col("lat").isNotNull()), F.lit(False)) if coords else F.lit(None).cast("boolean")).alias(
            "has_coords"
        ),
        (F.sum(total) if total else F.lit(None)).cast("double").alias("total"),
    )


def source_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One health row per cleaned table, keyed by the job that writes it."""
    parts = [
        _profile(tables["ingest_telemetry"], "ingest_telemetry", True, "ts"),
        _profile(tables["ingest_speed_events"], "ingest_speed_events", True, "ts", coords=True),
        _profile(tables["ingest_trips"], "ingest_trips", True, "month", total="tons"),
        _profile(tables["ingest_loads"], "ingest_loads", True, "month", total="tons"),
        _profile(tables["ingest_driving_scores"], "ingest_driving_scores", True, "month"),
        _profile(tables["ingest_repairs"], "ingest_repairs", True, "ts", total="amount"),
        _profile(tables["ingest_fuel_purchases"], "ingest_fuel_purchases", False, "ts"),
    ]
    return _union(parts)


def key_audit(raw_keys: Mapping[str, DataFrame], fleet: DataFrame, prefixes: tuple[str, ...] | None = None) -> DataFrame:
    """Every distinct raw plate spelling per feed beside its cleaned key and code points.

    ``raw_keys`` maps a feed name to a one-column DataFrame of raw plates.
    Spellings are counted per feed first, so each is described once.
    ``prefixes`` keeps only spellings whose cleaned key starts with one of them.
    """
    parts = [df.select(F.lit(feed).alias("feed"), df.columns[0]).toDF("feed", "raw") for feed, df in raw_keys.items()]
    spellings = _union(parts).filter(F.col("raw").isNotNull()).groupBy("feed", "raw").agg(F.count("*").alias("n_rows"))
    if prefixes:
        key = plate_key(F.col("raw"))
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | key.startswith(p)
        spellings = spellings.filter(cond)
    plates = fleet.select(F.col("unit").alias("key"), F.lit(True).alias("in_fleet")).distinct()
    out = spellings.withColumn("key", plate_key(F.col("raw"))).join(plates, on="key", how="left")
    return out.select(
        "feed",
        "raw",
        "key",
        F.length("raw").cast("int").alias("raw_length"),
        code_points(F.col("raw")).alias("code_points"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.col("in_fleet"), F.lit(False)).alias("in_fleet"),
    )


def key_coverage(fleet: DataFrame, telemetry: DataFrame, scores: DataFrame) -> DataFrame:
    """For each listed unit: seen in readings, in driving scores, in both."""
    t = telemetry.filter(F.col("unit").isNotNull()).select("unit").distinct().withColumn("_t", F.lit(True))
    s = scores.filter(F.col("unit").isNotNull()).select("unit").distinct().withColumn("_s", F.lit(True))
    j = fleet.select("unit").join(t, on="unit", how="left").join(s, on="unit", how="left")
    in_t = F.coalesce(F.col("_t"), F.lit(False))
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    return j.select("unit", in_t.alias("in_telemetry"), in_s.alias("in_scores"), (in_t & in_s).alias("in_both"))


def late_readings_report(readings: DataFrame) -> DataFrame:
    """Per reading month: readings, those landed after the following month ended, longest delay.

    ``readings`` are cleaned readings that keep their ``exported_at``.
    """
    r = readings.filter(F.col("ts").isNotNull()).withColumn("month", month_start(F.col("ts")))
    late = F.col("exported_at") >= F.add_months(F.col("month"), 2).cast("timestamp_ntz")
    return r.groupBy("month").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(whole_days(F.col("ts"), F.col("exported_at").cast("timestamp_ntz"))).cast("long").alias("max_lag_days"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULLs equal, text exact) and repeats per raw table."""
    parts = []
    for name, df in tables.items():
        n = df.agg(F.count("*").alias("n_rows"))
        d = df.distinct().agg(F.count("*").alias("distinct_rows"))
        parts.append(
            n.crossJoin(d).select(
                F.lit(name).alias("table"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
                (F.col("n_rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
            )
        )
    return _union(parts)


def scope_funnel(repairs: DataFrame, repairs_by_unit: DataFrame, repairs_scoped: DataFrame, events: DataFrame, scoped: DataFrame, frame: DataFrame) -> DataFrame:
    """Rows left after each successive scope filter, for repairs and speeding events."""
    rep_range = repairs.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    rep = (
        repairs.agg(F.count("*").alias("c1"))
        .crossJoin(repairs_by_unit.agg(F.count("*").alias("c2")))
        .crossJoin(repairs_scoped.agg(F.count("*").alias("c3")))
        .crossJoin(rep_range)
    )
    rep = rep.select(
        F.lit("repairs").alias("feed"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("step"), F.lit("all").alias("stage"), F.col("c1").alias("n")),
                F.struct(F.lit(2).alias("step"), F.lit("units").alias("stage"), F.col("c2").alias("n")),
                F.struct(F.lit(3).alias("step"), F.lit("dates").alias("stage"), F.col("c3").alias("n")),
            )
        ).alias("s"),
        "first_ts",
        "last_ts",
    )
    units = scoped.filter(F.col("unit").isNotNull()).select("unit").distinct().withColumn("_scoped", F.lit(True))
    ev = with_frame(events, frame).join(units, on="unit", how="left")
    in_year = F.year("ts") == F.col("_year")
    in_p = in_period(F.col("ts"))
    scoped_unit = F.coalesce(F.col("_scoped"), F.lit(False))
    sp = ev.agg(
        F.count("*").alias("c1"),
        F.count_if(in_year).alias("c2"),
        F.count_if(in_year & in_p).alias("c3"),
        F.count_if(in_year & in_p & scoped_unit).alias("c4"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    sp = sp.select(
        F.lit("speeding").alias("feed"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("step"), F.lit("all").alias("stage"), F.col("c1").alias("n")),
                F.struct(F.lit(2).alias("step"), F.lit("year").alias("stage"), F.col("c2").alias("n")),
                F.struct(F.lit(3).alias("step"), F.lit("period").alias("stage"), F.col("c3").alias("n")),
                F.struct(F.lit(4).alias("step"), F.lit("units").alias("stage"), F.col("c4").alias("n")),
            )
        ).alias("s"),
        "first_ts",
        "last_ts",
    )
    return rep.unionByName(sp).select(
        "feed",
        F.col("s.step").cast("int").alias("step"),
        F.col("s.stage").alias("stage"),
        F.col("s.n").cast("long").alias("n_rows"),
        "first_ts",
        "last_ts",
    )
