"""The efficiency index: every unit scored against the peers of its truck model.

Pipeline: scoped readings, aligned speeding events, aligned driving scores
and monthly loads are each reduced to one row per unit, joined into a
feature row, scored within peer groups and weighted into an index around
100 with a class.

Every operator takes ``keys``: extra scope columns that split the work into
independent scopes. With no keys there is one scope; with ``scope_month``
the whole index is recomputed for every month of the year in the same job,
with no loop on the Spark driver.

Scores (see ``fleetlens.functions.peer``):

* consumption: ton-km per litre (higher is better, floor 0.10) among the
  model's load pool (units with ton-km > 0, when there are at least 2),
  else mean l100 (lower is better, floor 0.05) among the other units;
* distance: km (higher, floor 0.05) within the model;
* speed: ln(1 + severity) (lower, floor 0.30) within the model;
* load: ton-km (higher, floor 0.10) among units with ton-km > 0, else 1.0;
* driving: mean driving score (higher, floor 0.05) among scored units, else 1.0.

Weights consumption/driving/distance/speed: 0.5/0.4/0/0.1 for a unit with a
driving score; else 0.9/0/0/0.1 when any scored unit (of any model) has
load in the shared months; else 0.8/0/0.1/0.1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_avg, round_even, tonkm
from fleetlens.functions.peer import peer_stats, score_from, with_peer_score
from fleetlens.functions.ranking import number_rows, number_small
from fleetlens.operators.scope import align_driving_scores, align_speed_events, assign_model
from fleetlens.operators.speeding import unit_speeding

# Index class thresholds on the rounded index.
CLASS_THRESHOLDS = (("efficient", 105.0), ("normal", 95.0), ("attention", 85.0))
CLASSES = ("efficient", "normal", "attention", "critical")
# Weights (consumption, driving, distance, speed) per data situation.
WEIGHTS_SCORED = (0.5, 0.4, 0.0, 0.1)
WEIGHTS_LOAD = (0.9, 0.0, 0.0, 0.1)
WEIGHTS_BASE = (0.8, 0.0, 0.1, 0.1)

FEATURE_COLUMNS = ("unit", "model", "l100", "km", "litres", "months", "events", "max_speed", "severity", "tons", "tonkm", "score")
INDEX_COLUMNS = (
    "unit", "model", "index", "class", "has_score",
    "consumption_score", "driving_score", "distance_score", "speed_score", "load_score",
)


def _join_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    keys = list(keys)
    return df.join(other, on=keys, how=how) if keys else df.crossJoin(F.broadcast(other))


def unit_month_summary(scoped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The index's single pass over readings: one row per (scope, unit, month).

    Holds totals of all readings and of readings with l100 > 0, the exact
    (decimal) sum and count of those l100 values, so unit means stay exact
    when months are combined. The NULL unit keeps its own rows, so months
    with only unidentified readings still count as covered. Everything else
    the index needs is derived from this table, whose size is bounded by
    units times months, not by readings. ``scoped`` may also be the stored
    monthly sums, which are then only added up.
    """
    if "l100_sum" in scoped.columns:
        sums = [F.sum(c).alias(c) for c in ("km_pos", "litres_pos", "l100_sum", "n_pos")]
        return scoped.groupBy(*keys, "unit", "month").agg(*sums)
    positive = F.col("l100") > 0
    return scoped.groupBy(*keys, "unit", "month").agg(
        F.sum(F.when(positive, F.col("km"))).alias("km_pos"),
        F.sum(F.when(positive, F.col("litres"))).alias("litres_pos"),
        F.sum(F.when(positive, F.col("l100").cast("decimal(38,9)"))).alias("l100_sum"),
        F.count_if(positive).alias("n_pos"),
    )


def common_month_productivity(scoped: DataFrame, loads: DataFrame, keys: Sequence[str] = (), summary: DataFrame | None = None) -> DataFrame:
    """Per unit: tons, km and litres over the months where the fleet has both readings and loads."""
    keys = list(keys)
    summary = summary if summary is not None else unit_month_summary(scoped, keys)
    positive = summary.filter(F.col("n_pos") > 0)
    load_months = loads.select("month").distinct()
    common = positive.select(*keys, "month").distinct().join(load_months, on="month", how="inner")
    r = (
        positive.filter(F.col("unit").isNotNull())
        .join(common, on=keys + ["month"], how="left_semi")
        .groupBy(*keys, "unit")
        .agg(F.sum("km_pos").alias("km"), F.sum("litres_pos").alias("litres"))
    )
    t = loads.join(common, on="month", how="inner").groupBy(*keys, "unit").agg(F.sum("tons").alias("tons"))
    out = r.join(t, on=keys + ["unit"], how="left").withColumn("tons", F.coalesce(F.col("tons"), F.lit(0.0)))
    return out.select(*keys, "unit", "tons", "km", "litres", tonkm(F.col("tons"), F.col("km"), F.col("litres")).alias("tonkm"))


def unit_features(
    scoped: DataFrame,
    events: DataFrame,
    scores: DataFrame,
    loads: DataFrame,
    fleet: DataFrame,
    keys: Sequence[str] = (),
    summary: DataFrame | None = None,
) -> DataFrame:
    """One feature row per scoped unit with positive consumption readings.

    Readings are read once, into ``unit_month_summary``, which is
    checkpointed (one action) so that its lineage is cut, unless the caller
    passes that summary; the unit list and month range that align events and
    scores come from it too.
    """
    keys = list(keys)
    # Bounded by units x months; written once to the shared checkpoint folder
    # so every branch below reads it instead of re-reading the readings.
    if summary is None:
        summary = unit_month_summary(scoped, keys).checkpoint(eager=True)
    base = (
        summary.filter(F.col("unit").isNotNull() & (F.col("n_pos") > 0))
        .groupBy(*keys, "unit")
        .agg(
            (F.sum("l100_sum") / F.sum("n_pos").cast("decimal(38,0)")).cast("double").alias("l100"),
            F.sum("km_pos").alias("km"),
            F.sum("litres_pos").alias("litres"),
            F.count("*").cast("long").alias("months"),
        )
    )
    speeding = unit_speeding(align_speed_events(events, summary, keys), tuple(keys)).select(
        *keys, "unit", "events", "max_speed", "severity"
    )
    driving = align_driving_scores(scores, summary, keys).groupBy(*keys, "unit").agg(exact_avg("score").alias("score"))
    shared = common_month_productivity(scoped, loads, keys, summary).select(*keys, "unit", "tons", "tonkm")
    on = keys + ["unit"]
    f = base.join(speeding, on=on, how="left").join(driving, on=on, how="left").join(shared, on=on, how="left")
    f = assign_model(f, fleet)
    return f.select(
        *keys,
        "unit",
        "model",
        "l100",
        "km",
        "litres",
        "months",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("max_speed"), F.lit(0.0)).alias("max_speed"),
        F.coalesce(F.col("severity"), F.lit(0.0)).alias("severity"),
        F.coalesce(F.col("tons"), F.lit(0.0)).alias("tons"),
        "tonkm",
        "score",
    )


def peer_scores(features: DataFrame) -> DataFrame:
    """Peer score of each unit's mean consumption within its model (lower is better)."""
    s = with_peer_score(features, "l100", ["model"], "score_", higher_is_better=False, floor=0.05)
    return s.select("unit", "model", F.col("l100").alias("value"), F.col("score_").alias("score"))


def efficiency_ranking(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The efficiency index of every unit, ranked within each scope."""
    ranked = number_rows(efficiency_index(features, keys), [F.col("index").desc(), F.col("unit").asc()], within=keys)
    return ranked.select(*keys, "rank", *INDEX_COLUMNS)


def efficiency_index(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Index, class and the five component scores per unit.

    Every peer statistic is a conditional aggregate over the same
    (scope, model) groups, so one ``groupBy`` and one join serve all five
    scores. The load pool of a model is its units with ton-km > 0 when there
    are at least two of them; its statistics are then those of the load score.
    """
    keys = list(keys)
    peers = keys + ["model"]
    has_tonkm = F.coalesce(F.col("tonkm") > 0, F.lit(False))
    f = features.withColumn("_log_sev", F.log1p(F.col("severity"))).withColumn("_has_tonkm", has_tonkm)
    stats = f.groupBy(*peers).agg(
        F.count_if(F.col("_has_tonkm")).alias("_pool_n"),
        *peer_stats("tonkm", "_tk", member=F.col("_has_tonkm")),
        *peer_stats("l100", "_fuel_rest", member=~F.col("_has_tonkm")),
        *peer_stats("l100", "_fuel_all"),
        *peer_stats("km", "_km"),
        *peer_stats("_log_sev", "_sev"),
        *peer_stats("score", "_drv"),
    )
    f = f.join(stats, on=peers, how="left")
    pooled = F.col("_pool_n") >= 2
    consumption = (
        F.when(pooled & F.col("_has_tonkm"), score_from("tonkm", "_tk", True, 0.10))
        .when(pooled, score_from("l100", "_fuel_rest", False, 0.05))
        .otherwise(score_from("l100", "_fuel_all", False, 0.05))
    )
    f = f.select(
        *keys,
        "unit",
        "model",
        "score",
        "tons",
        consumption.alias("consumption_score"),
        score_from("km", "_km", True, 0.05).alias("distance_score"),
        score_from("_log_sev", "_sev", False, 0.30).alias("speed_score"),
        F.when(F.col("_has_tonkm"), score_from("tonkm", "_tk", True, 0.10)).otherwise(1.0).alias("load_score"),
        F.when(F.col("score").isNotNull(), score_from("score", "_drv", True, 0.05)).otherwise(1.0).alias("driving_score"),
        F.col("score").isNotNull().alias("has_score"),
    )

    scored_load = F.bool_or(F.col("score").isNotNull() & (F.col("tons") > 0)).alias("_scored_load")
    flag = features.groupBy(*keys).agg(scored_load) if keys else features.agg(scored_load)
    f = _join_keys(f, flag, keys)

    def weighted(w: tuple[float, float, float, float]):
        return (
            F.col("consumption_score") * w[0]
            + F.col("driving_score") * w[1]
            + F.col("distance_score") * w[2]
            + F.col("speed_score") * w[3]
        )

    total = (
        F.when(F.col("has_score"), weighted(WEIGHTS_SCORED))
        .when(F.coalesce(F.col("_scored_load"), F.lit(False)), weighted(WEIGHTS_LOAD))
        .otherwise(weighted(WEIGHTS_BASE))
    )
    f = f.withColumn("index", F.coalesce(round_even(total * 100.0, 1), F.lit(100.0)))
    cls = F.lit("critical")
    for name, limit in reversed(CLASS_THRESHOLDS):
        cls = F.when(F.col("index") >= limit, name).otherwise(cls)
    f = f.withColumn("class", cls)
    return f.select(*keys, *INDEX_COLUMNS)


def peer_benchmarks(features: DataFrame) -> DataFrame:
    """Each unit's model means of the index inputs and its differences from them."""
    means = features.groupBy("model").agg(
        F.avg("l100").alias("mean_l100"),
        F.avg("km").alias("mean_km"),
        F.avg("events").alias("mean_events"),
        F.avg("severity").alias("mean_severity"),
        F.avg("tonkm").alias("mean_tonkm"),
        F.avg("score").alias("mean_score"),
    )
    f = features.join(means, on="model", how="left")
    diff_tonkm = F.when(
        F.col("tons") > 0, round_even(F.col("tonkm"), 2) - round_even(F.col("mean_tonkm"), 2)
    )
    return f.select(
        "unit", "model", "mean_l100", "mean_km", "mean_events", "mean_severity", "mean_tonkm", "mean_score",
        (F.col("l100") - F.col("mean_l100")).alias("diff_l100"),
        (F.col("severity") - F.col("mean_severity")).alias("diff_severity"),
        diff_tonkm.alias("diff_tonkm"),
        (F.col("score") - F.col("mean_score")).alias("diff_score"),
    )


def class_counts(index: DataFrame, features: DataFrame) -> DataFrame:
    """Units per efficiency class, zeros included, with flags for the optional feeds used."""
    spark = index.sparkSession
    classes = spark.createDataFrame([(c,) for c in CLASSES], "class string")
    counts = index.groupBy("class").agg(F.count("*").alias("units"))
    flags = features.agg(
        F.coalesce(F.bool_or(F.col("events") > 0), F.lit(False)).alias("any_speeding"),
        F.coalesce(F.bool_or(F.col("tons") > 0), F.lit(False)).alias("any_load"),
        F.coalesce(F.bool_or(F.col("score").isNotNull()), F.lit(False)).alias("any_score"),
    )
    out = classes.join(counts, on="class", how="left").crossJoin(F.broadcast(flags))
    return out.select(
        "class", F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"), "any_speeding", "any_load", "any_score"
    )


def index_podium(index: DataFrame, k: int = 5) -> DataFrame:
    """Top-k units by index for the fleet and within each model; boards under k units are absent.

    The fleet board is a top-k (each partition keeps its best k before the
    merge); model boards rank within a window per model.
    """
    order = [F.col("index").desc(), F.col("unit").asc()]
    fleet = index.orderBy(*order).limit(k)
    fleet = number_small(fleet, order).withColumn("board", F.lit("fleet"))
    size = index.agg(F.count("*").alias("_size"))
    fleet = fleet.crossJoin(F.broadcast(size))
    sizes = index.groupBy(F.col("model").alias("board")).agg(F.count("*").alias("_size"))
    models = index.select(
        F.col("model").alias("board"),
        F.row_number().over(Window.partitionBy("model").orderBy(*order)).cast("int").alias("rank"),
        "unit",
        "index",
        "class",
    )
    models = models.filter(F.col("rank") <= k).join(sizes, on="board")
    boards = fleet.select("board", "rank", "_size", "unit", "index", "class").unionByName(models.select("board", "rank", "_size", "unit", "index", "class"))
    return boards.filter((F.col("rank") <= k) & (F.col("_size") >= k)).drop("_size")


def unit_base_sheet(features: DataFrame, loads: DataFrame) -> DataFrame:
    """Per-unit base sheet over the whole scope: consumption, distance, load per km, ton-km, score."""
    tons = loads.groupBy("unit").agg(F.sum("tons").alias("_tons"))
    f = features.drop("tons", "tonkm").join(tons, on="unit", how="left")
    t = F.coalesce(F.col("_tons"), F.lit(0.0))
    kg_km = F.when((F.col("km") != 0) & (t != 0), round_even(t * 1000.0 / F.col("km"), 2)).otherwise(0.0)
    tk = F.coalesce(round_even(tonkm(t, F.col("km"), F.col("litres")), 2), F.lit(0.0))
    return f.select(
        "unit", "model", "km", "litres",
        round_even(F.col("l100"), 2).alias("l100"),
        t.alias("tons"),
        kg_km.alias("kg_km"),
        tk.alias("tonkm"),
        round_even(F.col("score"), 2).alias("score"),
        "events",
        round_even(F.col("severity"), 1).alias("severity"),
    )


def score_consumption_pairs(scoped: DataFrame, aligned_scores: DataFrame, fleet: DataFrame, minimum: int = 2) -> DataFrame:
    """Units with both a mean driving score and positive consumption in scope; needs 2 units.

    ``scoped`` may be the readings or their ``unit_month_summary``, whose exact sums give the same means.
    """
    score = aligned_scores.groupBy("unit").agg(exact_avg("score").alias("score"))
    summary = scoped if "l100_sum" in scoped.columns else unit_month_summary(scoped)
    used = summary.filter(F.col("unit").isNotNull() & (F.col("n_pos") > 0))
    l100 = used.groupBy("unit").agg((F.sum("l100_sum").cast("double") / F.sum("n_pos")).alias("l100"))
    pairs = assign_model(score.join(l100, on="unit", how="inner"), fleet)
    n = pairs.agg(F.count("*").alias("_n"))
    return pairs.crossJoin(F.broadcast(n)).filter(F.col("_n") >= minimum).select("unit", "model", "score", "l100")


def score_consumption_fit(pairs: DataFrame, minimum: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of l100 on driving score across units, Pearson r and score range.

    ``by`` fits one line per group (for example per model) in the same job.
    """
    by = list(by)
    aggs = [
        F.count("*").alias("n"),
        F.covar_pop("score", "l100").alias("_cov"),
        F.var_pop("score").alias("_vx"),
        F.stddev_pop("score").alias("_sx"),
        F.stddev_pop("l100").alias("_sy"),
        F.avg("score").alias("_mx"),
        F.avg("l100").alias("_my"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
    ]
    k = (pairs.groupBy(*by).agg(*aggs) if by else pairs.agg(*aggs)).filter(F.col("n") >= minimum)
    slope = F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx"))
    r = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return k.select(
        *by,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r.alias("r"),
        "score_min",
        "score_max",
    )


def missing_models(pairs: DataFrame, fleet: DataFrame) -> DataFrame:
    """Fleet models with no unit in the score-consumption pairs."""
    return fleet.select("model").distinct().join(pairs.select("model"), on="model", how="left_anti")


def approx_consumption_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of unit mean l100 per model, with rank error n / accuracy."""
    q = features.groupBy("model").agg(
        F.count("*").cast("long").alias("units"),
        F.percentile_approx("l100", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("model", "units", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
