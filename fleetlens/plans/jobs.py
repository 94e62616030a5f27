"""Named fleet jobs. Each takes a Spark session and the folder of raw feeds.

Every job returns a DataFrame with a fixed schema. Jobs whose product is a
published table (the cleaned feeds, the efficiency index, the forecast and
the hotspot map) also write it to the warehouse under the session's shared
checkpoint folder, replacing the previous load atomically, and return the
table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import round_even
from fleetlens.operators import consumption as C
from fleetlens.operators import forecasting as FC
from fleetlens.operators import fuel_analysis as FA
from fleetlens.operators import loads as L
from fleetlens.operators import monthly as M
from fleetlens.operators import quality as Q
from fleetlens.operators import repairs as R
from fleetlens.operators import scope as SC
from fleetlens.operators import scoring as S
from fleetlens.operators import speeding as SP
from fleetlens.plans.context import FleetData
from fleetlens.plans.readings import readings_table, refresh_readings
from fleetlens.plans.warehouse import Warehouse, report_store, row_counts, write_cleaned
from fleetlens.sources import ingest as I
from fleetlens.sources.feeds import RAW_FEEDS, feed_path
from fleetlens.sources.store import TableStore

# Report inputs per (Spark application, versions of all feeds), so new or
# changed feeds get a new entry; jobs of one session share the lazy plans, the
# resolved scope year and the checkpointed scope summary.
_REPORT_DATA: dict[tuple[str, str], FleetData] = {}


def _data(spark: SparkSession, root: str) -> FleetData:
    """Report input: the cleaned tables of the current raw feeds."""
    key = (spark.sparkContext.applicationId, Warehouse(spark, root).version)
    if key not in _REPORT_DATA:
        _REPORT_DATA[key] = FleetData(spark, root, store=report_store(spark, root))
    return _REPORT_DATA[key]


def _raw(spark: SparkSession, root: str) -> FleetData:
    """Cleaning input: the raw feeds themselves."""
    return FleetData(spark, root)


def publish(spark: SparkSession, root: str, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` in the warehouse of ``root`` and return it as written."""
    return Warehouse(spark, root).replace(table, df)


# Cleaning jobs ------------------------------------------------------------------


def ingest_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed fuel readings of the operating companies; the input of every other job."""
    store = Warehouse(spark, root)
    refresh_readings(store, feed_path(root, "fuel_readings"), full=True)
    return readings_table(store).rows().drop("year")


def ingest_speed_events(spark: SparkSession, root: str) -> DataFrame:
    """Speeding events over the 88 km/h limit with repaired coordinates."""
    return publish(spark, root, "ingest_speed_events", _raw(spark, root).speed_events)


def ingest_trips(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per finished, dated trip."""
    return publish(spark, root, "ingest_trips", _raw(spark, root).trips)


def ingest_loads(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivered tons per tractor."""
    return publish(spark, root, "ingest_loads", _raw(spark, root).loads)


def ingest_driving_scores(spark: SparkSession, root: str) -> DataFrame:
    """Valid monthly driving scores of every model's sheet."""
    return publish(spark, root, "ingest_driving_scores", _raw(spark, root).scores)


def ingest_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Typed repairs with a plate and a positive amount."""
    return publish(spark, root, "ingest_repairs", _raw(spark, root).repairs)


def ingest_fuel_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Dated, priced diesel purchases up to the price cut-off day."""
    return publish(spark, root, "ingest_fuel_purchases", _raw(spark, root).purchases)


def fuel_price(spark: SparkSession, root: str) -> DataFrame:
    """Current diesel price per litre, or the fallback price."""
    return _data(spark, root).price


def refresh_all_feeds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Reload all feeds and replace every cleaned table (and the price) as a whole.

    Each table is written as a new complete load, so a rerun or a restart
    after a stop publishes whole tables only. Empty readings stop the run.
    Returns one row per written table with its row count, read back from the
    written files.
    """
    store = TableStore(spark, warehouse) if warehouse else Warehouse(spark, root)
    return row_counts(write_cleaned(spark, root, store))


def detect_speed_column(spark: SparkSession, root: str) -> DataFrame:
    """Which unclaimed column of the speed feed holds speeds."""
    return I.detect_speed_column(spark.read.parquet(feed_path(root, "speed_alerts")))  # with the feed's own columns


# Scope ---------------------------------------------------------------------------


def scope_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the default scope: latest year, every month, named brand and unit."""
    return _data(spark, root).scoped


def scope_facets(spark: SparkSession, root: str) -> DataFrame:
    """Values still selectable at each filter level."""
    d = _data(spark, root)
    return SC.scope_facets(d.months, d.geo, d.frame)


def scope_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Repairs of units of the selected brands, dated to the scope year when possible."""
    return _data(spark, root).scoped_repairs


def assign_model(spark: SparkSession, root: str) -> DataFrame:
    """Model of every unit seen in readings, and whether it is listed."""
    d = _data(spark, root)
    listed = d.fleet.select("unit", F.lit(True).alias("listed"))
    u = SC.assign_model(d.units(), d.fleet).join(listed, on="unit", how="left")
    return u.select("unit", "model", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def geo_events(spark: SparkSession, root: str) -> DataFrame:
    """Speeding events of the scope year inside the country box, for the map."""
    return _data(spark, root).geo


def grade_events(spark: SparkSession, root: str) -> DataFrame:
    """Mapped events graded light, medium or severe."""
    return SC.grade_events(_data(spark, root).geo)


def align_speed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of scoped units within the months the scoped readings cover."""
    return _data(spark, root).aligned_events.select(*I.SPEED_COLUMNS)


def align_driving_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score rows within the months the scoped readings cover."""
    return _data(spark, root).aligned_scores.select("unit", "month", "score", "model")


def scope_loads(spark: SparkSession, root: str) -> DataFrame:
    """Monthly loads and trips of scoped units in the scope period."""
    return _data(spark, root).scoped_loads


def scope_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each scope filter, for repairs and speeding events."""
    d = _data(spark, root)
    branded = d.months.filter(F.col("brand").isNotNull() & F.col("unit").isNotNull()).select("unit").distinct()
    by_unit = d.repairs.join(branded, on="unit", how="left_semi")
    return Q.scope_funnel(d.repairs, by_unit, d.scoped_repairs, d.speed_events, d.scoped_months, d.frame)


# Consumption --------------------------------------------------------------------------


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Fleet fuel use per month in scope."""
    return C.monthly_consumption(_data(spark, root).scoped_months)


def fleet_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fuel cost in scope at each month's own diesel price."""
    d = _data(spark, root)
    return C.monthly_cost(C.monthly_consumption(d.scoped_months), d.purchases)


def monthly_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption over all dates, the training series of the forecasts."""
    return C.monthly_history(_data(spark, root).history)


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the scope."""
    d = _data(spark, root)
    return C.fleet_kpis(d.scoped_months, d.price)


def model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Fuel, distance, ratio and units per truck model."""
    d = _data(spark, root)
    return C.model_performance(d.scoped_months, d.fleet)


def _index(d: FleetData) -> DataFrame:
    return S.efficiency_index(_features(d))


def _features(d: FleetData) -> DataFrame:
    return S.unit_features(d.scoped, d.speed_events, d.scores, d.loads, d.fleet, summary=d.scope_summary)


def _severity(d: FleetData) -> DataFrame:
    return SP.unit_speeding(d.aligned_events)


def unit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per active unit with index, class and speeding."""
    d = _data(spark, root)
    return C.unit_summary(d.scoped, d.fleet, _index(d), _severity(d))


def unit_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Every unit's monthly consumption with its headline averages."""
    d = _data(spark, root)
    return C.unit_monthly(d.scoped_months, d.fleet)


def consumption_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Unit-by-month mean consumption grid, long form."""
    return C.consumption_pivot(_data(spark, root).scoped)


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Change of the fleet ratio into the last month in scope."""
    return C.month_over_month(C.monthly_consumption(_data(spark, root).scoped_months))


def consumption_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Ten most and least frugal units."""
    return C.consumption_ranking(_data(spark, root).scoped)


def consumption_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest consuming unit and the mean of unit ratios."""
    return C.consumption_extremes(_data(spark, root).scoped)


def model_monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption and active units per model."""
    d = _data(spark, root)
    return C.model_monthly_consumption(d.scoped_months, d.fleet)


def unit_vs_model_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's monthly ratio beside its model's."""
    d = _data(spark, root)
    return C.unit_vs_model_monthly(d.scoped_months, d.fleet)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every year, month range and brand; written as a table."""
    return publish(spark, root, "dashboard_cube", M.dashboard_cube(_data(spark, root).months))


# Forecasts ------------------------------------------------------------------------------


def trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Polynomial trend of the fleet's monthly consumption and litres."""
    return FC.trend_fit(C.monthly_history(_data(spark, root).history)).select(*FC.TREND_COLUMNS)


def _forecast(d: FleetData, by=()) -> DataFrame:
    if by == ("model",):
        readings = SC.assign_model(d.history, d.fleet)
    elif by == ("unit",):
        readings = d.history.filter(F.col("unit").isNotNull())
    else:
        readings = d.history
    history = C.monthly_history(readings, by)
    return FC.forecast(history, d.price, by)


def consumption_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fleet forecast of l100, litres and cost to the end of the year; written as a table."""
    return publish(spark, root, "consumption_forecast", _forecast(_data(spark, root)))


def unit_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast fitted separately for every unit."""
    return _forecast(_data(spark, root), ("unit",))


def model_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast fitted separately for every truck model."""
    return _forecast(_data(spark, root), ("model",))


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    """History and forecast with sigma bands."""
    d = _data(spark, root)
    history = C.monthly_history(d.history)
    fitted = FC.fit_history(history)
    fc = FC.forecast(history, d.price, fitted=fitted)
    return FC.forecast_bands(history, fc, fitted)


def deviation_alert(spark: SparkSession, root: str) -> DataFrame:
    """Is the last scoped month off the earlier trend?"""
    d = _data(spark, root)
    monthly = C.monthly_consumption(d.scoped_months)
    last = monthly.agg(F.max_by(F.struct("month", "l100"), F.col("month")).alias("m")).filter(F.col("m").isNotNull())
    last = last.select(F.col("m.month").alias("eval_month"), F.col("m.l100").alias("actual"))
    return FC.deviation_alert(last, C.monthly_history(d.history))


def unit_deviation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The deviation alert for every unit against its own history."""
    d = _data(spark, root)
    um = C.unit_monthly(d.scoped_months, d.fleet)
    last = um.groupBy("unit").agg(F.max_by(F.struct("month", "l100"), F.col("month")).alias("m"))
    last = last.select("unit", F.col("m.month").alias("eval_month"), F.col("m.l100").alias("actual")).filter(
        F.col("actual").isNotNull()
    )
    history = C.monthly_history(d.history.filter(F.col("unit").isNotNull()), ("unit",))
    return FC.deviation_alert(last, history, ("unit",))


def price_scenario_costs(spark: SparkSession, root: str) -> DataFrame:
    """Forecast months repriced under each fuel-price scenario."""
    d = _data(spark, root)
    return FC.price_scenarios(_forecast(d), d.price, d.scenarios)


# Driving scores -------------------------------------------------------------------------


def _pairs(d: FleetData) -> DataFrame:
    return S.score_consumption_pairs(d.scope_summary, d.aligned_scores, d.fleet)


def score_consumption_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Units with both a driving score and consumption in scope."""
    return _pairs(_data(spark, root))


def score_consumption_fit(spark: SparkSession, root: str) -> DataFrame:
    """Line of consumption on driving score, with correlation."""
    return S.score_consumption_fit(_pairs(_data(spark, root)))


def missing_models(spark: SparkSession, root: str) -> DataFrame:
    """Models missing from the score analysis."""
    d = _data(spark, root)
    return S.missing_models(_pairs(d), d.fleet)


# Loads ------------------------------------------------------------------------------------


def empty_trip_rate(spark: SparkSession, root: str) -> DataFrame:
    """Empty-trip share per unit and for the fleet."""
    return L.empty_trip_rate(_data(spark, root).scoped_trip_rows)


def _density(d: FleetData) -> DataFrame:
    return L.load_density(d.scoped, d.scoped_load_rows, L.empty_trip_rate(d.scoped_trip_rows))


def load_density(spark: SparkSession, root: str) -> DataFrame:
    """Kilograms per km and empty-trip share per loaded unit."""
    return _density(_data(spark, root))


def load_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Quadrant of consumption versus load per km at exact fleet medians."""
    return L.load_productivity(_density(_data(spark, root)).checkpoint())


def approx_load_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Quadrants at approximate medians, for very large fleets."""
    return L.approx_load_quadrants(_density(_data(spark, root)))


def load_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline load figures of the scope."""
    d = _data(spark, root)
    return L.load_kpis(d.scoped_load_rows, d.scoped_months)


def _monthly_productivity(d: FleetData) -> DataFrame:
    return L.monthly_productivity(d.scoped_months, d.scoped_load_rows)


def monthly_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Km, litres, tons and ton-km per litre per unit and month."""
    return _monthly_productivity(_data(spark, root))


def productivity_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Mean, best and worst monthly ton-km per litre."""
    return L.productivity_kpis(_monthly_productivity(_data(spark, root)))


def productivity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Units ranked by ton-km per litre, with the fleet mean."""
    return L.productivity_ranking(_monthly_productivity(_data(spark, root)))


def load_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Unit-by-month delivered tons grid, long form."""
    return L.load_pivot(_data(spark, root).scoped_load_rows)


# Efficiency index --------------------------------------------------------------------------


def efficiency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The flagship index of every scoped unit against its model's peers; written as a table."""
    return publish(spark, root, "efficiency_ranking", S.efficiency_ranking(_features(_data(spark, root))))


def peer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Peer score of each unit's mean consumption within its model."""
    return S.peer_scores(_features(_data(spark, root)))


def unit_features(spark: SparkSession, root: str) -> DataFrame:
    """The index's feature row per scoped unit."""
    return _features(_data(spark, root)).select(*S.FEATURE_COLUMNS)


def common_month_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Ton-km per litre over the months the fleet has both readings and loads."""
    d = _data(spark, root)
    return S.common_month_productivity(d.scoped, d.loads, summary=d.scope_summary)


def peer_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Model averages of the index inputs and each unit's differences."""
    return S.peer_benchmarks(_features(_data(spark, root)))


def unit_base_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit base sheet over the whole scope."""
    d = _data(spark, root)
    return S.unit_base_sheet(_features(d), d.scoped_load_rows)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units per efficiency class and which optional feeds were used."""
    # One row per unit, read by the peer statistics, the index and the flags: worked out once.
    features = _features(_data(spark, root)).checkpoint(eager=True)
    return S.class_counts(S.efficiency_index(features), features)


def index_podium(spark: SparkSession, root: str) -> DataFrame:
    """Top five units by index, fleet-wide and per model."""
    return S.index_podium(_index(_data(spark, root)))


def monthly_index_history(spark: SparkSession, root: str) -> DataFrame:
    """The index recomputed with each month of the scope as its own scope, in one job."""
    d = _data(spark, root)
    keys = ["scope_month"]
    scoped = d.scoped_months.withColumn("scope_month", F.col("month"))
    features = S.unit_features(scoped, d.speed_events, d.scores, d.loads, d.fleet, keys)
    index = S.efficiency_index(features, keys)
    return index.select(F.col("scope_month").alias("month"), "unit", "model", "index", "class")


def unit_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per ranked unit for fleet managers."""
    d = _data(spark, root)
    index = _index(d).select("unit", "model", "index", "class")
    l100 = C.unit_totals(d.scoped).select("unit", "l100")
    sev = _severity(d).select("unit", "events", round_even(F.col("severity"), 1).alias("severity"))
    spend = R.unit_spend(d.scoped_repairs)
    rates = L.empty_trip_rate(d.scoped_trip_rows).filter(F.col("level") == "unit").select("unit", "empty_pct")
    j = index.join(l100, "unit", "left").join(sev, "unit", "left").join(spend, "unit", "left").join(rates, "unit", "left")
    return j.select(
        "unit", "model", "index", "class", "l100",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("severity"), F.lit(0.0)).alias("severity"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("repairs"), F.lit(0)).cast("long").alias("repairs"),
        "empty_pct",
    )


def approx_consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spread of unit consumption within each model."""
    return S.approx_consumption_quantiles(_features(_data(spark, root)))


# Speeding ------------------------------------------------------------------------------------


def speed_severity(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit speeding summary, highest severity first."""
    d = _data(spark, root)
    return SP.speed_severity(d.aligned_events, d.fleet)


def speeding_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen map cells with the most excess speed; written as a table."""
    return publish(spark, root, "speeding_hotspots", SP.speeding_hotspots(_data(spark, root).geo))


def speeding_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline speeding figures of the map."""
    return SP.speeding_kpis(_data(spark, root).geo)


# Repairs -----------------------------------------------------------------------------------------


def repair_spend(spark: SparkSession, root: str) -> DataFrame:
    """Repair spend and count per unit."""
    d = _data(spark, root)
    return R.repair_spend(d.scoped_repairs, d.fleet)


def repair_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline repair figures."""
    d = _data(spark, root)
    return R.repair_kpis(R.unit_spend(d.scoped_repairs))


def unit_repair_cost_per_km(spark: SparkSession, root: str) -> DataFrame:
    """Repair spend per 1,000 km per unit in scope, beside its model's figure."""
    d = _data(spark, root)
    km = C.unit_totals(d.scoped).select("unit", "km")
    return R.repair_cost_per_km(d.scoped_repairs, km, d.fleet)


def repair_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every scoped repair, newest first, numbered."""
    return R.repair_listing(_data(spark, root).scoped_repairs)


# Data quality ----------------------------------------------------------------------------------------


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """One health row per cleaned feed."""
    return Q.source_profile(_data(spark, root).cleaned())


def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, valid and kept per feed and sheet; counted once for each version of the feeds."""
    store = Warehouse(spark, root)
    if store.latest("ingest_funnel"):
        return store.read("ingest_funnel")
    d = _data(spark, root)
    counts = Q.ingest_funnel(
        d.raw("fuel_readings"), d.telemetry, d.speed_parsed, I.SPEED_LIMIT, d.scores_parsed,
        d.raw("repair_orders"), d.repairs, d.raw("fuel_card_log"), d.purchases,
    )
    return store.replace("ingest_funnel", counts)


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw plate spellings per feed beside their cleaned keys."""
    d = _data(spark, root)
    raw_keys = {
        "telemetry": d.raw("fuel_readings").select("plate"),
        "speed": d.raw("speed_alerts").select("unit"),
        "scores": d.raw("score_sheets").select("plate"),
        "repairs": d.raw("repair_orders").select("plate"),
        "fleet": d.raw("fleet_units").select("plate"),
    }
    return Q.key_audit(raw_keys, d.fleet)


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which listed units appear in readings and in driving scores."""
    d = _data(spark, root)
    return Q.key_coverage(d.fleet, d.telemetry, d.scores)


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings per month that landed late, and the longest delay."""
    d = _raw(spark, root)
    return Q.late_readings_report(I.clean_telemetry(d.raw("fuel_readings"), keep=("exported_at",)))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per raw feed."""
    d = _raw(spark, root)
    return Q.duplicate_rows_report({name: d.raw(name) for name in RAW_FEEDS})


# Fuel analysis -----------------------------------------------------------------------------


def fuel_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Diesel bought on cards against litres burned, per unit and month; written as a table.

    Diesel purchases without a readable date or volume are set aside in a table of their own.
    """
    d = _data(spark, root)
    purchases = publish(spark, root, "diesel_purchases", FA.diesel_purchases(d.raw("fuel_card_log")))
    publish(spark, root, "unreadable_diesel_purchases", purchases.filter("NOT usable"))
    return publish(spark, root, "fuel_reconciliation", FA.fuel_reconciliation(purchases, d.telemetry))


def repair_fuel_effect(spark: SparkSession, root: str) -> DataFrame:
    """Consumption in the 30 days before and after each repair."""
    d = _data(spark, root)
    return FA.repair_fuel_effect(d.repairs, d.telemetry)


def speeding_fuel_cost(spark: SparkSession, root: str) -> DataFrame:
    """Extra fuel and cost of each unit's speeding days."""
    d = _data(spark, root)
    return FA.speeding_fuel_cost(d.speed_events, d.telemetry, d.price)


def yearly_fuel_change(spark: SparkSession, root: str) -> DataFrame:
    """Why each unit's fuel use changed since the year before."""
    return FA.yearly_fuel_change(_data(spark, root).telemetry)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of past consumption forecasts of the fleet, each model and each unit."""
    d = _data(spark, root)
    series = {
        "fleet": d.history.withColumn("name", F.lit("fleet")),
        "model": SC.assign_model(d.history, d.fleet).withColumn("name", F.col("model")),
        "unit": d.history.filter(F.col("unit").isNotNull()).withColumn("name", F.col("unit")),
    }
    found = [FC.backtest(C.monthly_history(rows, ("name",)), ("name",)).select(F.lit(level).alias("level"), "*") for level, rows in series.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])
