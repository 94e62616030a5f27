"""Laws the reports must obey on whole tables, and golden cases from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import forecasting as FC
from fleetlens.operators import loads as L
from fleetlens.plans import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_scores_stay_in_bounds(spark, sf):
    idx = jobs.efficiency_ranking(spark, sf)
    for c in ("consumption_score", "driving_score", "distance_score", "speed_score", "load_score"):
        lo, hi = idx.agg(F.min(c), F.max(c)).collect()[0]
        assert 0.4 <= lo <= hi <= 2.5
    ranks = [r.rank for r in idx.collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_index_classes_follow_rounded_index(spark, odd):
    for r in jobs.efficiency_ranking(spark, odd).collect():
        x = r["index"]
        expected = "efficient" if x >= 105 else "normal" if x >= 95 else "attention" if x >= 85 else "critical"
        assert r["class"] == expected


def test_funnels_never_grow(spark, sf):
    rows = jobs.scope_funnel(spark, sf).orderBy("feed", "step").collect()
    for feed in ("repairs", "speeding"):
        counts = [r.n_rows for r in rows if r.feed == feed]
        assert counts == sorted(counts, reverse=True)


def test_load_pivot_keeps_totals(spark, sf):
    piv = jobs.load_pivot(spark, sf)
    sums = piv.groupBy("unit").agg(F.sum("tons").alias("s"), F.first("total").alias("t")).collect()
    assert sums and all(r.s == pytest.approx(r.t) for r in sums)
    n_units = piv.select("unit").distinct().count()
    n_months = piv.select("month").distinct().count()
    assert piv.count() == n_units * n_months


def test_trend_fit_example(spark):
    hist = spark.createDataFrame(
        [(dt.date(2025, m, 1), m - 1, v, 1000.0 * m) for m, v in zip(range(1, 7), [30.0, 30.0, 30.0, 30.0, 30.0, 36.0])],
        "month date, t int, l100 double, litres double",
    )
    fit = FC.trend_fit(hist).collect()[0]
    assert fit.degree == 2 and fit.n_months == 6
    assert fit.sigma == pytest.approx(1.035098, abs=1e-6)
    assert fit.r2 == pytest.approx(0.785714, abs=1e-6)


def test_forecast_recovers_quadratic(spark):
    hist = spark.createDataFrame(
        [(dt.date(2025, m, 1), i, v, 100.0) for i, (m, v) in enumerate(zip([9, 10, 11, 12], [30.0, 31.0, 34.0, 39.0]))],
        "month date, t int, l100 double, litres double",
    )
    price = spark.createDataFrame([(2.0,)], "price double")
    fc = FC.forecast(hist, price).orderBy("step").collect()
    assert [round(r.l100, 6) for r in fc] == [46.0, 55.0, 66.0]
    assert [r.month for r in fc] == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    assert all(r.cost == pytest.approx(200.0) for r in fc)


def test_trend_fit_matches_numpy_per_group(spark):
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 2), ("b", 3), ("c", 11)):
        ys = rng.normal(30, 3, n)
        rows += [(g, dt.date(2024, 1, 1), i, float(y), float(y) * 10) for i, y in enumerate(ys)]
    hist = spark.createDataFrame(rows, "unit string, month date, t int, l100 double, litres double")
    got = {r.unit: r for r in FC.trend_fit(hist, ("unit",)).collect()}
    for g in ("a", "b", "c"):
        t = np.array([r[2] for r in rows if r[0] == g], dtype=float)
        y = np.array([r[3] for r in rows if r[0] == g])
        coef = np.polyfit(t, y, min(2, len(t) - 1))[::-1]
        coef = list(coef) + [0.0] * (3 - len(coef))
        assert [got[g].l100_c0, got[g].l100_c1, got[g].l100_c2] == pytest.approx(coef, abs=1e-8)


def test_quadrants_on_hand_built_units(spark):
    # Two units on the medians and two off them: the unit exactly on both medians is ideal.
    density = spark.createDataFrame(
        [("A", 30.0, 10.0, 0.0), ("B", 40.0, 20.0, 0.0), ("C", 35.0, 15.0, 0.0), ("D", 35.0, 15.0, 0.0)],
        "unit string, l100 double, kg_km double, empty_pct double",
    )
    got = {r.unit: (r.quadrant, r.priority) for r in L.load_productivity(density).collect()}
    assert got == {"A": ("underused", 3), "B": ("high_consumption", 2), "C": ("ideal", 4), "D": ("ideal", 4)}
    assert L.load_productivity(density.limit(1)).count() == 0


def test_repair_listing_positions(spark, odd):
    rows = jobs.repair_listing(spark, odd).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    dated = [r.ts for r in rows if r.ts is not None]
    assert dated == sorted(dated, reverse=True)
    first_undated = next((i for i, r in enumerate(rows) if r.ts is None), len(rows))
    assert all(r.ts is None for r in rows[first_undated:])


def test_every_job_runs_on_odd_rows(spark, odd):
    from fleetlens.plans import JOB_NAMES

    for name in JOB_NAMES:
        df = getattr(jobs, name)(spark, odd)
        assert df.columns, name
        df.collect()


def test_monthly_cost_uses_each_months_price(spark):
    from fleetlens.operators.consumption import monthly_cost

    monthly = spark.createDataFrame(
        [(dt.date(2025, m, 1), 100.0 * m, 300.0 * m, 33.33) for m in (1, 2, 3, 5)],
        "month date, litres double, km double, l100 double",
    )
    purchases = spark.createDataFrame(
        [(dt.datetime(2024, 12, 5), 900.0), (dt.datetime(2025, 2, 3), 1000.0), (dt.datetime(2025, 2, 20), 1100.0), (dt.datetime(2025, 4, 1), 1200.0)],
        "ts timestamp_ntz, amount double",
    )
    got = {r.month.month: (r.price, r.price_origin, r.cost) for r in monthly_cost(monthly, purchases).collect()}
    assert got == {
        1: (900.0, "earlier", 90000.0),
        2: (1050.0, "month", 210000.0),
        3: (1050.0, "earlier", 315000.0),
        5: (1200.0, "earlier", 600000.0),
    }
    none = monthly_cost(monthly, purchases.limit(0)).collect()
    assert {r.price_origin for r in none} == {"fallback"} and all(r.price == 2300.0 for r in none)


def test_results_do_not_depend_on_partitioning(spark, sf):
    def snapshot():
        return (
            sorted(tuple(r) for r in jobs.efficiency_ranking(spark, sf).collect()),
            sorted(tuple(r) for r in jobs.unit_monthly(spark, sf).collect()),
            sorted(tuple(r) for r in jobs.speeding_hotspots(spark, sf).collect()),
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Rounded and categorical outputs are identical; raw doubles agree to rounding error.
    assert [r[:6] for r in few[0]] == [r[:6] for r in many[0]]
    for a, b in zip(few[0], many[0]):
        assert a[6:] == pytest.approx(b[6:], rel=1e-12)
    assert few[2] == many[2]
    for a, b in zip(few[1], many[1]):
        assert a[:2] == b[:2] and a[8:] == b[8:]
        assert a[2:8] == pytest.approx(b[2:8], rel=1e-12)


@pytest.mark.parametrize(
    "scope",
    [
        dict(year=2024, months=(3, 5)),
        dict(year=2025, brands=("MERIDIA", "KORVAN")),
        dict(year=2024, months=(12, 12), units=("RZ324VP", "AB081XI")),
    ],
)
def test_explicit_scopes_match_a_plain_filter(spark, data_dir, scope):
    import duckdb

    from fleetlens.operators.scope import Scope
    from fleetlens.plans.context import FleetData
    from fleetlens.plans.warehouse import report_store

    root = str(data_dir / "sf0.01")
    store = report_store(spark, root)
    d = FleetData(spark, root, scope=Scope(**scope), store=store)
    def key(t):
        return (t[0] is None, t[0] or "", t[1], t[2])

    got = sorted(((r.unit, r.ts, r.km) for r in d.scoped.collect()), key=key)
    tel = store.read("ingest_telemetry").toPandas()
    con = duckdb.connect()
    con.register("tel", tel)
    lo, hi = scope.get("months", (1, 12))
    cond = [f"year(ts) = {scope['year']}", f"month(ts) BETWEEN {lo} AND {hi}"]
    if "brands" in scope:
        cond.append("brand IN (" + ", ".join(f"'{b}'" for b in scope["brands"]) + ")")
    else:
        cond.append("brand IS NOT NULL")
    if "units" in scope:
        cond.append("unit IN (" + ", ".join(f"'{u}'" for u in scope["units"]) + ")")
    expected = sorted(con.execute(f"SELECT unit, ts, km FROM tel WHERE {' AND '.join(cond)}").fetchall(), key=key)
    assert got == expected and got
