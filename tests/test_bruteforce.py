"""Jobs checked against plain re-computations: NumPy fits and one index run per month."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import scoring as S
from fleetlens.operators.scope import Scope
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetData
from fleetlens.plans.warehouse import report_store


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def _fit(t, y):
    deg = min(2, len(t) - 1)
    coef = np.polyfit(np.asarray(t, float), np.asarray(y, float), deg)
    return np.poly1d(coef)


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.month - 1 + k
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def test_fleet_forecast_matches_numpy(spark, sf):
    hist = sorted(jobs.monthly_history(spark, sf).collect(), key=lambda r: r.t)
    price = jobs.fuel_price(spark, sf).collect()[0].price
    t = [r.t for r in hist]
    p_l100, p_litres = _fit(t, [r.l100 for r in hist]), _fit(t, [r.litres for r in hist])
    last = hist[-1].month
    h = max(3, 12 - last.month)
    got = sorted(jobs.consumption_forecast(spark, sf).collect(), key=lambda r: r.step)
    assert [r.step for r in got] == list(range(1, h + 1))
    for r in got:
        at = len(t) - 1 + r.step
        assert r.month == _add_months(last, r.step)
        assert r.l100 == pytest.approx(min(max(p_l100(at), 0.0), 100.0), abs=1e-6)
        assert r.litres == pytest.approx(max(p_litres(at), 0.0), rel=1e-9)
        assert r.cost == pytest.approx(r.litres * price, rel=1e-12)


def test_trend_fit_statistics_match_numpy(spark, sf):
    hist = sorted(jobs.monthly_history(spark, sf).collect(), key=lambda r: r.t)
    t = np.array([r.t for r in hist], float)
    y = np.array([r.l100 for r in hist])
    resid = y - _fit(t, y)(t)
    got = jobs.trend_fit(spark, sf).collect()[0]
    assert got.sigma == pytest.approx(np.std(resid), abs=1e-9)
    assert got.r2 == pytest.approx(1 - (resid**2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-9)


def test_unit_forecasts_match_numpy(spark, sf):
    d = FleetData(spark, sf, store=report_store(spark, sf))
    monthly = (
        d.telemetry.filter(F.col("unit").isNotNull() & F.col("ts").isNotNull() & (F.col("km") > 0))
        .groupBy("unit", F.trunc(F.col("ts").cast("date"), "month").alias("month"))
        .agg(F.sum("litres").alias("litres"), F.sum("km").alias("km"))
        .collect()
    )
    series = {}
    for r in monthly:
        series.setdefault(r.unit, []).append(r)
    got = {(r.unit, r.step): r for r in jobs.unit_forecasts(spark, sf).collect()}
    checked = 0
    for unit, rows in series.items():
        rows.sort(key=lambda r: r.month)
        if len(rows) < 2:
            continue
        y = [np.rint(r.litres / r.km * 100 * 100) / 100 for r in rows]
        p = _fit(range(len(rows)), y)
        for step in range(1, max(3, 12 - rows[-1].month.month) + 1):
            expected = min(max(p(len(rows) - 1 + step), 0.0), 100.0)
            assert got[(unit, step)].l100 == pytest.approx(expected, abs=1e-6)
            checked += 1
    assert checked == len(got)


def test_deviation_alert_matches_numpy(spark, sf):
    hist = sorted(jobs.monthly_history(spark, sf).collect(), key=lambda r: r.t)
    monthly = sorted(jobs.monthly_consumption(spark, sf).collect(), key=lambda r: r.month)
    last = monthly[-1]
    earlier = [r for r in hist if r.month < last.month]
    t = np.array([r.t for r in hist], float)
    y = np.array([r.l100 for r in hist])
    sigma = np.std(y - _fit(t, y)(t))
    pred = min(max(_fit([r.t for r in earlier], [r.l100 for r in earlier])(len(earlier)), 0.0), 100.0)
    got = jobs.deviation_alert(spark, sf).collect()[0]
    assert got.eval_month == last.month and got.actual == last.l100
    assert got.predicted == pytest.approx(pred, abs=1e-6)
    assert got.threshold == pytest.approx(1.5 * sigma, abs=1e-9)
    assert got.alert == (abs(last.l100 - pred) > 1.5 * sigma)


def test_monthly_index_history_equals_one_run_per_month(spark, sf):
    store = report_store(spark, sf)
    history = jobs.monthly_index_history(spark, sf).collect()
    by_month = {}
    for r in history:
        by_month.setdefault(r.month, {})[r.unit] = (r.model, r["index"], r["class"])
    year = max(by_month).year
    for month in sorted(by_month)[:3] + sorted(by_month)[-1:]:
        d = FleetData(spark, sf, scope=Scope(year=year, months=(month.month, month.month)), store=store)
        index = S.efficiency_ranking(S.unit_features(d.scoped, d.speed_events, d.scores, d.loads, d.fleet))
        expected = {r.unit: (r.model, r["index"], r["class"]) for r in index.collect()}
        assert by_month[month] == expected


def test_price_scenarios_reprice_every_forecast_month(spark, sf, data_dir):
    fc = jobs.consumption_forecast(spark, sf).collect()
    price = jobs.fuel_price(spark, sf).collect()[0].price
    scenarios = spark.read.parquet(str(data_dir / "sf0.01" / "price_scenarios.parquet")).collect()
    got = {(r.month, r.scenario): r for r in jobs.price_scenario_costs(spark, sf).collect()}
    assert len(got) == len(fc) * len(scenarios)
    for f in fc:
        for s in scenarios:
            r = got[(f.month, s.scenario)]
            sp = price * (1 + s.pct_change / 100)
            assert r.scenario_price == pytest.approx(sp)
            assert r.base_cost_m == pytest.approx(np.rint(f.litres * price / 1e6 * 100) / 100)
            assert r.scenario_cost_m == pytest.approx(np.rint(f.litres * sp / 1e6 * 100) / 100)


def test_forecast_bands_shape(spark, sf):
    rows = sorted(jobs.forecast_bands(spark, sf).collect(), key=lambda r: (r.month, r.kind))
    actual = [r for r in rows if r.kind == "actual"]
    forecast = [r for r in rows if r.kind == "forecast"]
    sigma = jobs.trend_fit(spark, sf).collect()[0].sigma
    assert all(r.lower is None for r in actual[:-1])
    for r in [actual[-1], *forecast]:
        assert r.upper - r.l100 == pytest.approx(1.5 * sigma) and r.l100 - r.lower == pytest.approx(1.5 * sigma)
    first = forecast[0]
    assert first.change == pytest.approx(first.l100 - actual[-1].l100)
    assert first.upper_1s - first.l100 == pytest.approx(sigma)
    assert all(r.change is None and r.lower_1s is None for r in actual + forecast[1:])


def _rank_ok(values, picked, q, n):
    lo, hi = int(np.floor(q * n - 0.01 * n)), int(np.ceil(q * n + 0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == picked]
    return any(max(lo, 1) <= k <= max(hi, 1) for k in ranks)


def test_approx_quantiles_within_rank_error(spark, sf):
    features = jobs.unit_features(spark, sf).collect()
    for r in jobs.approx_consumption_quantiles(spark, sf).collect():
        vals = [f.l100 for f in features if f.model == r.model]
        assert r.units == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q, len(vals))


def test_approx_quadrants_agree_where_unambiguous(spark, sf):
    exact = {r.unit: r for r in jobs.load_productivity(spark, sf).collect()}
    approx = jobs.approx_load_quadrants(spark, sf).collect()
    n = len(approx)
    assert {r.unit for r in approx} == set(exact)
    assert len({(r.med_l100, r.med_kg_km) for r in approx}) == 1
    l100s = [r.l100 for r in approx]
    kgs = [r.kg_km for r in approx]
    assert _rank_ok(l100s, approx[0].med_l100, 0.5, n) and _rank_ok(kgs, approx[0].med_kg_km, 0.5, n)
    for r in approx:
        q = exact[r.unit]
        if q.med_l100 == r.med_l100 and q.med_kg_km == r.med_kg_km:
            assert (r.quadrant, r.priority) == (q.quadrant, q.priority)


def test_unit_scorecard_joins(spark, sf):
    card = {r.unit: r for r in jobs.unit_scorecard(spark, sf).collect()}
    index = {r.unit: r for r in jobs.efficiency_ranking(spark, sf).collect()}
    assert set(card) == set(index)
    spend = {r.unit: r for r in jobs.repair_spend(spark, sf).collect()}
    sev = {r.unit: r for r in jobs.speed_severity(spark, sf).collect()}
    for unit, r in card.items():
        assert r["index"] == index[unit]["index"]
        assert r.spend == (spend[unit].spend if unit in spend else 0.0)
        assert r.events == (sev[unit].events if unit in sev else 0)


def test_score_fit_per_model_matches_numpy(spark, sf):
    pairs = jobs.score_consumption_pairs(spark, sf)
    got = {r.model: r for r in S.score_consumption_fit(pairs, by=("model",)).collect()}
    rows = pairs.collect()
    for model in {r.model for r in rows}:
        x = np.array([r.score for r in rows if r.model == model])
        y = np.array([r.l100 for r in rows if r.model == model])
        if len(x) < 3:
            assert model not in got
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert got[model].slope == pytest.approx(slope, rel=1e-6)
        assert got[model].intercept == pytest.approx(intercept, rel=1e-6)
        assert got[model].r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_geo_filters_and_detail_listing(spark, sf):
    from fleetlens.operators.scope import detail_listing, geo_events

    d = FleetData(spark, sf, store=report_store(spark, sf))
    all_geo = d.geo.collect()
    some = sorted({r.unit for r in all_geo})[:3]
    narrowed = geo_events(d.speed_events, d.fleet, d.frame, units=tuple(some), models=("RT-610",)).collect()
    assert sorted(narrowed) == sorted(r for r in all_geo if r.unit in some and r.model == "RT-610")
    listing = detail_listing(d.geo, ["unit", "ts", "excess"], [F.col("excess").desc(), F.col("unit"), F.col("ts")], limit=5).collect()
    top = sorted(all_geo, key=lambda r: (-r.excess, r.unit, r.ts))[:5]
    assert [(r.position, r.unit, r.excess) for r in sorted(listing, key=lambda r: r.position)] == [
        (i + 1, r.unit, r.excess) for i, r in enumerate(top)
    ]


def test_repair_cost_per_km_matches_plain_totals(spark, sf):
    got = {r.unit: r for r in jobs.unit_repair_cost_per_km(spark, sf).collect()}
    km = {r.unit: r.km for r in jobs.unit_summary(spark, sf).collect()}
    spend = {r.unit: (r.spend, r.repairs, r.model) for r in jobs.repair_spend(spark, sf).collect()}
    assert set(got) == set(km)
    for unit, r in got.items():
        s, n, _ = spend.get(unit, (0.0, 0, None))
        assert (r.spend, r.repairs) == (pytest.approx(s), n)
        assert r.cost_per_1000km == pytest.approx(s * 1000 / km[unit])
    for model in {r.model for r in got.values()}:
        rows = [r for r in got.values() if r.model == model]
        expected = sum(r.spend for r in rows) * 1000 / sum(r.km for r in rows)
        assert all(r.model_cost_per_1000km == pytest.approx(expected) for r in rows)
