"""Fuel use around repairs: right at the edges of the window, and joined without a copy of either side for every task.

All plates, repairs and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators.fuel_analysis import repair_fuel_effect

REPAIRED = dt.datetime(2025, 3, 9, 15, 0)


@pytest.fixture
def stored(spark, tmp_path):
    """(repairs, readings) as stored tables, whose small files invite a broadcast."""
    days = [-31, -30, -30, -1, 0, 1, 30, 31]
    repairs = [(1, "AB1", REPAIRED, 10.0), (1, "AB1", REPAIRED, 10.0), (2, "AB1", REPAIRED + dt.timedelta(1), 5.0), (3, "ZZ9", REPAIRED, 7.0), (4, "AB1", None, 1.0)]
    readings = [("AB1", REPAIRED + dt.timedelta(d), 100.0, 10.0 * (i + 1)) for i, d in enumerate(days)]
    spark.createDataFrame(repairs, "order_id long, unit string, ts timestamp_ntz, amount double").write.parquet(f"{tmp_path}/repairs")
    spark.createDataFrame(readings, "unit string, ts timestamp_ntz, km double, litres double").write.parquet(f"{tmp_path}/readings")
    return spark.read.parquet(f"{tmp_path}/repairs"), spark.read.parquet(f"{tmp_path}/readings")


def test_window_edges(stored):
    found = {r.order_id: r for r in repair_fuel_effect(*stored).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].before_km, found[1].before_l100, found[1].after_km, found[1].after_l100) == (300.0, pytest.approx(30.0), 200.0, pytest.approx(65.0))
    assert found[1].change == pytest.approx(35.0)
    # A day later: the readings 30 days before have left the window, the last one has come in.
    assert (found[2].before_km, found[2].before_l100, found[2].after_km, found[2].after_l100) == (200.0, pytest.approx(45.0), 200.0, pytest.approx(75.0))
    assert (found[3].before_km, found[3].before_l100, found[3].after_km, found[3].change) == (0.0, None, 0.0, None)


def test_days_around_repairs_are_not_broadcast(stored):
    """They are many times as many as the repairs, which the size of the stored file does not show."""
    lines = repair_fuel_effect(*stored)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-")) for i, line in enumerate(lines)}
    above = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    joined = next(i for i in range(above, -1, -1) if depth[i] < depth[above] and "Join" in lines[i])
    assert "SortMergeJoin" in lines[joined]
    assert not any("BroadcastExchange" in lines[i] for i in range(joined, above))
