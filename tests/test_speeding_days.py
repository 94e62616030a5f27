"""Fuel of speeding days, on readings and events made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators.fuel_analysis import speeding_fuel_cost

READINGS = "unit string, ts timestamp_ntz, km double, litres double"


def _at(day, hour=8):
    return dt.datetime(2025, 3, day, hour)


def test_sides_of_each_unit(spark):
    readings = [
        ("A", _at(1), 100.0, 40.0), ("A", _at(1), 100.0, 40.0), ("A", _at(2), 100.0, 30.0), ("A", _at(3), None, None),
        ("B", _at(1), 100.0, 30.0), (None, _at(1), 50.0, 20.0), ("A", None, 70.0, 20.0), ("C", _at(1), 0.0, 5.0), ("C", _at(2), 10.0, 5.0),
    ]
    # Repeated events, a day without readings, and events without a unit or a time.
    events = [("A", _at(1, 9)), ("A", _at(1, 9)), ("A", _at(9)), ("A", None), (None, _at(1)), ("C", _at(1)), ("D", _at(1))]
    price = spark.createDataFrame([(1000.0,)], "price double")
    found = speeding_fuel_cost(spark.createDataFrame(events, "unit string, ts timestamp_ntz"), spark.createDataFrame(readings, READINGS), price)
    (row,) = found.collect()
    assert (row.unit, row.speeding_days, row.other_days, row.speeding_km) == ("A", 1, 2, 200.0)
    assert (row.speeding_l100, row.other_l100, row.extra_litres, row.extra_cost) == pytest.approx((40.0, 30.0, 20.0, 20000.0))


def test_days_are_not_joined(spark):
    price = spark.createDataFrame([(1000.0,)], "price double")
    found = speeding_fuel_cost(spark.createDataFrame([], "unit string, ts timestamp_ntz"), spark.createDataFrame([], READINGS), price)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 1, plan  # the one with the price
