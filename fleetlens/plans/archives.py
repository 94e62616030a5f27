"""Loads of exports that do not follow a feed's usual layout, written as typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.readings import readings_table, refresh_readings
from fleetlens.sources import ingest as I
from fleetlens.sources.exports import read_layouts
from fleetlens.sources.store import TableStore


def load_unlabelled_alerts(store: TableStore, raw: DataFrame) -> DataFrame:
    """Speeding events of a vendor feed whose speed column is found by its values."""
    return store.replace("unlabelled_speed_events", I.clean_unlabelled_alerts(raw))


def load_export_archive(store: TableStore, exports: str) -> DataFrame:
    """Typed readings of all CSV exports in a folder, whatever their header layouts."""
    cleaned = [I.clean_telemetry(raw) for raw in read_layouts(store.spark, exports, "fuel_readings")]
    return store.replace("archived_telemetry", reduce(DataFrame.unionByName, cleaned))


def load_trip_archive(store: TableStore, exports: str) -> DataFrame:
    """Typed trips of all CSV exports in a folder, with or without a status column."""
    cleaned = [I.clean_trips(raw) for raw in read_layouts(store.spark, exports, "route_sheets")]
    return store.replace("archived_trips", reduce(DataFrame.unionByName, cleaned))


def refresh_figures(store: TableStore, exports: str, refresh: int) -> DataFrame:
    """Refresh the readings from a folder of exports; one row with what came and what the table holds now."""
    arrived = refresh_readings(store, exports)
    totals = readings_table(store).months().agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("table_rows"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), F.coalesce(F.sum("litres"), F.lit(0.0)).alias("litres"),
    )
    return totals.select(F.lit(refresh).alias("refresh"), F.lit(arrived).cast("long").alias("arrived_rows"), "*")
