"""The cleaned-table warehouse that report jobs read.

Raw exports are text; parsing them is the most expensive step of every
report. The cleaning jobs therefore run once per version of the raw feeds
and write typed, compact Parquet tables; reports read those, with column
pruning and filter pushdown on typed columns. A table is cleaned when a report
first reads it, so no report waits for feeds that it does not use.

Each table's folder is named after a fingerprint of the feeds it is made
from, so a changed feed has only its own tables cleaned again, and a stale
table is never read. The readings, by far the largest table, are kept file by
file: only new and changed exports are cleaned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.context import CLEANED_TABLES, FleetData
from fleetlens.plans.readings import READINGS, readings_table, refresh_readings
from fleetlens.sources import ingest as I
from fleetlens.sources.feeds import RAW_FEEDS, feed_path
from fleetlens.sources.incremental import data_files
from fleetlens.sources.store import TableStore, shared_folder

# Bumped whenever a cleaning rule or the warehouse layout changes, so older warehouses are not reused.
CLEANING_VERSION = "6"
# The feeds that each cleaned table depends on; other tables depend on all of them.
TABLE_FEEDS = {
    "ingest_speed_events": ("speed_alerts",),
    "ingest_trips": ("route_sheets",),
    "ingest_loads": ("route_sheets", "fuel_readings"),
    "ingest_driving_scores": ("score_sheets",),
    "ingest_repairs": ("repair_orders",),
    "ingest_fuel_purchases": ("fuel_card_log",),
    "fuel_price": ("fuel_card_log",),
}


def feed_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Hash of the names, sizes and modification times of the files of every raw feed under ``root``."""
    found = {name: data_files(spark, feed_path(root, name)) for name in (*RAW_FEEDS, "fleet_units")}
    return {name: hashlib.sha1(repr(files).encode()).hexdigest()[:16] for name, files in found.items()}


class Warehouse(TableStore):
    """The tables made from the current raw feeds under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        home = hashlib.sha1(f"{CLEANING_VERSION}|{root.rstrip('/')}".encode()).hexdigest()[:16]
        super().__init__(spark, f"{shared_folder(spark)}/fleetlens/warehouse/{home}")
        self._root = root
        self._versions = feed_versions(spark, root)

    @property
    def version(self) -> str:
        """Changes with any feed."""
        return f"{self.warehouse}|{self._versions}"

    def folder(self, table: str) -> str:
        if table.startswith(READINGS):
            return super().folder(table)  # keeps a list of its files
        versions = [self._versions[feed] for feed in TABLE_FEEDS.get(table, tuple(self._versions))]
        return f"{super().folder(table)}/{hashlib.sha1(repr(versions).encode()).hexdigest()[:16]}"

    def read(self, table: str) -> DataFrame:
        """The table as last written; a cleaned table that the current feeds lack is written first."""
        if table == READINGS:
            return readings_table(self).rows().drop("year")
        if table in CLEANED_TABLES and self.latest(table) is None:
            return write_cleaned(self.spark, self._root, self, (table,))[table]
        return super().read(table)


def clustered(df: DataFrame) -> DataFrame:
    """Order rows by time inside each written file (no shuffle).

    Parquet keeps min and max statistics per row group; with time-ordered
    row groups, a report's pushed-down date range skips most of a large
    history instead of reading it.
    """
    return df.sortWithinPartitions("ts") if "ts" in df.columns else df


def write_cleaned(spark: SparkSession, root: str, store: TableStore, tables: Sequence[str] = CLEANED_TABLES) -> dict[str, DataFrame]:
    """Clean the raw feeds of ``tables`` and publish each table as a new complete load.

    The readings are written first and must not be empty; the other tables
    are then written concurrently (each is an independent Spark job, so
    they share the cluster instead of queueing), with the monthly loads
    using the written readings as their list of known units. Returns each
    table as read back from its new load.
    """
    written = {}
    if READINGS in tables:
        refresh_readings(store, feed_path(root, "fuel_readings"), full=True)
        written[READINGS] = readings_table(store).rows().drop("year")
    raw = FleetData(spark, root)
    raw.telemetry = readings_table(store).months()  # all that the loads need of them: the units
    pending = {name: clustered(df) for name, df in raw.cleaned().items() if name in tables and name != READINGS}
    if pending:
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            futures = {name: pool.submit(store.replace, name, df) for name, df in pending.items()}
            for name, future in futures.items():
                written[name] = future.result()
    if "ingest_fuel_purchases" in written:
        written["fuel_price"] = store.replace("fuel_price", I.fuel_price(written["ingest_fuel_purchases"]))
    return written


def report_store(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse of the current raw feeds, with its readings brought up to date; other tables follow when read."""
    store = Warehouse(spark, root)
    refresh_readings(store, feed_path(root, "fuel_readings"))
    return store


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    counts = [df.agg(F.lit(name).alias("table"), F.count("*").cast("long").alias("n_rows")) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
