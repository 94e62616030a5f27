"""Lazy access to every fleet table of one deployment.

``FleetData`` builds each cleaned table as a lazy plan the first time a job
asks for it, from the raw feeds under ``root``. The same object hands the
same plan to every job step, so Spark sees shared sub-plans and reuses their
exchanges. Nothing here runs an action.

When the cleaned tables have already been written by ``refresh_all_feeds``,
``FleetData.from_store`` reads them instead of re-cleaning the raw exports;
that is the setup for very large histories, where cleaning once and reading
typed, compact Parquet many times pays off.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import monthly as M
from fleetlens.operators import scope as SC
from fleetlens.operators.loads import load_rows, trip_rows
from fleetlens.operators.scoring import unit_month_summary
from fleetlens.plans.readings import readings_table
from fleetlens.sources import ingest as I
from fleetlens.sources.exports import read_layouts
from fleetlens.sources.feeds import feed_path, read_feed
from fleetlens.sources.incremental import IncrementalTable
from fleetlens.sources.store import TableStore

# Cleaned tables and the ingest job that writes each.
CLEANED_TABLES = (
    "ingest_telemetry",
    "ingest_speed_events",
    "ingest_trips",
    "ingest_loads",
    "ingest_driving_scores",
    "ingest_repairs",
    "ingest_fuel_purchases",
)


class FleetData:
    """The raw feeds, cleaned tables and default scope of one fleet."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", scope: SC.Scope = SC.Scope(), store: TableStore | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.scope = scope
        self.store = store

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, store: TableStore, scope: SC.Scope = SC.Scope()) -> "FleetData":
        """Use cleaned tables already written to ``store``; raw feeds are read only for audits."""
        return cls(spark, root, scope=scope, store=store)

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name, self.fmt)

    def layouts(self, name: str) -> list[DataFrame]:
        """The raw feed, apart for each header layout of its CSV exports, without the columns these lack."""
        return read_layouts(self.spark, feed_path(self.root, name, self.fmt), name) if self.fmt == "csv" else [self.raw(name)]

    @cached_property
    def _trip_sheets(self) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(I.with_status, self.layouts("route_sheets")))

    def _stored_or(self, table: str, build) -> DataFrame:
        """The stored cleaned table when a store is attached, else the plan that cleans the raw feed."""
        return self.store.read(table) if self.store is not None else build()

    # Cleaned tables -------------------------------------------------------

    @cached_property
    def telemetry(self) -> DataFrame:
        """All readings; those of the warehouse also have ``year``, by which they are stored."""
        if self.store is not None:
            return self._readings.rows()
        return reduce(DataFrame.unionByName, map(I.clean_telemetry, self.layouts("fuel_readings")))

    @cached_property
    def _readings(self) -> IncrementalTable:
        return readings_table(self.store)

    @cached_property
    def month_parts(self) -> DataFrame:
        """The readings' sums by unit, month and brand, from the warehouse where there is one.

        There they are still apart for each file, which is enough for lists, bounds and further sums.
        """
        return self._readings.months() if self.store is not None else M.month_sums(self.telemetry)

    @cached_property
    def months(self) -> DataFrame:
        """The same sums with one row for each unit, month and brand."""
        return M.merged_months(self.month_parts)

    @cached_property
    def history(self) -> DataFrame:
        """Monthly sums of moving readings, the input of all forecasts."""
        return M.history_rows(self.months)

    @cached_property
    def speed_parsed(self) -> DataFrame:
        return I.parse_speed_alerts(self.raw("speed_alerts"))

    @cached_property
    def speed_events(self) -> DataFrame:
        return self._stored_or("ingest_speed_events", lambda: I.speeding_events(self.speed_parsed))

    @cached_property
    def trips(self) -> DataFrame:
        return self._stored_or("ingest_trips", lambda: I.clean_trips(self._trip_sheets))

    @cached_property
    def loads(self) -> DataFrame:
        return self._stored_or("ingest_loads", lambda: I.attribute_loads(self._trip_sheets, self.telemetry))

    @cached_property
    def scores_parsed(self) -> DataFrame:
        return I.parse_score_sheets(self.raw("score_sheets"))

    @cached_property
    def scores(self) -> DataFrame:
        return self._stored_or("ingest_driving_scores", lambda: I.valid_score(self.scores_parsed))

    @cached_property
    def repairs(self) -> DataFrame:
        return self._stored_or("ingest_repairs", lambda: I.clean_repairs(self.raw("repair_orders")))

    @cached_property
    def purchases(self) -> DataFrame:
        return self._stored_or("ingest_fuel_purchases", lambda: I.clean_fuel_purchases(self.raw("fuel_card_log")))

    @cached_property
    def fleet(self) -> DataFrame:
        return I.clean_fleet(self.raw("fleet_units"))

    @cached_property
    def price(self) -> DataFrame:
        return I.fuel_price(self.purchases)

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.raw("price_scenarios")

    def cleaned(self) -> dict[str, DataFrame]:
        """Every cleaned table by the name of the job that writes it."""
        return {
            "ingest_telemetry": self.telemetry.drop("year"),
            "ingest_speed_events": self.speed_events,
            "ingest_trips": self.trips,
            "ingest_loads": self.loads,
            "ingest_driving_scores": self.scores,
            "ingest_repairs": self.repairs,
            "ingest_fuel_purchases": self.purchases,
        }

    # Scope ------------------------------------------------------------------

    @cached_property
    def effective_scope(self) -> SC.Scope:
        """The scope with its year fixed.

        On the typed warehouse the latest year is looked up first, in the
        monthly sums, so it becomes a literal and only that year's folders are
        read. On raw exports the year stays a lazy one-row join.
        """
        if self.scope.year is not None or self.store is None:
            return self.scope
        latest = self.month_parts.agg(F.max("month")).first()[0]
        return self.scope if latest is None else dataclasses.replace(self.scope, year=latest.year)

    @cached_property
    def frame(self) -> DataFrame:
        return SC.scope_frame(self.month_parts, self.effective_scope)

    @cached_property
    def scoped(self) -> DataFrame:
        return SC.scope_telemetry(self.telemetry, self.effective_scope, self.frame)

    @cached_property
    def scoped_months(self) -> DataFrame:
        """The monthly sums inside the scope."""
        return SC.in_scope(self.months, self.effective_scope, self.frame)

    @cached_property
    def scope_summary(self) -> DataFrame:
        """Scoped readings reduced to (unit, month), checkpointed once per job.

        Index features and the alignment of events and scores all read this
        bounded table, made from the monthly sums, not from the readings.
        """
        scoped = SC.in_scope(self.month_parts, self.effective_scope, self.frame)
        return unit_month_summary(scoped).checkpoint(eager=True)

    @cached_property
    def aligned_events(self) -> DataFrame:
        return SC.align_speed_events(self.speed_events, self.scope_summary)

    @cached_property
    def aligned_scores(self) -> DataFrame:
        return SC.align_driving_scores(self.scores, self.scope_summary)

    @cached_property
    def scoped_loads(self) -> DataFrame:
        return SC.scope_loads(self.loads, self.trips, self.scoped_months, self.frame)

    @cached_property
    def scoped_load_rows(self) -> DataFrame:
        return load_rows(self.scoped_loads)

    @cached_property
    def scoped_trip_rows(self) -> DataFrame:
        return trip_rows(self.scoped_loads)

    @cached_property
    def scoped_repairs(self) -> DataFrame:
        return SC.scope_repairs(self.repairs, self.month_parts, self.frame, self.effective_scope)

    @cached_property
    def geo(self) -> DataFrame:
        return SC.geo_events(self.speed_events, self.fleet, self.frame)

    def units(self) -> DataFrame:
        """Distinct non-NULL units of the cleaned readings, any date."""
        return self.month_parts.filter(F.col("unit").isNotNull()).select("unit").distinct()
