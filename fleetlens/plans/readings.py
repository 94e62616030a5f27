"""The warehouse's table of cleaned fuel readings, kept current file by file."""

from __future__ import annotations

from fleetlens.operators.monthly import month_sums
from fleetlens.sources.feeds import RAW_SCHEMAS
from fleetlens.sources.incremental import IncrementalTable, data_files
from fleetlens.sources.ingest import clean_telemetry
from fleetlens.sources.store import TableStore

READINGS = "ingest_telemetry"


def readings_table(store: TableStore) -> IncrementalTable:
    """The cleaned readings of ``store`` with their monthly sums."""
    return IncrementalTable(store, READINGS, RAW_SCHEMAS["fuel_readings"], lambda raw, keep: clean_telemetry(raw, keep=keep), month_sums)


def _not_empty(n_rows: int) -> None:
    if not n_rows:
        raise RuntimeError("the readings table came out empty; the previous tables stay published")


def refresh_readings(store: TableStore, exports: str, full: bool = False) -> int:
    """Bring the readings up to date with the files at ``exports``; returns the raw rows that came."""
    return readings_table(store).refresh(data_files(store.spark, exports), full, _not_empty)
