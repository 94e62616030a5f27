"""Readings kept current file by file: equal to a full reload, and whole whatever stops a refresh.

The readings are those of the test data, dealt into made-up export files.
"""

from __future__ import annotations

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.median import exact_medians
from fleetlens.operators.scope import Scope, scope_frame, scope_telemetry
from fleetlens.plans.readings import readings_table, refresh_readings
from fleetlens.sources.ingest import clean_telemetry
from fleetlens.sources.store import TableStore


def _counted(df):
    return Counter(tuple(r) for r in df.select("unit", "ts", "km", "litres", "l100", "brand", "company").collect())


@pytest.fixture
def landing(spark, data_dir, tmp_path):
    """(store, exports folder, write(name, rows)) over the smallest readings, in three parts."""
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "fuel_readings.parquet")).withColumn("_part", F.abs(F.hash("exported_at")) % 3)

    def write(name, condition):
        rows.where(condition).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/exports/{name}")

    return TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/exports", write


def test_refreshes_equal_a_full_reload(spark, landing):
    store, exports, write = landing
    cleaned = []

    def whole():
        return _counted(clean_telemetry(spark.read.option("recursiveFileLookup", True).parquet(exports)))

    write("a", "_part = 0")
    write("empty", "false")
    assert refresh_readings(store, exports) > 0
    assert _counted(readings_table(store).rows()) == whole()
    before = {r.source: r.load for r in readings_table(store).current()}
    assert refresh_readings(store, exports) == 0
    write("b", "_part = 1 AND unix_date(date(exported_at)) % 2 = 0")
    cleaned.append(refresh_readings(store, exports))
    assert _counted(readings_table(store).rows()) == whole()
    write("b", "_part = 1")
    cleaned.append(refresh_readings(store, exports))
    after = {r.source: r.load for r in readings_table(store).current()}
    assert before.items() <= after.items()  # files that stayed were not cleaned again
    assert cleaned[0] < cleaned[1]
    assert _counted(readings_table(store).rows()) == whole()
    sums = readings_table(store).months().agg(F.sum("n_rows"), F.sum("km")).first()
    rows = readings_table(store).rows()
    assert sums[0] == rows.count() and sums[1] == pytest.approx(rows.agg(F.sum("km")).first()[0])


def test_sums_of_a_load_stay_in_few_files(spark, landing, tmp_path):
    store, exports, write = landing
    for part in range(3):
        write(f"p{part}", f"_part = {part}")
    raw = spark.read.option("recursiveFileLookup", True).parquet(exports)
    assert refresh_readings(store, exports) == raw.count()  # rows that cleaning drops count too
    (load,) = (tmp_path / "store" / "ingest_telemetry_months").iterdir()
    assert not [p for p in load.iterdir() if p.is_dir()]
    write("p1", "_part = 1 AND unix_date(date(exported_at)) % 2 = 0")  # the others of its load stay
    refresh_readings(store, exports)
    sums = readings_table(store).months().agg(F.sum("n_rows"), F.sum("km")).first()
    rows = readings_table(store).rows()
    assert sums[0] == rows.count() and sums[1] == pytest.approx(rows.agg(F.sum("km")).first()[0])


def test_stopped_refresh_changes_nothing(spark, landing, monkeypatch):
    store, exports, write = landing
    write("a", "_part = 0")
    refresh_readings(store, exports)
    held = _counted(readings_table(store).rows())
    write("b", "_part = 1")
    original = TableStore.write

    def stop_before_the_list(self, table, *args):
        if table.endswith("_files"):
            raise OSError("stopped")
        return original(self, table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", stop_before_the_list)
        with pytest.raises(OSError, match="stopped"):
            refresh_readings(store, exports)
    assert _counted(readings_table(store).rows()) == held
    refresh_readings(store, exports)
    assert _counted(readings_table(store).rows()) == _counted(clean_telemetry(spark.read.option("recursiveFileLookup", True).parquet(exports)))
    write("a", "false")
    write("b", "false")
    with pytest.raises(RuntimeError):
        refresh_readings(store, exports)
    assert sum(_counted(readings_table(store).rows()).values()) > sum(held.values())


def test_scope_reads_only_its_year(landing):
    store, exports, write = landing
    write("a", "true")
    refresh_readings(store, exports)
    table = readings_table(store)
    literal = scope_telemetry(table.rows(), Scope(year=2024), scope_frame(table.months(), Scope(year=2024)))
    latest = scope_telemetry(table.rows(), Scope(), scope_frame(table.months()))
    for scoped, shown in ((literal, "(year#"), (latest, "dynamicpruning")):
        plan = scoped._jdf.queryExecution().executedPlan().toString()
        assert shown in plan.split("PartitionFilters: ", 1)[1].split("PushedFilters", 1)[0], plan
    assert {r.y for r in latest.select(F.year("ts").alias("y")).distinct().collect()} == {2025}


@pytest.mark.parametrize("values", [[], [3.0], [1.0, 2.0], [5.0, 5.0, 5.0, 7.25], [-2500.5, 0.0, None, 1e6, float("nan"), 0.1], [float(x % 37) / 4 for x in range(500)]])
def test_exact_medians(spark, values):
    df = spark.createDataFrame([(v, 2.0 * i) for i, v in enumerate(values)], "a double, b double")
    used = [v for v in values if v is not None and v == v]
    row = exact_medians(df, ["a", "b"]).first()
    assert row.n == len(values)
    assert row.med_a == (statistics.median(used) if used else None)
    assert row.med_b == (statistics.median([2.0 * i for i in range(len(values))]) if values else None)
