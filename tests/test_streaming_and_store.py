"""Streams give the batch result and survive restarts; table loads replace whole tables."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start
from fleetlens.sources import ingest as I
from fleetlens.sources.feeds import read_feed
from fleetlens.sources.store import TableStore, shared_folder
from fleetlens.streaming import feeds


def _split(src: str, dest: str, parts: int, sort_by: str | None = None) -> list[str]:
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_telemetry_stream_equals_batch_after_restart(spark, data_dir):
    src = str(data_dir / "sf0.001" / "fuel_readings.parquet")
    all_parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    paths = _split(src, all_parts, 4, sort_by="exported_at")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    home = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    import shutil

    for p in paths[:2]:
        shutil.copy(p, landing)
    feeds.run_telemetry_monthly(spark, landing, home, files_per_batch=1)
    for p in paths[2:]:
        shutil.copy(p, landing)
    got = feeds.run_telemetry_monthly(spark, landing, home, files_per_batch=1)

    readings = I.clean_telemetry(read_feed(spark, str(data_dir / "sf0.001"), "fuel_readings"))
    batch = feeds.with_ratio(feeds.monthly_state(readings))
    assert _tuples(got) == _tuples(batch)
    # The totals are those of the plain batch aggregate too.
    plain = readings.filter(F.col("unit").isNotNull() & F.col("ts").isNotNull()).groupBy(
        "unit", month_start(F.col("ts")).alias("month")
    ).agg(F.sum("litres").alias("litres"), F.sum("km").alias("km"))
    totals = {(r.unit, r.month): (r.litres, r.km) for r in plain.collect()}
    for r in got.collect():
        assert (r.litres, r.km) == pytest.approx(totals[(r.unit, r.month)])


def test_speeding_stream_appends_each_row_once(spark, data_dir):
    src = str(data_dir / "sf0.001" / "speed_alerts.parquet")
    all_parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    paths = _split(src, all_parts, 3)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    home = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    import shutil

    shutil.copy(paths[0], landing)
    feeds.run_speeding_events(spark, landing, home)
    feeds.run_speeding_events(spark, landing, home)
    for p in paths[1:]:
        shutil.copy(p, landing)
    got = feeds.run_speeding_events(spark, landing, home)
    batch = I.clean_speed_events(read_feed(spark, str(data_dir / "sf0.001"), "speed_alerts"))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_streams_count_files_that_land_with_an_old_date(spark, data_dir):
    import os
    import shutil
    import time

    for feed, run in (("speed_alerts", feeds.run_speeding_events), ("fuel_readings", feeds.run_telemetry_monthly)):
        src = str(data_dir / "sf0.001" / f"{feed}.parquet")
        new, old = _split(src, tempfile.mkdtemp(prefix="parts-", dir="/tmp"), 2)
        landing, home = (tempfile.mkdtemp(prefix=x, dir="/tmp") for x in ("landing-", "stream-"))
        shutil.copy(new, landing)
        run(spark, landing, home)
        copy = shutil.copy(old, landing)
        os.utime(copy, (time.time() - 21 * 86400,) * 2)
        got = run(spark, landing, home)
        whole = run(spark, src, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
        assert got.count() == whole.count() and got.exceptAll(whole.select(got.columns)).isEmpty(), feed


def test_store_publishes_whole_loads(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-", dir=shared_folder(spark).replace("file:", "")))
    first = spark.range(5).withColumnRenamed("id", "x")
    store.replace("t", first)
    assert sorted(r.x for r in store.read("t").collect()) == list(range(5))
    store.replace("t", spark.range(3).withColumnRenamed("id", "x"))
    assert sorted(r.x for r in store.read("t").collect()) == list(range(3))
    assert len(store.complete_loads("t")) == 2
    empty = store.replace("e", first.filter("x < 0"))
    assert empty.count() == 0 and store.read("e").columns == ["x"]


def test_refresh_rejects_a_feed_without_readings(spark, data_dir):
    from fleetlens.plans.warehouse import write_cleaned

    root = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    for name in ("speed_alerts", "route_sheets", "score_sheets", "repair_orders", "fuel_card_log", "fleet_units", "price_scenarios"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    spark.read.parquet(str(data_dir / "sf0.001" / "fuel_readings.parquet")).limit(0).write.parquet(f"{root}/fuel_readings.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    store.replace("ingest_telemetry", spark.range(3))
    with pytest.raises(RuntimeError):
        write_cleaned(spark, root, store)
    assert store.read("ingest_telemetry").count() == 3
    assert store.latest("ingest_trips") is None


def test_continuous_stream_picks_up_new_files(spark, data_dir):
    src = str(data_dir / "sf0.001" / "speed_alerts.parquet")
    paths = _split(src, tempfile.mkdtemp(prefix="parts-", dir="/tmp"), 2)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    home = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    import shutil

    shutil.copy(paths[0], landing)
    query = feeds.start_speeding_events(spark, landing, home, every="1 second")
    try:
        query.processAllAvailable()
        shutil.copy(paths[1], landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{home}/table")
    batch = I.clean_speed_events(read_feed(spark, str(data_dir / "sf0.001"), "speed_alerts"))
    assert got.count() == batch.count()


def test_interrupted_load_is_never_read_and_rerun_is_identical(spark, data_dir):
    from fleetlens.plans.warehouse import write_cleaned

    root = str(data_dir / "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    first = {name: rows(df) for name, df in write_cleaned(spark, root, store).items()}
    # A load folder whose job stopped before committing: files but no completion marker.
    spark.range(3).write.parquet(f"{store.warehouse}/ingest_trips/load=99999999999999999999-stopped")
    import pathlib

    (pathlib.Path(store.warehouse.replace("file:", "")) / "ingest_trips/load=99999999999999999999-stopped/_SUCCESS").unlink()
    fresh = TableStore(spark, store.warehouse)
    assert "stopped" not in fresh.complete_loads("ingest_trips")[-1]
    again = {name: rows(df) for name, df in write_cleaned(spark, root, fresh).items()}
    assert again == first
    assert len(fresh.complete_loads("ingest_trips")) == 2
