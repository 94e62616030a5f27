"""Reports clean and read only the feeds that they use, and text is trimmed without regular expressions."""

from __future__ import annotations

import shutil

import pytest

from fleetlens.functions.text import export_number_text, strip
from fleetlens.plans import jobs
from fleetlens.plans.warehouse import Warehouse
from fleetlens.sources.feeds import read_feed
from fleetlens.sources.ingest import clean_telemetry


@pytest.fixture(scope="module")
def feeds(data_dir, tmp_path_factory):
    """A copy of the smallest feeds, which no report has read yet."""
    return shutil.copytree(data_dir / "sf0.001", tmp_path_factory.mktemp("feeds") / "new").as_posix()


def test_only_the_feeds_of_a_report_are_cleaned(spark, feeds):
    assert jobs.scope_repairs(spark, feeds).count() > 0
    store = Warehouse(spark, feeds)
    assert store.latest("ingest_repairs")
    assert not [t for t in ("ingest_speed_events", "ingest_trips", "ingest_loads", "ingest_fuel_purchases") if store.latest(t)]
    assert store.read("ingest_trips").count() > 0  # cleaned now that it is read


def test_score_reports_read_no_single_readings(spark, feeds):
    for job in (jobs.score_consumption_pairs, jobs.score_consumption_fit):
        files = job(spark, feeds).inputFiles()
        assert files and not [f for f in files if "/ingest_telemetry_rows/" in f]


def test_class_counts_work_out_features_once(spark, feeds):
    counts = jobs.class_counts(spark, feeds)
    assert not counts.inputFiles()  # index and flags read the finished features, not the feeds behind them
    assert sum(r.units for r in counts.collect()) == jobs.unit_features(spark, feeds).count()


def test_trimming_needs_no_regular_expression(spark, feeds):
    texts = [" \t AB 1​\r\n", "", " ﻿ ", "x", None, "\x0b\x0c1.234,5 "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: (r.s, r.n) for r in df.select("i", strip(df.t).alias("s"), export_number_text(df.t).alias("n")).collect()}
    assert [found[i][0] for i in range(6)] == ["AB 1", "", "", "x", None, "1.234,5"]
    assert found[5][1] == "1234.5"
    plan = clean_telemetry(read_feed(spark, feeds, "fuel_readings"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == plan.count("regexp_replace(upper(plate")
