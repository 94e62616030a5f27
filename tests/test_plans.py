"""Physical plans stay JVM-side, avoid Cartesian products and push date filters to the scan."""

from __future__ import annotations

import pytest

from fleetlens.plans import jobs

PLANNED_JOBS = (
    "unit_summary",
    "monthly_index_history",
    "load_productivity",
    "speeding_hotspots",
    "model_forecasts",
    "repair_listing",
    "key_audit",
    "ingest_funnel",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan, f"{name} plan has {node}"


def test_scope_year_reaches_the_parquet_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # show filters in full
    df = jobs.consumption_pivot(spark, str(data_dir / "sf0.01"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line and "l100#" in line]
    assert scans
    for line in scans:
        assert "GreaterThanOrEqual(ts,2025" in line.split("PushedFilters: ")[1] and "(year#" in line.split("PartitionFilters: ")[1]
        columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "plate" not in columns and "company" not in columns


def test_monthly_reports_read_no_readings(spark, data_dir):
    for job in (jobs.monthly_consumption, jobs.fleet_kpis, jobs.deviation_alert, jobs.scope_repairs, jobs.scope_facets):
        files = job(spark, str(data_dir / "sf0.01")).inputFiles()
        assert files and not [f for f in files if "/ingest_telemetry_rows/" in f], job.__name__
