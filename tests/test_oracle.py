"""Each job with reference SQL gives the same rows as DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from fleetlens.plans import jobs
from fleetlens.plans.oracle import oracle_queries
from fleetlens.sources.feeds import RAW_FEEDS
from fleetlens.streaming import feeds as streams

TABLES = RAW_FEEDS + ("fleet_units", "price_scenarios")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "is_finite"):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _close(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = str(data_dir / folder)
    job = getattr(jobs, name, None) or getattr(streams, name)
    got = _sorted(job(spark, path).collect())
    expected = _sorted(_duck(path, oracle_queries()[name]))
    assert _close(got, expected), f"{name}: {len(got)} rows vs {len(expected)} expected; first diff " + str(
        next(((a, b) for a, b in zip(got, expected) if a != b), None)
    )
