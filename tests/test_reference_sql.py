"""Every job with reference SQL returns what DuckDB computes over the same tables."""

import os

import duckdb
import pytest

from featurelab.plans.catalog import with_reference_sql
from frames import frames_match

TABLES = ["urls", "url_raw", "model_runs", "preprocessing_log", "url_scores"]
JOBS = with_reference_sql()


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = JOBS[name]
    ok, why = frames_match(job(spark, sf001).toPandas(), duck.execute(sql).fetchdf())
    assert ok, why
