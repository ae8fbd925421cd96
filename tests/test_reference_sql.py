"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

import tablecompare as tc
from sirenspark.plans import feed, messages, reference_sql, reference_sql_names, training, upkeep

JOB_MODULES = (training, feed, messages, upkeep)

# The streaming jobs' SQL is checked in test_streaming against a stream run.
STREAM_ONLY = {"classify_message_stream", "classify_stream_restart"}


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


BATCH_NAMES = [n for n in reference_sql_names() if n not in STREAM_ONLY]


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return tc.duckdb_views(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return tc.duckdb_views(odd_dir)


def check(spark, con, data_dir, name):
    df = job(name)(spark, data_dir)
    only_spark, only_duck, n_spark, n_duck = tc.diff(df, con, reference_sql(name))
    assert not only_spark and not only_duck, (
        f"{name}: {n_spark} vs {n_duck} rows; spark-only {list(only_spark)[:3]}; duck-only {list(only_duck)[:3]}")


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_matches_reference_sql(spark, duck_small, sf_small, name):
    check(spark, duck_small, sf_small, name)


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, name):
    check(spark, duck_odd, odd_dir, name)
