"""Test that every job with a reference query in a ``*_sql`` module matches that query's result."""

import importlib
import importlib.util

import pytest

from riskloom.jobs import all_jobs
from tests.helpers import assert_same_rows, query_duckdb


def jobs_with_reference_sql():
    for name, job in all_jobs().items():
        module_name = f"{job.run.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(job.run, sql, id=name)


@pytest.mark.parametrize(("run", "sql"), list(jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, small_data, run, sql):
    expected = query_duckdb(sql, small_data)
    assert expected
    assert_same_rows(run(spark, small_data), expected)
