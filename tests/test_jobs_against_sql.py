"""Compare every job that has an equivalent SQL query against its DuckDB result."""

import importlib
import importlib.util

import pytest

from tabulon.__main__ import find_jobs
from tests.support import assert_same_rows, run_sql


def find_jobs_with_sql():
    for name, job in find_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module) and (
            sql := getattr(importlib.import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize("job, sql", list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, tables, job, sql):
    expected = run_sql(tables, sql)
    assert expected.num_rows
    assert_same_rows(job(spark, tables), expected)
