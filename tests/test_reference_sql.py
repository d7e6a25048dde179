"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from arenalake.plans import jobs
from arenalake.plans.warehouse import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_over

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, reference_sql(name))
