"""Compare each job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from snapsight.plans import (
    baseline_sql,
    features_sql,
    formations_sql,
    incremental_sql,
    ingest_sql,
    model_inputs_sql,
    quality_sql,
    statistics_sql,
)
from snapsight.plans.catalog import JOBS
from tests.helpers import assert_same_rows, run_sql
from tests.samples import write_tables

SQL_MODULES = (
    baseline_sql,
    features_sql,
    formations_sql,
    incremental_sql,
    ingest_sql,
    model_inputs_sql,
    quality_sql,
    statistics_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}

parametrize_sql_jobs = pytest.mark.parametrize("name", STATEMENTS)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def assert_job_matches_sql(spark, job_name, data_dir):
    expected = run_sql(STATEMENTS[job_name], data_dir)
    assert_same_rows(JOBS[job_name](spark, data_dir), expected)
    return expected.num_rows


@parametrize_sql_jobs
def test_matches_sql_on_realistic_season(spark, name, small_dir):
    assert assert_job_matches_sql(spark, name, small_dir) > 0


@parametrize_sql_jobs
def test_matches_sql_on_messy_tables_with_large_data_plans(
    spark, name, messy_dir, like_large_data
):
    assert assert_job_matches_sql(spark, name, messy_dir) > 0


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
