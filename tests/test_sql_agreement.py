"""Parity tests: every job with a reference SQL query must return the same rows as that query."""

from importlib import import_module
from pkgutil import walk_packages

import pytest

import scoreloom
from tests.support import assert_same_rows, run_sql


def _discover_jobs_with_sql():
    for module in walk_packages(scoreloom.__path__, "scoreloom."):
        if module.name.endswith("_sql"):
            jobs = import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(import_module(module.name)).items():
                job = getattr(jobs, name.lower(), None)
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and callable(job)
                    and job.__module__ == jobs.__name__
                ):
                    yield pytest.param(job, sql, id=name.lower())


JOBS_WITH_SQL = list(_discover_jobs_with_sql())


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), run_sql(sql, sample_dir))


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_matches_sql_on_partitioned_edge_cases_in_non_utc_session(
    spark, odd_dir, as_on_a_cluster, configure, job, sql
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    assert_same_rows(job(spark, odd_dir), run_sql(sql, odd_dir))
