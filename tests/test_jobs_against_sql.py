"""Compare each deterministic job with its DuckDB query on sample, edge-case and empty input."""

import pytest

from dryspell.plans import (
    clusters,
    clusters_sql,
    indices,
    indices_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    readings,
    readings_sql,
    statistics,
    statistics_sql,
    summaries,
    summaries_sql,
    updates,
    updates_sql,
)
from dryspell.streaming import exports, exports_sql, feed, feed_sql
from tests.support import assert_matches_sql

SQL_MODULES = {
    ingest: ingest_sql,
    readings: readings_sql,
    quality: quality_sql,
    summaries: summaries_sql,
    indices: indices_sql,
    statistics: statistics_sql,
    clusters: clusters_sql,
    updates: updates_sql,
    exports: exports_sql,
    feed: feed_sql,
}

# Each reference SQL statement is named after its job, in upper case.
parametrize_jobs = pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in SQL_MODULES.items()
        for name, job in vars(module).items()
        if callable(job)
        and job.__module__ == module.__name__
        and hasattr(sql_module, name.upper())
    ],
)


@parametrize_jobs
def test_job_matches_sql_on_sample_input(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), statement, sample_dir)


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_input(spark, awkward_dir, job, statement):
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


@parametrize_jobs
def test_job_matches_sql_on_empty_input(spark, empty_dir, job, statement):
    assert_matches_sql(job(spark, empty_dir), statement, empty_dir)
