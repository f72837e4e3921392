"""Test that every deterministic job matches its reference SQL definition."""

import pytest

from shelfloom import jobs
from shelfloom.definitions import has_sql_definition, sql_definition
from tests.comparing import assert_matches_sql
from tests.running import submit_concurrently

JOBS_WITH_SQL = [name for name in jobs.__all__ if has_sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, scattered, medium_dir, awkward_dir, empty_dir):
    inputs = {
        "given": (spark, medium_dir),
        "awkward": (scattered, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(case):
        job_name, dataset = case
        session, data_dir = inputs[dataset]
        assert_matches_sql(
            getattr(jobs, job_name)(session, data_dir),
            sql_definition(job_name),
            data_dir,
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_cases = [test.callspec.params for test in selected_tests]
    with submit_concurrently(
        compare_with_sql, [(case["name"], case["tables"]) for case in selected_cases]
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1 AS id, 0.50001::DOUBLE AS share",
        "SELECT 1 AS id, NULL::DOUBLE AS share",
        "SELECT 1::BIGINT AS id, 0.5::DOUBLE AS share",
        "SELECT 1 AS id, 0.5::DOUBLE AS share FROM range(2)",
    ],
)
def test_sql_comparison_detects_mismatches(spark, empty_dir, statement):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.sql("SELECT 1 AS id, 0.5D AS share"), statement, empty_dir
        )
