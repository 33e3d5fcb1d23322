"""Tests that jobs with deterministic output match their reference SQL queries."""

import pytest

from clickmill.jobs import get_job_registry
from clickmill.jobs.sql import load_statement
from tests.helpers import assert_same_rows, run_sql


def assert_job_matches(spark, name, data_dir):
    expected = run_sql(data_dir, load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(get_job_registry()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "features_app_channel",
        "feature_cache_resume",
        "label_encode",
        "lookup_ip_counts",
        "ingest_click_files",
        "number_file_rows",
        "blend_rank",
    ],
)
def test_job_matches_sql_without_broadcast_joins(
    spark, awkward_dir, always_slice, never_broadcast, name
):
    assert_job_matches(spark, name, awkward_dir)
