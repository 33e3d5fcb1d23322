"""Test that the narrow feature table downcasts floats before materialization and is written without a sort."""

from unittest.mock import Mock

from pyspark.sql import DataFrameWriter

from clickmill.jobs import feature_tables
from clickmill.jobs.sql import load_statement
from tests.helpers import assert_same_rows, run_sql


def test_downcasts_floats_early_and_writes_splits_without_sorting(
    spark, awkward_dir, workspace, monkeypatch
):
    materialized_spy = Mock(wraps=feature_tables.materialized)
    monkeypatch.setattr(feature_tables, "materialized", materialized_spy)
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        Mock(side_effect=AssertionError("this write sorts its rows")),
    )
    result = feature_tables.feature_table_narrow(spark, awkward_dir, workspace.root)
    assert "double" not in dict(materialized_spy.call_args.args[0].dtypes).values()
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, load_statement("feature_table_narrow"))
    )
