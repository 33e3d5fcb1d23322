"""Test that the number of examples per training task is bounded, regardless of how well they compress."""

import pytest
from pyspark.sql.functions import spark_partition_id

from clickmill.learning.inputs import MIN_ROWS_PER_TASK, ColumnLayout, Predictors


@pytest.fixture
def one_core(spark):
    """Partition file scans as if only one core were available."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_partition_size_is_bounded_for_highly_compressible_examples(spark, one_core):
    df = spark.range(0, 2_200_000, 1, 1).selectExpr(
        "id % 3 AS x", "int(id % 2) AS is_attributed"
    )
    examples = ColumnLayout.learn(df, Predictors(numeric=("x",)), bins=100).examples(df)
    partition_sizes = [
        size
        for _, size in examples.vectors.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_200_000
        and max(partition_sizes) <= 32 * MIN_ROWS_PER_TASK
    )
