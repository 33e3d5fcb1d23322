"""Tests that block-wise logistic regression for large click logs matches MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF
from clickmill.learning.token_logistic import hash_to_buckets


def make_synthetic_clicks(
    spark, label_expr="int(pmod(hash(id), 100) < 5 + 6 * (id % 7))"
):
    """Generate labeled rows with up to four tokens, including empty arrays and duplicate tokens."""
    tokens_expr = "array(concat('a', id % 7), concat('bb', id % 40), concat('a', id % 3), concat('ccccc', id % 300))"
    columns = (
        f"slice({tokens_expr}, 1, int(id % 11)) AS tokens",
        f"{label_expr} AS is_attributed",
    )
    return spark.range(0, 3_000, 1, 2).selectExpr("id", *columns)


@pytest.mark.parametrize("width", [2**18, 1_000])
def test_hash_to_buckets_matches_hashing_tf(spark, width):
    tokens = [
        None,
        "größe",
        "語",
        *("XAXOCXC12_NA_480"[:length] for length in range(17)),
    ]
    assert list(hash_to_buckets(pa.array(tokens), width)) == list(
        map(HashingTF(numFeatures=width).indexOf, tokens)
    )
