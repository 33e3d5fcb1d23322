"""Single-machine reference implementations and assertions for checking Spark results."""

import gzip
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared within a rounding tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.num_rows == expected.num_rows
    rtol = {pa.float64(): 1e-10, pa.float32(): 2e-7}
    sort_keys = [
        field.name
        for field in actual.schema
        if field.type not in rtol and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        tbl.sort_by([(name, "ascending") for name in sort_keys])
        for tbl in (actual, expected)
    )
    for name in actual.schema.names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if left.type in rtol:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.fill_null(0),
                right.fill_null(0),
                rtol[left.type],
                1e-12,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def pairwise_auc(labels, scores) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def auc_of(
    scored_df: pd.DataFrame, label_col: str = "is_attributed", score_col: str = "score"
) -> float:
    return pairwise_auc(scored_df[label_col], scored_df[score_col])


def read_csv_parts(folder: str) -> list[list[str]]:
    """Return the lines of each part file under ``folder``, with the files sorted by path."""
    paths = sorted(Path(folder).rglob("part-*"))
    contents = (
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in paths
    )
    return [content.decode().splitlines() for content in contents]


def read_csv_rows(folder: str) -> list[str]:
    return [line for part in read_csv_parts(folder) for line in part[1:]]


def get_physical_plan(df) -> str:
    """Return the initial physical plan, before adaptive query execution modifies it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_proportion_close(successes: int, trials: int, expected_rate: float) -> None:
    assert (
        abs(successes - trials * expected_rate)
        <= 5 * (trials * expected_rate * (1 - expected_rate)) ** 0.5
    )
