"""Tests that stacking avoids expensive per-row operations and computes score bin edges only once."""

from unittest.mock import Mock

from pyspark.sql.functions import col

from clickmill.learning import inputs
from clickmill.learning.boosting import TreeSettings
from clickmill.learning.cross_validation import CrossValidation
from clickmill.session import create_small_df
from clickmill.sources.score_files import OOF


def test_extracts_model_name_from_path_without_regex(spark):
    valid_paths = {
        OOF.file_of(model): model
        for model in ("a", "größe", "two\nlines", "x/y_oof.csv", " ")
    }
    invalid_paths = dict.fromkeys(
        [
            None,
            "",
            "oof/_oof.csv",
            "oof/a_oof.csv\n",
            "oof/a_oofxcsv",
            "old/oof/a_oof.csv",
        ]
    )
    paths_df = create_small_df(spark, zip(valid_paths | invalid_paths), "path string")
    model_col = OOF.model_of(col("path"))
    assert (
        dict(paths_df.select("path", model_col).collect())
        == valid_paths | invalid_paths
    )
    assert "regexp" not in str(model_col)


def test_refit_reuses_cross_validation_bin_edges(spark, monkeypatch):
    monkeypatch.setattr(
        inputs, "_bin_edges", bin_edges_spy := Mock(wraps=inputs._bin_edges)
    )
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "id / 200 AS x", "int(id >= 150) AS is_attributed"
    )
    cv = CrossValidation(df, inputs.Predictors(numeric=("x",)), 2)
    settings = TreeSettings(rounds=1, bins=4)
    scored_df = cv.refit(settings, cv.train(settings)).score(df)
    assert (
        scored_df.where("int(score > 0.5) != is_attributed").isEmpty()
        and bin_edges_spy.call_count == 1
    )
