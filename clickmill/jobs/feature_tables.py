"""Jobs that persist features for reuse in later runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill.functions.clock import with_time_features
from clickmill.jobs import job
from clickmill.operators.narrowing import INTEGER_BITS, widen_overflowing_types
from clickmill.plans import feature_sets
from clickmill.plans.datasets import select_dataset
from clickmill.plans.feature_sets import FeatureSet
from clickmill.session import drop_materialized, materialized
from clickmill.sources.feature_store import (
    FeatureCache,
    backfill,
    feature_table_name,
    load_feature_table,
    save_feature_table,
    save_materialized_features,
)
from clickmill.sources.tables import (
    CLICK_KEY,
    CODE_COLUMNS,
    LABEL,
    union_logs,
    read_logs,
    read_combined_logs,
)
from clickmill.sources.workspace import Workspace

# In the default type mapping, these counts and categorical codes need 32 bits; the others use 16.
_INT_COLUMNS = (
    "ip",
    "app_count_channel",
    "channel_count_app",
    "prev_app_clicks",
    "future_app_clicks",
)
# These columns have a fixed range that fits in a byte regardless of log size.
_TINYINT_COLUMNS = (LABEL, *feature_sets.TIME_FIELDS)


@job
def feature_table_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset: str = "set20",
    feature_set: str = "behavioural",
) -> DataFrame:
    """Build and save feature tables for a named training set and the test log, then reload the model columns.

    The saved tables also include all categorical code and time columns, so more features can be backfilled later.
    """
    workspace = Workspace(spark, out_dir)
    table_name = feature_table_name(dataset, feature_set)
    train_df, test_df = read_logs(spark, data_dir)
    selected = feature_sets.MODEL_FEATURE_SETS[feature_set]
    extended = FeatureSet(
        selected.name,
        tuple(
            dict.fromkeys((*selected.parts, *CODE_COLUMNS, *feature_sets.TIME_FIELDS))
        ),
    )
    save_feature_table(
        workspace,
        table_name,
        extended.build(union_logs(select_dataset(train_df, dataset), test_df)),
    )
    return load_feature_table(
        workspace, table_name, [*CLICK_KEY, LABEL, *selected.columns]
    )


@job
def feature_table_narrow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Downcast the full feature table to ``types``, save it, and reload only the ``columns`` that models use.

    Columns that would overflow their target integer type are saved with a wider type and listed in the
    ``widened`` column. Categorical codes and counts are cast back to their original types on reload, so the
    output schema does not depend on which columns were widened.
    """
    workspace = Workspace(spark, out_dir)
    feature_set = feature_sets.BEHAVIOURAL
    features_df = feature_set.build(read_combined_logs(spark, data_dir))
    original_types = dict(features_df.drop(*CLICK_KEY).dtypes)
    types = types or {
        column: _get_downcast_type(column, dtype)
        for column, dtype in original_types.items()
    }
    # Only integer casts must be deferred until each column's min and max are known.
    non_int_casts = {
        column: col(column).cast(dtype)
        for column, dtype in types.items()
        if dtype not in INTEGER_BITS
    }
    features_df = materialized(features_df.withColumns(non_int_casts))
    saved_types = widen_overflowing_types(features_df, types)
    table_name = feature_table_name("setfull", f"{feature_set.name}_narrow")
    save_materialized_features(
        workspace,
        table_name,
        features_df.withColumns({c: col(c).cast(saved_types[c]) for c in saved_types}),
    )
    drop_materialized(features_df)
    workspace.report(
        "feature_types",
        types={c: {"mapped": types[c], "saved": saved_types[c]} for c in types},
    )

    columns = columns or [
        LABEL,
        *(c for c in feature_sets.BEHAVIOURAL_MODEL.columns if c in original_types),
    ]
    int_columns = (
        c
        for c in columns
        if saved_types.get(c) in INTEGER_BITS and c not in _TINYINT_COLUMNS
    )
    widened = ",".join(
        f"{column}:{dtype}"
        for column, dtype in sorted(saved_types.items())
        if dtype != types[column]
    )
    output_exprs = {c: col(c).cast(original_types[c]) for c in int_columns} | {
        "widened": lit(widened)
    }
    return load_feature_table(
        workspace, table_name, [*CLICK_KEY, *columns]
    ).withColumns(output_exprs)


def _get_downcast_type(column: str, kind: str) -> str:
    if kind == "double" or column.endswith("nextclick"):
        return "float"
    return (
        "tinyint"
        if column in _TINYINT_COLUMNS
        else "int" if column in _INT_COLUMNS else "smallint"
    )


@job
def feature_table_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a feature table bucketed by ``ip``, then backfill two hourly counts without a log rescan or a shuffle."""
    workspace = Workspace(spark, out_dir)
    base_features = FeatureSet(
        "ip_app", (*CODE_COLUMNS, "day", "hour", feature_sets.IP_APP_COUNT)
    )
    table_name = feature_table_name("setfull", base_features.name)
    save_feature_table(
        workspace,
        table_name,
        base_features.build(read_combined_logs(spark, data_dir)),
        bucket_by="ip",
    )
    return backfill(
        workspace,
        table_name,
        [feature_sets.HOURLY_OS_COUNT, feature_sets.HOURLY_DEVICE_COUNT],
    )


def load_or_compute_features(
    spark: SparkSession, data_dir: str, out_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return the named diversity features for every click, computing only those not cached in ``out_dir``."""
    workspace = Workspace(spark, out_dir)
    clicks_df = read_combined_logs(spark, data_dir)
    features = feature_sets.DIVERSITY.features(*names)
    cache = FeatureCache(workspace, clicks_df)
    computed = cache.ensure(features)
    workspace.report(
        "feature_cache",
        computed=computed,
        reused=[name for name in names if name not in computed],
    )
    return cache.attach(with_time_features(clicks_df), features).select(
        *CLICK_KEY, *names
    )


@job
def feature_cache_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build four features incrementally: the first run caches two, and the second computes only the remaining two."""
    workspace = Workspace(spark, out_dir)
    FeatureCache(workspace, read_combined_logs(spark, data_dir)).ensure(
        feature_sets.DIVERSITY.features("x0", "x1")
    )
    return load_or_compute_features(
        spark, data_dir, workspace.root, ["x0", "x1", "x6", "nextclick"]
    )
