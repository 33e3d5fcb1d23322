"""Feature storage: complete feature tables and a per-feature cache."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, xxhash64
from pyspark.sql.types import StructType

from clickmill.functions.clock import with_time_features
from clickmill.operators.group_features import (
    Feature,
    group_by_key_set,
    aggregate_features,
    with_group_features,
    with_reference_features,
    with_partition_local_features,
)
from clickmill.operators.lookups import Lookup, null_safe_join
from clickmill.operators.slicing import SLICE
from clickmill.session import map_concurrently
from clickmill.sources.buckets import Buckets
from clickmill.sources.tables import CLICK_KEY
from clickmill.sources.workspace import Workspace


def feature_table_name(dataset: str, feature_set: str) -> str:
    return f"features/{dataset}_{feature_set}"


def save_feature_table(
    workspace: Workspace,
    name: str,
    features_df: DataFrame,
    bucket_by: str | None = None,
) -> DataFrame:
    """Publish the train and test features as one table and return it reloaded with its saved schema.

    The table is partitioned by split unless ``bucket_by`` names a column to bucket on. Bucketing costs a shuffle
    at write time but avoids one in every :func:`backfill` of features keyed by that column.
    """
    buckets, df = (
        Buckets.deal(features_df, bucket_by, CLICK_KEY)
        if bucket_by
        else (None, features_df)
    )
    return _publish_table(workspace, name, df, buckets)


def save_materialized_features(
    workspace: Workspace, name: str, features_df: DataFrame
) -> DataFrame:
    """Like :func:`save_feature_table`, for input that is cheap to rescan. One pass per split avoids a sort by split."""
    splits = [split for [split] in features_df.select("split").distinct().collect()]

    def write(path: str) -> None:
        def write_split(split: str) -> None:
            features_df.where(col("split") == split).drop("split").write.parquet(
                f"{path}/split={split}"
            )

        map_concurrently(workspace.spark, write_split, splits)
        _write_metadata(workspace, path, features_df, None)

    workspace.publish(name, write)
    return load_feature_table(workspace, name)


def load_feature_table(
    workspace: Workspace, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a feature table with its saved schema, optionally selecting only ``columns``."""
    path, schema, _ = _read_metadata(workspace, name)
    return (
        workspace.spark.read.schema(schema)
        .parquet(path)
        .select(*(columns or schema.names))
    )


def backfill(workspace: Workspace, name: str, features: Sequence[Feature]) -> DataFrame:
    """Compute missing features from a saved table's own rows and replace it atomically, preserving bucketing."""
    path, schema, buckets = _read_metadata(workspace, name)
    df = load_feature_table(workspace, name)
    missing = [f for f in features if f.name not in schema.names]
    if any(feature.is_sequence for feature in missing):
        raise ValueError(
            "a feature table keeps no click times, so sequence features cannot be added to it"
        )
    if not missing:
        return df
    if buckets is None:
        return _publish_table(
            workspace, name, with_group_features(df, missing, order=CLICK_KEY), None
        )
    return _publish_table(
        workspace,
        name,
        _add_missing_features(
            buckets.read(workspace.spark, path, schema), buckets, missing
        ),
        buckets,
    )


def _add_missing_features(
    df: DataFrame, buckets: Buckets, features: Sequence[Feature]
) -> DataFrame:
    """Add features using windows for groups contained in one bucket, and lookup joins for sliced and other groups."""
    local_features = [
        feature for feature in features if feature.is_windowed_by(buckets.key)
    ]
    result_df = with_partition_local_features(
        df.where(col(SLICE) == 0), local_features, buckets.columns, CLICK_KEY
    )
    if buckets.has_slices:
        sliced_df = df.where(col(SLICE) > 0)
        result_df = result_df.unionByName(
            with_reference_features(sliced_df, sliced_df, local_features, CLICK_KEY)
        )
    result_df = with_reference_features(
        result_df, df, [f for f in features if f not in local_features], CLICK_KEY
    )
    return result_df.select(*df.columns, *(feature.name for feature in features))


def _publish_table(
    workspace: Workspace, name: str, df: DataFrame, buckets: Buckets | None
) -> DataFrame:
    def write(path: str) -> None:
        if buckets:
            buckets.write(df, path)
        else:
            df.write.partitionBy("split").parquet(path)
        _write_metadata(workspace, path, df, buckets)

    workspace.publish(name, write)
    return load_feature_table(workspace, name)


def _write_metadata(
    workspace: Workspace, path: str, df: DataFrame, buckets: Buckets | None
) -> None:
    metadata = {
        **df.drop(SLICE).schema.jsonValue(),
        "buckets": buckets and asdict(buckets),
    }
    workspace.write_json(f"{path}/_schema.json", metadata)


def _read_metadata(
    workspace: Workspace, name: str
) -> tuple[str, StructType, Buckets | None]:
    path = workspace.require(name)
    metadata = workspace.read_json(f"{path}/_schema.json")
    return (
        path,
        StructType.fromJson(metadata),
        Buckets(**metadata["buckets"]) if metadata.get("buckets") else None,
    )


class FeatureCache:
    """Persists each feature of a click table as it completes, so a restart computes only the missing ones.

    The cache key combines the feature definition, the ``scope`` (such as a row range) and a fingerprint
    of the click data, so an entry is never reused for different input. Aggregate features are stored
    with one row per group, sequence features with one row per click.
    """

    def __init__(self, workspace: Workspace, clicks: DataFrame, scope: str = "all"):
        self._workspace = workspace
        self._clicks = with_time_features(clicks)
        # XXH64 skips nulls, so hash the null flags too to distinguish (null, 1) from (1, null).
        row_hash = xxhash64(
            *clicks.columns, *(isnull(column) for column in clicks.columns)
        )
        self._n_rows, fingerprint = clicks.agg(
            count("*"), F.hex(bit_xor(row_hash))
        ).first()
        self._folder = f"feature_cache/{scope}-{self._n_rows}-{fingerprint}"

    def entry_name(self, feature: Feature) -> str:
        if not isinstance(feature.statistic, str):
            raise ValueError(
                f"{feature.name}: a change to a custom statistic would go unnoticed by the cache"
            )
        digest = hashlib.sha256(repr(feature.definition).encode()).hexdigest()[:12]
        return f"{self._folder}/{feature.definition.name}-{digest}"

    def holds(self, feature: Feature) -> bool:
        return (
            isinstance(feature.statistic, str)
            and self._workspace.latest(self.entry_name(feature)) is not None
        )

    def ensure(self, features: Sequence[Feature]) -> list[str]:
        """Compute and save the features that have no committed cache entry, and return their names."""
        missing = [feature for feature in features if not self.holds(feature)]
        map_concurrently(
            self._workspace.spark,
            self._compute,
            dict.fromkeys(f.definition for f in missing),
        )
        return [feature.name for feature in missing]

    def attach(self, df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        """Join cached features to ``df``, which must contain this cache's clicks with their keys and time features."""

        def prepare_lookup(group: list[Feature]) -> Lookup:
            keys = group[0].key_set
            lookup_df = reduce(
                lambda left, right: null_safe_join(left, right, keys, "inner"),
                map(self._load, group),
            )
            return Lookup.prepare(self._clicks, lookup_df, keys)

        aggregates_by_keys = group_by_key_set(
            feature for feature in features if not feature.is_sequence
        )
        for lookup in map_concurrently(
            self._workspace.spark, prepare_lookup, aggregates_by_keys.values()
        ):
            df = lookup.attach(df, spread_by=CLICK_KEY)
        for feature in features:
            if feature.is_sequence:
                # Sequence features have one row per click, so never broadcast them. The merge joins share one sort.
                df = df.join(self._load(feature).hint("merge"), list(CLICK_KEY))
        return df

    def _compute(self, feature: Feature) -> None:
        if feature.is_sequence:
            df = with_group_features(
                self._clicks, [feature], n_rows=self._n_rows
            ).select(*CLICK_KEY, feature.name)
        else:
            df = aggregate_features(self._clicks, [feature])
        self._workspace.publish(
            self.entry_name(feature),
            df.withColumnRenamed(feature.name, "_value").write.parquet,
        )

    def _load(self, feature: Feature) -> DataFrame:
        return self._workspace.load_table(self.entry_name(feature)).withColumnRenamed(
            "_value", feature.name
        )
