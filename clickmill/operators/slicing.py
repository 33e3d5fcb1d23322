"""Split skewed groups into ordered slices, so that a window does not process a large group in a single task.

Adaptive query execution handles skewed joins but not skewed windows. Operators in this package partition
their windows by ``(keys, slice)`` instead, and propagate a small amount of state between slices. Slice
boundaries are estimated from a sample. They affect only load balancing, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

SLICE = "_slice"

# Limits on the rows sorted per task. MIN_ROWS_PER_TASK justifies scheduling a task on an idle core;
# MIN_ROWS_PER_QUEUED_TASK justifies creating more tasks than there are cores.
MAX_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 5_000
MIN_ROWS_PER_QUEUED_TASK = 100_000

# The task count used for slicing is clamped to this range, which bounds the sample size and number of boundaries.
# The maximum can be raised in the session config, at the cost of more boundaries in the query plan.
MIN_TASKS = 8
MAX_TASKS_SETTING = "spark.clickmill.maxSlicedTasks"
DEFAULT_MAX_TASKS = 16_384
SLICES_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 32
# Groups up to this size are too small to cause straggler tasks, so they are never split.
SMALL_GROUP_ROWS = 10_000

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the skewed groups of a table. The default instance splits no groups.

    Attributes:
        keys: the grouping columns.
        hot_groups: the key hashes of the groups to split.
        point_type: the schema of a boundary: the key columns followed by the order columns.
        cuts: the inclusive upper bound of each slice as JSON, in ascending order.
    """

    keys: Sequence[str] = ()
    hot_groups: Sequence[int] = ()
    point_type: StructType | None = None
    cuts: Sequence[str] = ()

    def is_split(self) -> Column:
        """Return whether the row belongs to a split group. Only the key columns are read."""
        if not self.cuts or not self.keys:
            return lit(bool(self.cuts))
        return xxhash64(*self.keys).isin(self.hot_groups)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the :data:`SLICE` column: 0 for unsplit groups, otherwise a 1-based slice number in sort order.

        This is a binary search with one projection per step. It stays within whole-stage code generation,
        unlike a higher-order function over the boundaries, which Spark would interpret.
        """
        rows = rows.withColumn(SLICE, lit(0))
        if not self.cuts:
            return rows
        rows = rows.withColumn(
            "_point", when(self.is_split(), struct(*self.point_type.names))
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._as_array(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            in_upper_half = when(get(midpoints, SLICE) < col("_point"), 1).otherwise(0)
            rows = rows.withColumn(SLICE, 2 * col(SLICE) + in_upper_half)
        return rows.withColumn(
            SLICE, col(SLICE) + isnotnull("_point").cast("int")
        ).drop("_point")

    def closes(self) -> Column:
        """Return whether a row from :meth:`assign` equals its slice's upper bound, making it the slice's last row."""
        if not self.cuts:
            return lit(False)
        return get(self._as_array(self.cuts), col(SLICE) - 1).eqNullSafe(
            struct(*self.point_type.names)
        )

    def _as_array(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.point_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for sorting ``n_rows``. Large tables can exceed ``spark.sql.shuffle.partitions``."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK),
        min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_rows // MIN_ROWS_PER_QUEUED_TASK,
        ),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    min_tasks: int = MIN_TASKS,
) -> Slices:
    """Find groups larger than the average rows per task and compute their slice boundaries along ``order``.

    Without ``keys`` the whole table is one group. Boundaries include every ``order`` column, so rows that
    tie on the first one can still be split. Pass ``n_rows`` if it is already known, and increase
    ``min_tasks`` for wide rows, where the row count underestimates the work.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0 or (keys and n_rows <= SMALL_GROUP_ROWS):
        return Slices()
    max_tasks = int(
        rows.sparkSession.conf.get(MAX_TASKS_SETTING, str(DEFAULT_MAX_TASKS))
    )
    n_tasks = min(max_tasks, max(min_tasks, task_count(rows.sparkSession, n_rows)))
    sample_size = min(n_rows, n_tasks * SLICES_PER_TASK * SAMPLED_ROWS_PER_SLICE)
    stride = math.ceil(sample_size / (n_tasks * SLICES_PER_TASK))
    skew_threshold = (
        max(stride * SLICES_PER_TASK, SMALL_GROUP_ROWS * sample_size // n_rows)
        if keys
        else 0
    )

    sample_df = rows.select(*keys, *order).sample(sample_size / n_rows, seed=0)
    sorted_points = sort_array(collect_list(struct(*keys, *order)))
    hot_groups, cuts = (
        sample_df.groupBy((xxhash64(*keys) if keys else lit(0)).alias("_group"))
        .agg(
            count("*").alias("_rows"),
            F.filter(sorted_points, lambda _, i: (i + 1) % stride == 0).alias("_cuts"),
        )
        .where(col("_rows") > skew_threshold)
        .agg(
            collect_list("_group"),
            transform(
                sort_array(flatten(collect_list("_cuts"))),
                lambda cut: to_json(cut, _MICROSECOND_TIMESTAMP_OPTIONS),
            ),
        )
        .first()
    )
    return Slices(tuple(keys), hot_groups, sample_df.schema, cuts)
