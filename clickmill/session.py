"""SparkSession setup, shared scratch storage, and helpers for running Spark jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

_SCRATCH_NAME = f"clickmill-scratch-{uuid.uuid4().hex}"
_folder_lock = threading.Lock()
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_tables: ContextVar[list[DataFrame]] = ContextVar("scope_tables")
_concurrency: ContextVar[int] = ContextVar("side_by_side", default=1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any session you build yourself."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A wide feature set, or one chunk of a stream, generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("clickmill").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts until Python exits.
    On a cluster there is no safe default, so the setting is required.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="clickmill-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialized(
    rows: DataFrame, compression: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, compression=compression)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[table] = path
    _scope_tables.get([]).append(table)
    return table


def drop_materialized(table: DataFrame) -> None:
    """Delete the files of a table returned by :func:`materialized`. This is a no-op for any other DataFrame."""
    if path := _scratch_paths.pop(table, None):
        _remove_scratch(table.sparkSession, path)


@contextmanager
def checkpointed(spark: SparkSession, cached: RDD) -> Iterator[None]:
    """Checkpoint a cached RDD to truncate its lineage after its first job, and delete the checkpoint on exit.

    Otherwise every task that reads the cache has to receive and deserialize the whole query that produced it.
    """
    if cached.isCheckpointed():
        raise ValueError("this RDD has a checkpoint already, which is not ours to free")
    shared_folder(spark)
    cached.checkpoint()
    try:
        yield
    finally:
        if path := cached.getCheckpointFile():
            _remove_scratch(spark, path)


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    path = _new_scratch_path(spark)
    try:
        yield path
    finally:
        _remove_scratch(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables materialized inside the block and drop them on exit."""
    tables: list[DataFrame] = []
    token = _scope_tables.set(tables)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for table in tables:
            drop_materialized(table)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and drop any intermediate tables it materialized."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialized, build_fn())


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialized`, but also return the row count, which comes from the Parquet footers."""
    table = materialized(rows)
    return table, table.count()


def stored_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes for a file-backed table, after column pruning."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this process's scratch directory, which is deleted when the JVM exits."""
    folder = f"{shared_folder(spark)}/{_SCRATCH_NAME}"
    with _folder_lock:
        fs = get_file_system(spark, folder)
        path = hadoop_path(spark, folder)
        if not fs.exists(path):
            fs.mkdirs(path)
            fs.deleteOnExit(path)
    return f"{folder}/{uuid.uuid4().hex}"


def _remove_scratch(spark: SparkSession, path: str) -> None:
    get_file_system(spark, path).delete(hadoop_path(spark, path), True)


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop FileSystem for ``path``. PySpark has no public API to list or rename files."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run up to ``max_workers`` independent Spark actions concurrently to keep the cluster utilized.

    Results are returned in the order of ``items``. Worker threads inherit the job group and scheduler pool.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    n_threads = min(len(items), max_workers)
    context = copy_context()
    context.run(_concurrency.set, side_by_side() * n_threads)
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(
                context.copy().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def side_by_side() -> int:
    """Return the concurrency level set by enclosing :func:`map_concurrently` calls, counting the caller's action.

    The value does not decrease as actions finish, so anything derived from it is independent of timing.
    """
    return _concurrency.get()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as one row per fold or trial."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
