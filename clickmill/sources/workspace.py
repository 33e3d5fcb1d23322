"""A versioned output folder in which tables, models and reports are replaced atomically.

Every write goes to a new folder ``<root>/<name>/v00001``, ``v00002``, ... and is committed by creating a
marker file. Readers use the latest committed version. A job that fails midway therefore leaves the
previous version current, and a table can be rebuilt from itself. A workspace can delete only the
versions it published itself. Pre-existing versions are left to the storage retention policy.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import get_file_system, hadoop_path, shared_folder

logger = logging.getLogger("clickmill")

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class Workspace:
    """Named, versioned outputs under ``root`` on any Hadoop-compatible file system.

    If ``root`` is omitted, outputs go to a new folder inside the session's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{shared_folder(spark)}/clickmill-{uuid.uuid4().hex}"
        )
        self._as_path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, self.root)
        self._own_versions: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def children(self, name: str) -> list[str]:
        """List the entry names directly under the folder ``name``, or return an empty list if it does not exist."""
        folder = self._as_path(self.path(name))
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def make_folder(self, name: str) -> str:
        self._files.mkdirs(self._as_path(self.path(name)))
        return self.path(name)

    def move_in(self, source: str, name: str) -> None:
        """Rename a fully written folder to ``name`` so that its files become visible atomically."""
        if not self._files.rename(
            self._as_path(source), self._as_path(self.path(name))
        ):
            raise OSError(f"cannot move {source} to {self.path(name)}")

    def publish(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Write a new version of ``name`` with ``write_fn``, commit it, and return its path."""
        path = self._version_path(name, max(self._versions(name), default=0) + 1)
        write_fn(path)
        self._files.createNewFile(self._as_path(f"{path}/{_COMMIT_MARKER}"))
        self._own_versions.append(path)
        return path

    def retire(self, name: str, keep_paths: Collection[str]) -> None:
        """Delete the versions this instance published under the folder ``name``, except those in ``keep_paths``."""
        for path in [
            path
            for path in self._own_versions
            if path.startswith(self.path(f"{name}/"))
        ]:
            if path not in keep_paths:
                self._own_versions.remove(path)
                # Delete the commit marker first so that readers ignore a partially deleted version.
                self._files.delete(self._as_path(f"{path}/{_COMMIT_MARKER}"), False)
                self._files.delete(self._as_path(path), True)

    def size_of(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._files.getContentSummary(self._as_path(path)).getLength()

    def published(self, name: str) -> Iterator[str]:
        """Yield the paths of the committed versions of ``name``, newest first."""
        for version in sorted(self._versions(name), reverse=True):
            path = self._version_path(name, version)
            if self._files.exists(self._as_path(f"{path}/{_COMMIT_MARKER}")):
                yield path

    def latest(self, name: str) -> str | None:
        return next(self.published(name), None)

    def readable(self, name: str) -> str | None:
        """Resolve the read path for ``name``, whether it was published here or written by an external program."""
        return self.latest(name) if self._versions(name) else self.path(name)

    def require(self, name: str) -> str:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {self.path(name)}")
        return path

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return the reloaded table."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def load_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.require(name))

    def write_json(self, path: str, content: Any) -> None:
        stream = self._files.create(self._as_path(path), False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._as_path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and publish them as ``reports/<name>``."""
        logger.info("%s: %s", name, metrics)
        self.publish(
            f"reports/{name}",
            lambda path: self.write_json(f"{path}/report.json", metrics),
        )

    def read_report(self, name: str) -> dict[str, Any]:
        return self.read_json(f"{self.require(f'reports/{name}')}/report.json")

    def _versions(self, name: str) -> list[int]:
        return [
            int(match[1])
            for child in self.children(name)
            if (match := _VERSION_PATTERN.fullmatch(child))
        ]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:05d}"
