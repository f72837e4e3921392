"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def vacate(self) -> None:
        """Archive any existing data at this path to a sibling ``_replaced`` directory."""
        if not self.exists():
            return
        prefix = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        archive_dir = self._make_path(self._path.getParent(), "_replaced")
        archive_path = self._make_path(archive_dir, f"{prefix}-{self._path.getName()}")
        if not (
            self._system.mkdirs(archive_dir)
            and self._system.rename(self._path, archive_path)
        ):
            raise OSError(f"Could not move {self._path.toString()} out of the way")

    def write_json(self, document: Any) -> None:
        """Write a small JSON document, such as a report or a model's feature list."""
        content = json.dumps(document, ensure_ascii=False, indent=2, default=str)
        self.write_bytes(f"{content}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def discard(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark a scratch directory this application just created for deletion on exit."""
        self._system.deleteOnExit(self._path)
