"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfloom.sources.files import StoragePath

_FOLDER_LOCK = threading.Lock()
_SHIPPING_LOCK = threading.Lock()
_SHIPPED_TO: weakref.WeakSet = weakref.WeakSet()
_SCRATCH_FOLDERS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: the one named in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may leave it unset.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfloom-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/shelfloom/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared directory and read it back.

    This truncates the lineage and gives the optimizer real size statistics, so a later join
    broadcasts the table only if it is small. The table is deleted when the application exits.
    """
    return materialize_parts([df])


def materialize_parts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`materialize`, for the union of one or more DataFrames with the same schema.

    Each DataFrame is written before the next is requested, so only one holds resources at a time.
    The resulting plan is a single scan regardless of the number of inputs.
    """
    dfs = iter(dfs)
    first_df = next(dfs)
    spark = first_df.sparkSession
    path = new_scratch_path(spark, "scratch")
    first_df.write.parquet(path)
    for df in dfs:
        df.write.parquet(path, mode="append")
    materialized = spark.read.schema(first_df.schema).parquet(path)
    _SCRATCH_FOLDERS[materialized] = StoragePath(spark, path)
    _SCRATCH_FOLDERS[materialized].discard_on_exit()
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again; ignore other DataFrames."""
    for df in dfs:
        if df in _SCRATCH_FOLDERS:
            _SCRATCH_FOLDERS.pop(df).discard()


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be preinstalled."""
    with _SHIPPING_LOCK:
        package_dir = Path(__file__).parent
        # A package imported from an archive was already submitted with the application.
        if spark.sparkContext not in _SHIPPED_TO and package_dir.is_dir():
            path = f"{new_scratch_path(spark, 'library')}.zip"
            archive = StoragePath(spark, path)
            archive.write_bytes(_zip_package(package_dir))
            archive.discard_on_exit()
            spark.sparkContext.addPyFile(path)
            _SHIPPED_TO.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
