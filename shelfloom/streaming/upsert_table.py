"""Upserts on plain Parquet."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfloom.operators.dedup import last_per_key
from shelfloom.operators.joins import fits_broadcast
from shelfloom.sources.files import StoragePath
from shelfloom.workspace import materialize, release

MAX_VERSIONS_TO_READ = 50
KEY_BUCKETS = 16
KEY_BUCKETS_SETTING = "spark.shelfloom.keyBuckets"

_VERSION = "version"
_SNAPSHOT = "snapshot"
_PART = "part"


class UpsertTable:
    """A keyed merge-on-read table with one directory of changed rows per version.

    The cost of an upsert scales with the batch size, not the table size. The current row for a key
    is the one with the highest version. A directory is committed only once Spark writes its
    ``_SUCCESS`` marker, so partial writes are invisible and safe to retry. Assumes a single writer.

    ``part`` is the partition expression. It must derive a bounded integer from the key columns and
    must not change over the table's lifetime. Lookups read only the partitions they need. When a
    write touches a partition with too many versions, they are compacted into a snapshot of that
    partition, and its older files are never read again.

    Passing a key column name as ``part`` hash-buckets the table by that column. The bucket count is
    read from the session's ``KEY_BUCKETS_SETTING`` at table creation and is fixed from then on.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str,
        part: Column | str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)
        self._layout = StoragePath(spark, f"{folder}/_layout.json")
        self._buckets = self._bucket_count()
        if isinstance(part, str):
            part = F.pmod(F.xxhash64(part), F.lit(self._buckets))
        self._part = F.lit(0) if part is None else part

    def next_version(self) -> int:
        return max(self._complete(_VERSION) | self._complete(_SNAPSHOT), default=-1) + 1

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Write new or updated rows, which must be unique by key, and return them as stored.

        Rewriting the latest version overwrites it, so replaying a batch is idempotent.
        """
        if self.next_version() == 0:
            self._layout.write_json({"key_buckets": self._buckets})
        path = self._write(rows, _VERSION, version)
        if version > MAX_VERSIONS_TO_READ and version - 1 not in self._complete(
            _SNAPSHOT
        ):
            updated_partitions = {
                _parse_numeric_suffix(subdir)
                for subdir in StoragePath(self.spark, f"{path}/*=*").matches()
            }
            history = self._folders(updated_partitions, before=version).values()
            if to_compact := [
                paths for paths in history if len(paths) > MAX_VERSIONS_TO_READ
            ]:
                compacted = last_per_key(self._scan(to_compact), self.keys, _VERSION)
                self._write(compacted, _SNAPSHOT, version - 1)
        return self.spark.read.schema(self.schema).parquet(path).drop(_PART)

    def insert_unseen(self, rows: DataFrame, version: int) -> DataFrame:
        """Insert and return the rows whose keys are in no earlier version. Keys must be unique."""
        incoming = materialize(rows.to(self.schema))
        keys = incoming.select(self.keys)
        # Skip the semi join if the keys are too large to broadcast: it would reshuffle both sides.
        read_existing = self.changes if fits_broadcast(keys) else self._parts_of
        existing = read_existing(keys, before=version)
        inserted = self.upsert(incoming.join(existing, self.keys, "left_anti"), version)
        release(incoming)
        return inserted

    def read(
        self, matching: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the latest row for each key in :meth:`changes`."""
        return last_per_key(self.changes(matching, before), self.keys, _VERSION).to(
            self.schema
        )

    def changes(
        self, matching: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return rows older than ``before`` with their ``version``, including superseded rows.

        ``matching`` must include the key columns used for partitioning. Only its partitions are
        read, and their rows are filtered to its keys before any shuffle.
        """
        stored = self._parts_of(matching, before)
        if matching is None:
            return stored
        lookup_keys = matching.select(F.struct("*").alias("_wanted"))
        join_condition = [
            F.col(key).eqNullSafe(F.col("_wanted")[key]) for key in matching.columns
        ]
        return stored.join(lookup_keys, join_condition, "left_semi")

    def _parts_of(self, matching: DataFrame | None, before: float) -> DataFrame:
        """Read all rows older than version ``before`` from the partitions ``matching`` maps to."""
        partitions = None
        if matching is not None and min(before, self.next_version()) > 0:
            partitions = {
                partition
                for (partition,) in matching.select(self._part).distinct().collect()
            }
        return self._scan(self._folders(partitions, before).values())

    def _bucket_count(self) -> int:
        if self.next_version() == 0:
            return int(self.spark.conf.get(KEY_BUCKETS_SETTING, str(KEY_BUCKETS)))
        return (
            self._layout.read_json()["key_buckets"]
            if self._layout.exists()
            else KEY_BUCKETS
        )

    def _scan(self, partition_paths: Collection[list[str]]) -> DataFrame:
        versioned_schema = StructType(list(self.schema)).add(_VERSION, "long")
        stored = self.spark.read.schema(versioned_schema).parquet(
            *chain(*partition_paths)
        )
        return stored if partition_paths else stored.limit(0)

    def _write(self, rows: DataFrame, kind: str, version: int) -> str:
        path = self._path(kind, version)
        StoragePath(self.spark, path).vacate()
        metadata_columns = {_VERSION: F.lit(version).cast("long"), _PART: self._part}
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced = (
            rows.to(self.schema).withColumns(metadata_columns).hint("rebalance", _PART)
        )
        rebalanced.write.partitionBy(_PART).parquet(path)
        return path

    def _folders(
        self, partitions: Collection[int] | None, before: float
    ) -> dict[int, list[str]]:
        """List the paths of the latest snapshot and later versions per partition (all if None)."""
        entries = []
        for kind in (_VERSION, _SNAPSHOT):
            committed = self._complete(kind)
            for path in StoragePath(
                self.spark, f"{self._path(kind, '*')}/*=*"
            ).matches():
                version = _parse_numeric_suffix(path.rpartition("/")[0], "-")
                if version in committed and version < before:
                    entries.append(
                        (version, kind == _SNAPSHOT, _parse_numeric_suffix(path), path)
                    )
        paths: dict[int, list[str]] = defaultdict(list)
        for _, is_snapshot, partition, path in sorted(entries):
            if partitions is None or partition in partitions:
                paths[partition] = [path] if is_snapshot else [*paths[partition], path]
        return paths

    def _complete(self, kind: str) -> set[int]:
        markers = StoragePath(self.spark, f"{self._path(kind, '*')}/_SUCCESS").matches()
        return {
            _parse_numeric_suffix(marker.rpartition("/")[0], "-") for marker in markers
        }

    def _path(self, kind: str, version: int | str) -> str:
        return f"{self.folder}/{kind}-{version}"


def _parse_numeric_suffix(path: str, separator: str = "=") -> int:
    return int(path.rpartition(separator)[2])
