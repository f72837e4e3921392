"""Format job results and write them to the output directory."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from shelfloom.sources.csv_files import write_csv
from shelfloom.sources.files import StoragePath
from shelfloom.workspace import new_scratch_path, materialize, run_concurrently

logger = logging.getLogger(__name__)

_OUTPUT_TYPES = {DecimalType: "double", TimestampNTZType: "timestamp"}


def format_output(df: DataFrame, columns: str | None = None) -> DataFrame:
    """Cast decimals, kept exact until output, to double and ``timestamp_ntz`` to timestamp.

    ``columns`` is a whitespace-separated list of columns to select; all are kept by default.
    """
    if columns:
        df = df.select(columns.split())
    casts = {
        field.name: F.col(field.name).cast(_OUTPUT_TYPES[type(field.dataType)])
        for field in df.schema
        if type(field.dataType) in _OUTPUT_TYPES
    }
    return df.withColumns(casts) if casts else df


def collect_metrics(summary: DataFrame) -> dict[str, Any]:
    """Collect a single-row aggregate into a dict keyed by column name."""
    (row,) = format_output(summary).collect()
    return row.asDict(recursive=True)


class Output:
    """Writer for a job's datasets, reports and models.

    Each output has a fixed path under ``folder``, so a rerun replaces only that job's results.
    Replaced results are archived, never deleted. If ``folder`` is omitted, a new directory in the
    cluster's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "results")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        path = self._vacant_path(f"{name}.parquet")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as CSV, preserving any sort order across part files."""
        write_csv(df, self._vacant_path(f"{name}.csv"))

    def export(self, name: str, df: DataFrame, *order_by: Column | str) -> DataFrame:
        """Materialize and return ``df``, exporting it as CSV sorted by ``order_by``."""
        df = materialize(df)
        self.csv(name, df.orderBy(*order_by) if order_by else df)
        return df

    def json(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as JSON Lines."""
        format_output(df).write.json(
            self._vacant_path(f"{name}.json"), ignoreNullFields=False
        )

    def metrics(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a metrics table, export it as both CSV and JSON, and return it."""
        df = materialize(df)
        run_concurrently(
            self.spark, lambda: self.csv(name, df), lambda: self.json(name, df)
        )
        return df

    def report(self, name: str, df: DataFrame) -> None:
        """Write a breakdown, such as items per category, as JSON Lines under ``reports/``."""
        self.json(f"reports/{name}", df)

    def figures(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a fixed set of metrics and write them as one JSON document under ``reports/``."""
        logger.info("%s: %s", name, metrics)
        StoragePath(self.spark, self.path(f"reports/{name}.json")).write_json(metrics)

    def _vacant_path(self, name: str) -> str:
        logger.info("Writing %s", self.path(name))
        StoragePath(self.spark, self.path(name)).vacate()
        return self.path(name)
