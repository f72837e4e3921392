"""Helpers for running jobs, concurrently where that saves time, and reading their output."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession


@contextmanager
def submit_concurrently(
    action: Callable[[Any], Any], keys: Iterable[Any]
) -> Iterator[dict[Any, Future]]:
    """Submit ``action`` for each key and yield the futures by key. ``result()`` re-raises errors."""
    with ThreadPoolExecutor(6) as pool:
        yield {key: pool.submit(action, key) for key in keys}
        pool.shutdown(cancel_futures=True)


@dataclass(frozen=True)
class JobRun:
    """A job's result and its output directory."""

    result: pd.DataFrame
    folder: Path

    def figures(self, name: str) -> dict[str, Any]:
        return json.loads((self.folder / "reports" / f"{name}.json").read_text("utf-8"))

    def csv(self, name: str) -> pd.DataFrame:
        """Read a CSV export's part files in filename order, as a downstream consumer would."""
        part_files = sorted((self.folder / f"{name}.csv").glob("*.csv"))
        frames = [pd.read_csv(path, encoding="utf-8-sig") for path in part_files]
        return pd.concat(
            [frame for frame in frames if len(frame)] or frames, ignore_index=True
        )

    def json(self, name: str) -> pd.DataFrame:
        part_files = sorted((self.folder / f"{name}.json").glob("*.json"))
        lines = [line for path in part_files for line in path.read_bytes().splitlines()]
        return pd.DataFrame(map(json.loads, lines))


def run_job(
    job: Callable, spark: SparkSession, data_dir: str, out_dir: Path, **options: Any
) -> JobRun:
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = str(out_dir)
    return JobRun(job(spark, data_dir, **options).toArrow().to_pandas(), out_dir)
