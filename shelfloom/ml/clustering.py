"""Reproducible k-means for multiple values of k at once.

The elbow method needs a near-optimal fit for every k. Spark ML's k-means uses one initialisation
per fit and often ends far from the optimum, and each restart needs its own passes over the data.
This module initialises many runs with k-means++ and refines them together with Lloyd's algorithm:
each iteration is a single aggregation over all rows, shared by all runs.

Inputs have a key column and a ``features`` column, an array of standardised coordinates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.operators.splits import SEED, draw
from shelfloom.sources.files import StoragePath
from shelfloom.workspace import distribute_package

STARTS = 40
MAX_PASSES = 300

# Prune a run once its inertia gap to the best run for its k exceeds this multiple of its last gain.
_PRUNING_FACTOR = 20


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and inertia (the sum of squared distances to the nearest centre)."""

    centres: np.ndarray
    inertia: float


def fit_kmeans(
    vectors: DataFrame,
    key: str,
    k_values: Iterable[int],
    tolerance: float = 1e-9,
    n_init: int = STARTS,
    max_passes: int = MAX_PASSES,
) -> dict[int, Clustering]:
    """Fit k-means for each k. A fit has fewer than k clusters only if distinct vectors run out.

    A run has converged once no centre coordinate moves by more than ``tolerance``. Raises
    ``RuntimeError`` if the best run for any k has not converged after ``max_passes``.
    """
    k_values, initial_centres = list(k_values), [np.empty((0, 0))] * n_init
    for step in range(max(k_values, default=0)):
        initial_centres = _sample_next_centre(
            vectors, key, initial_centres, SEED + step
        )
    if len(initial_centres[0]) == 0:
        return {k: Clustering(initial_centres[0], 0.0) for k in k_values}

    fits = {
        (k, init_index): Clustering(centres[:k], np.inf)
        for k in k_values
        for init_index, centres in enumerate(initial_centres)
    }
    active_runs, unconverged = list(fits), set(fits)

    def get_best_run(k: int) -> tuple[int, int]:
        # Round so that runs that found the same clusters tie regardless of summation order.
        candidates = [(k, init_index) for init_index in range(n_init)]
        return min(
            candidates,
            key=lambda run: (np.float32(fits[run].inertia), run in unconverged),
        )

    for _ in range(max_passes):
        gains = {}
        for run, fit in zip(
            active_runs,
            _update_centres(vectors, [fits[run].centres for run in active_runs]),
        ):
            previous, centres = fits[run], fit.centres
            for reseed_index in range(len(previous.centres) - len(centres)):
                (centres,) = _sample_next_centre(
                    vectors, key, [centres], SEED - 1 - reseed_index
                )
            if np.abs(centres - previous.centres).max() <= tolerance:
                unconverged.remove(run)
            fits[run], gains[run] = (
                Clustering(centres, fit.inertia),
                previous.inertia - fit.inertia,
            )
        best_runs = {k: get_best_run(k) for k in k_values}
        active_runs = [
            run
            for run in active_runs
            if run in unconverged
            and fits[run].inertia - fits[best_runs[run[0]]].inertia
            <= _PRUNING_FACTOR * abs(gains[run])
        ]
        if not active_runs:
            break
    if unconverged.intersection(map(get_best_run, k_values)):
        raise RuntimeError(f"k-means has not settled after {max_passes} passes")
    return {k: fits[get_best_run(k)] for k in k_values}


def find_elbow(inertias: Mapping[int, float]) -> int | None:
    """Return the k with the largest second difference in inertia, or None if the curve is too short."""
    interior_ks = [
        k for k in sorted(inertias) if k - 1 in inertias and k + 1 in inertias
    ]
    return max(
        interior_ks,
        key=lambda k: inertias[k - 1] - 2 * inertias[k] + inertias[k + 1],
        default=None,
    )


def save_centres(
    vectors: DataFrame, key: str, fit: Clustering, folder: str
) -> np.ndarray:
    """Sort the centres by each cluster's minimum key, then save and return them."""
    min_keys = (
        assign(vectors, key, fit.centres)
        .groupBy("cluster_id")
        .agg(F.min(key).alias("least"))
    )
    order = [
        row.cluster_id for row in sorted(min_keys.collect(), key=lambda row: row.least)
    ]
    centres = fit.centres[order]
    StoragePath(vectors.sparkSession, f"{folder}/centres.json").write_json(
        centres.tolist()
    )
    return centres


def assign(vectors: DataFrame, key: str, centres: np.ndarray) -> DataFrame:
    """Return each key with the ``cluster_id`` of its nearest centre and the ``distance`` to it."""
    distribute_package(vectors.sparkSession)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, sq_distances = _nearest(_points(batch), centres)
            counts = np.full(len(batch), len(centres), np.int32)
            yield pa.record_batch(
                [batch[key], cluster_ids.astype(np.int32), counts, sq_distances**0.5],
                names,
            )

    names = [key, "cluster_id", "cluster_count", "distance"]
    types = [dict(vectors.dtypes)[key], "int", "int", "double"]
    schema = ", ".join(map(" ".join, zip(names, types)))
    return vectors.select(key, "features").mapInArrow(assign_batches, schema)


def _sample_next_centre(
    vectors: DataFrame, key: str, runs: Sequence[np.ndarray], seed: int
) -> list[np.ndarray]:
    """Sample one more centre per run, weighted by squared distance to the nearest existing centre.

    Each row draws an exponential waiting time with its weight as the rate, and the row with the
    smallest time is selected. A run that already contains every distinct vector is unchanged.
    """
    distribute_package(vectors.sparkSession)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, draws = _points(batch), _points(batch, "draws").view(np.uint64)
            exp_draws = -np.log(((draws >> 12) + 0.5) * 2.0**-52)
            weights = [
                _nearest(points, centres)[1] if len(centres) else np.ones(len(batch))
                for centres in runs
            ]
            priorities = np.transpose(weights) / exp_draws
            samples = {
                "speed": priorities.max(axis=0),
                "features": list(points[priorities.argmax(axis=0)]),
            }
            yield pa.record_batch({"run": range(len(runs)), **samples})

    row_draw = draw([key], seed)
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(len(runs))), lambda n: F.xxhash64(row_draw, n)
    )
    samples = dict(
        vectors.select("features", draws.alias("draws"))
        .mapInArrow(sample_batches, "run bigint, speed double, features array<double>")
        .filter("speed > 0")
        .groupBy("run")
        .agg(F.max_by("features", "speed"))
        .collect()
    )
    return [
        np.array([*centres, samples[n]]) if n in samples else centres
        for n, centres in enumerate(runs)
    ]


def _update_centres(vectors: DataFrame, runs: Sequence[np.ndarray]) -> list[Clustering]:
    """Run one Lloyd iteration, moving each centre to the mean of its assigned vectors."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(centres), centres.shape[1] + 2)) for centres in runs]
        for points in map(_points, batches):
            for centres, total in zip(runs, totals):
                cluster_ids, sq_distances = _nearest(points, centres)
                membership = np.arange(len(centres))[:, None] == cluster_ids
                total += membership @ np.column_stack(
                    [np.ones(len(points)), sq_distances, points]
                )
        yield pa.record_batch(
            {"run": range(len(runs)), "totals": [total.ravel() for total in totals]}
        )

    run_totals = (
        vectors.select("features")
        .mapInArrow(aggregate_partition, "run bigint, totals array<double>")
        .groupBy("run")
        .agg(Summarizer.sum(array_to_vector("totals")))
    )
    fits = []
    for run, totals in sorted(run_totals.collect()):
        cluster_stats = totals.toArray().reshape(len(runs[run]), -1)
        counts, costs, sums = np.hsplit(cluster_stats[cluster_stats[:, 0] > 0], [1, 2])
        fits.append(Clustering(sums / counts, float(costs.sum())))
    return fits


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    cluster_ids = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return cluster_ids, ((points - centres[cluster_ids]) ** 2).sum(axis=1)


def _points(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)
