"""Neural network regression as a Spark ML stage, since Spark only provides a neural classifier.

Training is data-parallel and uses the same schedule regardless of dataset size. In each epoch,
every partition runs a fixed number of optimizer steps from the current weights, resuming at the
row where it left off. Spark then averages the results, weighted by row count. By default, the
steps across all epochs cover 256,000 rows, one full training partition. Only weight vectors leave
the executors, and a failed task simply recomputes its part of the epoch. Rows are packed into
blocks once, and each epoch sends only the blocks it needs to the Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count
from shelfloom.ml import networks
from shelfloom.workspace import distribute_package

_BATCH_ROWS = 256


class _NetworkParams(Params):
    architecture = Param(Params._dummy(), "architecture", "'dense' or 'lstm'")
    hiddenUnits = Param(Params._dummy(), "hiddenUnits", "the size of each hidden layer")
    timeSteps = Param(
        Params._dummy(), "timeSteps", "the steps that an LSTM cuts the features into"
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(architecture="dense", hiddenUnits=[32, 16], timeSteps=1)

    def setParams(self, **values: Any):
        return self._set(**values)

    def _network(self, num_features: int) -> networks.Network:
        hidden_sizes = self.getOrDefault("hiddenUnits")
        if self.getOrDefault("architecture") == "lstm":
            return networks.Lstm(
                num_features, hidden_sizes[0], self.getOrDefault("timeSteps")
            )
        return networks.Dense(num_features, hidden_sizes)


class NetworkRegressor(_NetworkParams, Estimator, HasMaxIter, HasStepSize, HasSeed):
    """Learns ``label`` from the standardised vector ``features`` in ``maxIter`` epochs."""

    localSteps = Param(
        Params._dummy(), "localSteps", "the steps of a partition between averages"
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(maxIter=20, localSteps=50, stepSize=0.01, seed=42)

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        distribute_package(dataset.sparkSession)
        num_rows, label_mean, label_stddev = dataset.agg(
            row_count("size"), F.avg("label"), F.stddev_pop("label")
        ).first()
        label_stddev = label_stddev or 1.0
        scaled = dataset.select(
            vector_to_array("features").alias("x"),
            ((F.col("label") - label_mean) / label_stddev).alias("y"),
        )
        blocks = build_shuffled_blocks(
            scaled, self._rows_per_epoch(), self.getSeed()
        ).persist()
        try:
            (num_features,) = blocks.agg(F.max("inputs")).first()
            network = self._network(num_features)
            weights = networks.initial_weights(network, self.getSeed())
            for epoch in range(self.getMaxIter()):
                weights = self._run_epoch(blocks, network, weights, epoch, num_rows)
        finally:
            blocks.unpersist()
        model = self._copyValues(NetworkModel())
        return model.setParams(
            inputs=num_features,
            weights=weights.tolist(),
            scaling=[label_mean, label_stddev],
        )

    def _rows_per_epoch(self) -> int:
        return self.getOrDefault("localSteps") * _BATCH_ROWS

    def _run_epoch(
        self,
        blocks: DataFrame,
        network: networks.Network,
        weights: np.ndarray,
        epoch: int,
        num_rows: int,
    ) -> np.ndarray:
        step_size = self.getStepSize() * (1 - epoch / self.getMaxIter())
        steps = self.getOrDefault("localSteps")
        epoch_size = self._rows_per_epoch()
        penalty = 1 / num_rows

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (
                local_blocks := [
                    block for batch in batches for block in batch.to_pylist()
                ]
            ):
                return
            partition_size = local_blocks[0]["rows"]
            row_indices = (
                np.arange(epoch * epoch_size, (epoch + 1) * epoch_size) % partition_size
            )
            x = np.empty((epoch_size, local_blocks[0]["inputs"]))
            y = np.empty(epoch_size)
            for block in local_blocks:
                in_block = (row_indices >= block["start"]) & (
                    row_indices < block["stop"]
                )
                offsets = row_indices[in_block] - block["start"]
                x[in_block] = np.frombuffer(block["x"]).reshape(-1, block["inputs"])[
                    offsets
                ]
                y[in_block] = np.frombuffer(block["y"])[offsets]
            optimizer = networks.Adam(network, weights, step_size, penalty)
            for batch in zip(np.split(x, steps), np.split(y, steps)):
                optimizer.step(*batch)
            yield pa.record_batch(
                {"weights": [optimizer.vector], "rows": [float(partition_size)]}
            )

        epoch_blocks = select_epoch_blocks(blocks, epoch, epoch_size)
        local_weights = epoch_blocks.mapInArrow(
            train_partition, "weights array<double>, rows double"
        )
        weighted_mean = Summarizer.mean(array_to_vector("weights"), F.col("rows"))
        return local_weights.agg(weighted_mean).first()[0].toArray()


def build_shuffled_blocks(df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Pack each partition's ``x`` and ``y`` into ``block_size``-row blocks in seeded random order.

    Blocks stay in their source partition. ``start`` and ``stop`` give a block's row range within
    the partition, and ``rows`` is the partition's row count.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        y = table["y"].to_numpy()
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
        permutation = np.random.default_rng(seed).permutation(len(y))
        for start in range(0, len(y), block_size):
            indices = permutation[start : start + block_size]
            metadata = {
                "start": [start],
                "stop": [start + len(indices)],
                "rows": [len(y)],
            }
            values = {
                "inputs": [x.shape[1]],
                "x": [x[indices].tobytes()],
                "y": [y[indices].tobytes()],
            }
            yield pa.record_batch(metadata | values)

    schema = "start long, stop long, rows long, inputs long, x binary, y binary"
    return df.mapInArrow(pack_partition, schema)


def select_epoch_blocks(blocks: DataFrame, epoch: int, epoch_size: int) -> DataFrame:
    """Select the blocks covering an epoch's ``epoch_size`` rows, wrapping around each partition."""
    epoch_start = F.lit(epoch * epoch_size)
    block_start = F.col("start")
    partition_size = F.col("rows")
    contains_start = (
        F.pmod(epoch_start - block_start, partition_size) < F.col("stop") - block_start
    )
    return blocks.filter(
        contains_start
        | (F.pmod(block_start - epoch_start, partition_size) < epoch_size)
    )


class NetworkModel(_NetworkParams, Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted network that adds a ``prediction`` column and supports Spark ML persistence."""

    inputs = Param(Params._dummy(), "inputs", "the number of features")
    weights = Param(Params._dummy(), "weights", "all weights as one list")
    scaling = Param(
        Params._dummy(), "scaling", "the mean and standard deviation of the label"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        distribute_package(dataset.sparkSession)
        num_features = self.getOrDefault("inputs")
        network = self._network(num_features)
        weights = networks.unflatten(network, np.array(self.getOrDefault("weights")))
        label_mean, label_stddev = self.getOrDefault("scaling")

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy().reshape(-1, num_features)
            return pa.array(network.forward(weights, x)[0] * label_stddev + label_mean)

        return dataset.withColumn("prediction", predict(vector_to_array("features")))
