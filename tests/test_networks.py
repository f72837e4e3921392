"""Tests for neural network gradients and data-parallel training."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from shelfloom.ml import networks
from shelfloom.ml.neural import NetworkRegressor


@pytest.mark.parametrize(
    "network", [networks.Dense(6, [5, 3]), networks.Lstm(6, 4, steps=3)]
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9, 6))
    output_grad = rng.normal(size=9)
    params = rng.normal(size=len(networks.initial_weights(network, seed=0)))

    def loss(flat_weights):
        return (
            network.forward(networks.unflatten(network, flat_weights), x)[0]
            @ output_grad
        )

    weights = networks.unflatten(network, params)
    gradient = networks.flatten(
        network.backward(weights, network.forward(weights, x)[1], output_grad)
    )
    perturbations = 1e-6 * np.eye(len(params))
    expected = [
        (loss(params + delta) - loss(params - delta)) / 2e-6 for delta in perturbations
    ]
    assert np.allclose(gradient, expected, atol=1e-6)


@pytest.mark.parametrize("settings", [{}, {"architecture": "lstm", "timeSteps": 4}])
def test_averaged_model_predicts_nonlinear_target_after_save_and_load(
    spark, tmp_path, settings
):
    x = np.random.default_rng(2).normal(size=(9000, 4))
    y = 100 + 10 * np.abs(x[:, 3]) + 5 * x[:, 0]
    table = pa.table({"id": np.arange(len(y)), "features": list(x), "label": y})
    df = spark.createDataFrame(table).withColumn(
        "features", array_to_vector("features")
    )
    estimator = NetworkRegressor().setParams(**settings)
    model = estimator.fit(df.where("id >= 1000").repartition(16, "id"))
    PipelineModel([model]).save(str(tmp_path / "network"))
    holdout_df = PipelineModel.load(str(tmp_path / "network")).transform(
        df.where("id < 1000")
    )
    scored = holdout_df.select("label", "prediction").toPandas()
    assert ((scored.label - scored.prediction) ** 2).mean() < 0.15 * scored.label.var()
