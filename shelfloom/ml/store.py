"""Versioned storage for a task's trained models and the artifacts needed for scoring.

A model directory holds one numbered version per training run. Each version contains ``task.json``
(the task, its feature list and the best candidate), the encodings as Parquet tables under
``encodings/``, and one Spark ML pipeline per candidate. A version can be loaded only after its
success marker is written, so an interrupted run leaves the previous version active.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfloom.ml.task import Task
from shelfloom.operators.encoding import (
    apply_label_encoding,
    fit_label_encoding,
    fit_target_encoding,
    count_binary_labels,
)
from shelfloom.operators.joins import join_lookup
from shelfloom.sources.files import StoragePath
from shelfloom.sources.output import Output
from shelfloom.workspace import materialize, run_concurrently

_ENCODINGS_DIR = "codes"
_SUCCESS_MARKER = "/_SUCCESS"


class SavedModels:
    """One version of a task's models. Pipelines and encodings are loaded lazily."""

    def __init__(
        self, spark: SparkSession, version_dir: str, task: Task, best: str | None = None
    ):
        self.spark = spark
        self.folder = version_dir
        self.task = task
        self.best = best
        self._pipelines: dict[str, PipelineModel] = {}
        self._encodings: dict[str, DataFrame] = {}

    @classmethod
    def begin(cls, spark: SparkSession, model_dir: str, task: Task) -> SavedModels:
        """Start a new, uncommitted version in ``model_dir``."""
        versions = map(
            _parse_version, StoragePath(spark, f"{model_dir}/version-*").matches()
        )
        return cls(spark, f"{model_dir}/version-{max(versions, default=0) + 1}", task)

    @staticmethod
    def exist(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a committed version."""
        return _find_latest_complete_version(spark, model_dir) is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModels:
        """Load the latest committed version, or a specific one if ``model_dir`` points to it."""
        version_dir = _find_latest_complete_version(spark, model_dir)
        if version_dir is None:
            raise FileNotFoundError(
                f"No finished training run has left models in {model_dir}"
            )
        manifest = StoragePath(spark, f"{version_dir}/task.json").read_json()
        return cls(spark, version_dir, Task(**manifest["task"]), manifest["best"])

    def finish(self, best: str) -> None:
        """Record the task and the best candidate, then commit this version."""
        self.best = best
        manifest = {"task": asdict(self.task), "best": best}
        StoragePath(self.spark, f"{self.folder}/task.json").write_json(manifest)
        StoragePath(self.spark, f"{self.folder}{_SUCCESS_MARKER}").write_bytes(b"")

    def save_pipeline(self, candidate: str, pipeline: PipelineModel) -> None:
        pipeline.save(f"{self.folder}/{candidate}")
        self._pipelines[candidate] = pipeline

    def fit_encodings(self, train_df: DataFrame) -> None:
        """Fit and save the task's label and target encodings, scanning the input only once."""
        task = self.task
        out = Output(self.spark, f"{self.folder}/encodings")
        source_df = train_df
        if task.rates:
            group_keys = sorted({*task.codes.values(), *chain(*task.rates.values())})
            source_df = materialize(
                count_binary_labels(train_df, group_keys, task.target)
            )

        def fit_encoding(name: str) -> DataFrame:
            if name == _ENCODINGS_DIR:
                return out.table(name, fit_label_encoding(source_df, task.codes))
            return out.table(
                name, fit_target_encoding(source_df, task.rates[name], name)
            )

        names = [*task.rates, _ENCODINGS_DIR] if task.codes else [*task.rates]
        tables = run_concurrently(
            self.spark, *[partial(fit_encoding, name) for name in names]
        )
        self._encodings = dict(zip(names, tables))

    def pipeline(self, candidate: str) -> PipelineModel:
        if candidate not in self.task.candidates:
            raise ValueError(f"No {candidate!r} model was trained for {self.task.name}")
        if candidate not in self._pipelines:
            self._pipelines[candidate] = PipelineModel.load(
                f"{self.folder}/{candidate}"
            )
        return self._pipelines[candidate]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add feature columns from the saved target and label encodings."""
        for name, join_keys in self.task.rates.items():
            df = join_lookup(df, self._encoding(name), join_keys).fillna(
                {name: self.task.unseen_rate}
            )
        if self.task.codes:
            df = apply_label_encoding(
                df, self._encoding(_ENCODINGS_DIR), self.task.codes, self.task.keys
            )
        return df

    def predict(
        self, encoded: DataFrame, output_col: str, candidate: str | None = None
    ) -> DataFrame:
        """Add a prediction column to already encoded rows, using the best candidate by default."""
        transformed = self.pipeline(candidate or self.best).transform(encoded)
        return transformed.select(
            *encoded.columns, self.task.estimate(transformed).alias(output_col)
        )

    def score(
        self, df: DataFrame, output_col: str, candidate: str | None = None
    ) -> DataFrame:
        """Encode new rows and predict."""
        return self.predict(self.encode(df), output_col, candidate)

    def importances(self, candidate: str) -> list[tuple[str, float]]:
        """Return a tree model's feature importances, highest first (all 0 if it has no splits)."""
        model = self.pipeline(candidate).stages[-1]
        features = self.task.features
        scores = getattr(model, "featureImportances", [0.0] * len(features))
        feature_scores = [(name, float(scores[i])) for i, name in enumerate(features)]
        return sorted(feature_scores, key=lambda entry: (-entry[1], entry[0]))

    def _encoding(self, name: str) -> DataFrame:
        if name not in self._encodings:
            path = f"{self.folder}/encodings/{name}.parquet"
            self._encodings[name] = self.spark.read.parquet(path)
        return self._encodings[name]


def _find_latest_complete_version(spark: SparkSession, model_dir: str) -> str | None:
    if StoragePath(spark, f"{model_dir}{_SUCCESS_MARKER}").exists():
        return model_dir
    markers = StoragePath(spark, f"{model_dir}/version-*{_SUCCESS_MARKER}").matches()
    return max(
        (marker.removesuffix(_SUCCESS_MARKER) for marker in markers),
        key=_parse_version,
        default=None,
    )


def _parse_version(path: str) -> int:
    return int(path.rpartition("-")[2])
