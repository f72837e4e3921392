"""Clustering and 2D projection of subcategories based on co-purchase affinity."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.ml import clustering
from shelfloom.ml.scaling import mean_stddev_aggs, standardize
from shelfloom.operators.joins import with_global_aggregates
from shelfloom.operators.ordering import with_row_number
from shelfloom.plans.baskets.affinity import affinity_matrix, count_pairs
from shelfloom.sources.output import Output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

MAX_CLUSTERS = 9
DEFAULT_NUM_CLUSTERS = 4

# Components with an explained variance ratio below this are floating-point noise.
_EPSILON = 1e-12


def compute_scaling_stats(matrix: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each affinity matrix column."""
    return matrix.groupBy("subcategory_b").agg(*mean_stddev_aggs("affinity"))


def build_purchase_vectors(matrix: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Build a standardised affinity vector per subcategory, with elements ordered by name."""
    scaled_value = standardize("affinity", F.col("mean"), F.col("deviation")).alias(
        "value"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("subcategory_b", scaled_value))
    )
    return materialize(
        matrix.join(scaling_stats, "subcategory_b")
        .groupBy(F.col("subcategory_a").alias("subcategory"))
        .agg(sorted_entries["value"].alias("features"))
    )


def cluster_subcategories(matrix: DataFrame, out: Output) -> DataFrame:
    """Cluster subcategories with k-means, selecting k by the elbow method.

    Writes the inertia curve, centroids and scaling statistics to ``out``.
    """
    model_dir = "models/subcategory_clusters"
    indexed_stats = with_row_number(
        compute_scaling_stats(matrix), ["subcategory_b"], "coordinate_no"
    )
    scaling_stats = out.table(f"{model_dir}/scaling", indexed_stats)
    num_vectors = scaling_stats.count()
    vectors = build_purchase_vectors(matrix, scaling_stats)
    k_values = range(2, min(MAX_CLUSTERS, num_vectors - 1) + 1)
    default_k = min(DEFAULT_NUM_CLUSTERS, num_vectors)
    fits = clustering.fit_kmeans(vectors, "subcategory", sorted({*k_values, default_k}))
    inertias = {k: fits[k].inertia for k in k_values}
    best_k = clustering.find_elbow(inertias) or default_k
    out.figures(
        "subcategory_elbow", {"inertia_by_clusters": inertias, "chosen": best_k}
    )
    centroids = clustering.save_centres(
        vectors, "subcategory", fits[best_k], out.path(model_dir)
    )
    return materialize(clustering.assign(vectors, "subcategory", centroids))


def project_pca_2d(vectors: DataFrame) -> DataFrame:
    """Project vectors onto the first two principal components and add explained variance ratios.

    The sign of a component is arbitrary, so each is oriented to make its largest-magnitude
    coordinate positive.
    """
    variance_ratios, projection = [], F.array(F.lit(0.0))
    if vectors.select("features").distinct().count() > 1:
        vectors = vectors.withColumn("features", array_to_vector("features"))
        model = PCA(k=2, inputCol="features", outputCol="place").fit(vectors)
        vectors, projection = model.transform(vectors), vector_to_array("place")
        variance_ratios = [
            float(ratio) for ratio in model.explainedVariance if ratio > _EPSILON
        ]

    axes = {
        name: projection[i] if i < len(variance_ratios) else F.lit(0.0)
        for i, name in enumerate("xy")
    }
    points = vectors.select(
        "subcategory", *[axis.alias(name) for name, axis in axes.items()]
    )
    with_signs = with_global_aggregates(
        points, **{f"{name}_turn": _sign_of_max_abs(name) for name in axes}
    )
    return with_signs.select(
        "subcategory",
        *[(F.col(name) * F.col(f"{name}_turn")).alias(name) for name in axes],
        *[
            F.lit(ratio).alias(f"{name}_share")
            for name, ratio in zip(axes, [*variance_ratios, 0.0, 0.0])
        ],
    )


def _sign_of_max_abs(axis: str) -> Column:
    # Round magnitudes so that symmetric points tie, then break ties by subcategory name.
    return F.signum(F.min_by(axis, F.struct(-F.round(F.abs(axis), 9), "subcategory")))


def subcategory_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster subcategories by co-purchase affinity, selecting the cluster count automatically."""
    return cluster_subcategories(
        _load_affinity_matrix(spark, data_dir), Output(spark, out_dir)
    )


def subcategory_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project subcategories to 2D so that those with similar co-purchase patterns are close."""
    matrix = _load_affinity_matrix(spark, data_dir)
    return project_pca_2d(build_purchase_vectors(matrix, compute_scaling_stats(matrix)))


def _load_affinity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    return affinity_matrix(count_pairs(tables.lines(), catalog), catalog)
