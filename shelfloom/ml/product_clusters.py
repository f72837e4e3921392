"""K-means clustering of products by sales profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import mean, row_count
from shelfloom.labels import UNKNOWN
from shelfloom.ml import clustering
from shelfloom.ml.hotness import HOTNESS
from shelfloom.ml.scaling import ScalingParams
from shelfloom.operators.encoding import apply_label_encoding, fit_label_encoding
from shelfloom.plans.products.hotness import profile_products
from shelfloom.sources.files import StoragePath
from shelfloom.sources.output import Output
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize


def cluster_products(
    profiles: DataFrame, model_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster products on the hotness features, saving the centroids, scaling and encodings."""
    spark = profiles.sparkSession
    imputed = profiles.fillna(UNKNOWN, list(HOTNESS.codes.values()))
    encodings = Output(spark, model_dir).table(
        "codes", fit_label_encoding(imputed, HOTNESS.codes)
    )
    encoded = apply_label_encoding(imputed, encodings, HOTNESS.codes, HOTNESS.keys)
    scaling = ScalingParams.fit(encoded, HOTNESS.features)
    StoragePath(spark, f"{model_dir}/scaling.json").write_json(scaling.coordinates)
    vectors = materialize(
        encoded.select("product_id", scaling.apply().alias("features"))
    )
    kmeans_fit = clustering.fit_kmeans(
        vectors, "product_id", [num_clusters], tolerance=1e-3
    )[num_clusters]
    centroids = clustering.save_centres(vectors, "product_id", kmeans_fit, model_dir)
    return clustering.assign(vectors, "product_id", centroids)


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its mean recent quantity, total quantity and total amount."""
    metric_cols = ("qty_30", "total_qty", "total_amount")
    mean_aggs = [mean(name).alias(f"cluster_{name}") for name in metric_cols]
    return clustered.groupBy("cluster_id").agg(row_count("cluster_size"), *mean_aggs)


def product_hotness_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster products by sales profile and join each product to its cluster's statistics."""
    tables = Tables(spark, data_dir)
    out = Output(spark, out_dir)
    profiles = materialize(profile_products(tables.dated_lines(), tables.catalog()))
    assignments = cluster_products(
        profiles, out.path("models/product_clusters"), clusters
    )
    assignments = assignments.select("product_id", "cluster_id")
    clustered = out.export("product_clusters", profiles.join(assignments, "product_id"))
    # Safe to broadcast: there is one row per cluster, and the cluster count is small and fixed.
    stats = describe_clusters(clustered)
    return assignments.join(F.broadcast(stats), "cluster_id").select(
        "product_id", *stats.columns
    )
