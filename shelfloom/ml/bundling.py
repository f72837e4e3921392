"""Bundle recommendations within clusters of subcategories with similar co-purchase patterns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count, sum_columns, sum_or_zero
from shelfloom.ml.subcategories import cluster_subcategories
from shelfloom.operators.joins import combine_summaries
from shelfloom.operators.summaries import filter_by_range, filter_by_values
from shelfloom.plans.baskets import affinity
from shelfloom.plans.baskets.affinity import PAIR_KEYS
from shelfloom.plans.baskets.bundles import bundle_sort_order, price_pairs
from shelfloom.sources.output import Output, collect_metrics
from shelfloom.sources.tables import Tables
from shelfloom.workspace import materialize

BUNDLES_PER_CLUSTER = 20

BUNDLE_FIELDS = {
    "bundle_id": "int",
    "cluster_id": "int",
    "bundle_name": "string",
    "pair_count": "bigint",
    "support": "double",
    "original_price": "double",
    "bundle_price": "double",
    "recommendation": "string",
}


def pairs_within_clusters(priced_pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the priced pairs whose two subcategories share a ``cluster_id``."""
    assignments = assignments.select("subcategory", "cluster_id")
    left_clusters, right_clusters = (
        assignments.toDF(key, "cluster_id") for key in PAIR_KEYS
    )
    return priced_pairs.join(left_clusters, PAIR_KEYS[0]).join(
        right_clusters, [PAIR_KEYS[1], "cluster_id"]
    )


def top_pairs_per_cluster(
    pairs: DataFrame, top_n: int = BUNDLES_PER_CLUSTER
) -> DataFrame:
    """Return each cluster's most frequent pairs, with a ``bundle_id`` sequential across clusters."""
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(*bundle_sort_order())
    )
    top_pairs = pairs.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_pairs.withColumn(
        "bundle_id", F.row_number().over(Window.orderBy("cluster_id", "place"))
    )


def profile_clusters(
    assignments: DataFrame, pairs: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarise each cluster's subcategories, catalog products, units, mean unit price and pairs."""
    purchases = affinity.purchases_by_product(lines)
    subcategories = assignments.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("subcategory")).alias("subcategories")
    )
    sales = (
        catalog.join(purchases, "product_id", "left")
        .join(assignments, "subcategory")
        .groupBy("cluster_id")
        .agg(
            row_count("products"),
            *sum_columns("qty"),
            F.avg("avg_unit_price").alias("avg_unit_price"),
        )
    )
    pair_counts = pairs.groupBy("cluster_id").agg(
        sum_or_zero("pair_count").alias("inner_pair_count")
    )
    profiles = subcategories.join(sales, "cluster_id", "left").join(
        pair_counts, "cluster_id", "left"
    )
    return profiles.fillna(0, ["products", "qty", "inner_pair_count"])


def read_bundles(
    spark: SparkSession,
    folder: str,
    min_support: float | None = None,
    clusters: Collection[int] | None = None,
) -> DataFrame:
    """Read the bundles that :func:`bundle_recommendations` wrote to ``folder``, optionally filtered."""
    fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in BUNDLE_FIELDS.items())
    bundles = spark.read.schema(f"items array<string>, {fields_ddl}").json(
        f"{folder}/bundles.json"
    )
    pair_cols = [
        F.col("items")[index].alias(key) for index, key in enumerate(PAIR_KEYS)
    ]
    filtered = filter_by_range(
        filter_by_values(bundles, cluster_id=clusters), "support", min_support
    )
    return filtered.select(*pair_cols, *BUNDLE_FIELDS)


def bundle_totals(bundles: DataFrame) -> DataFrame:
    """Return one row with the bundle count, total prices and total savings."""
    totals = bundles.agg(
        row_count("bundles"), *sum_columns("original_price", "bundle_price")
    )
    return totals.withColumn("saving", F.col("original_price") - F.col("bundle_price"))


def bundle_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_support: float | None = None,
    clusters: Collection[int] | None = None,
) -> DataFrame:
    """Cluster subcategories by co-purchase patterns and recommend priced bundles in each cluster.

    All bundles and cluster profiles are exported; the filters apply to the returned bundles.
    """
    tables = Tables(spark, data_dir)
    out = Output(spark, out_dir)
    lines, catalog = tables.lines(), tables.catalog()
    assignments, pairs = _cluster_and_price(lines, catalog, out)
    items = F.array(*PAIR_KEYS).alias("items")
    out.json("bundles", top_pairs_per_cluster(pairs).select(items, *BUNDLE_FIELDS))
    profiles = materialize(profile_clusters(assignments, pairs, lines, catalog))
    out.json("bundle_clusters", profiles)
    bundles = read_bundles(spark, out.folder, min_support, clusters)
    subcategory_count = sum_or_zero(F.size("subcategories")).alias("subcategories")
    cluster_totals = profiles.agg(
        row_count("clusters"), subcategory_count, *sum_columns("products", "qty")
    )
    out.figures(
        "bundles",
        collect_metrics(combine_summaries(bundle_totals(bundles), cluster_totals)),
    )
    return bundles


def bundle_cluster_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the assortment, sales and pairs of each co-purchase cluster of subcategories."""
    tables = Tables(spark, data_dir)
    lines, catalog = tables.lines(), tables.catalog()
    assignments, pairs = _cluster_and_price(lines, catalog, Output(spark, out_dir))
    return profile_clusters(assignments, pairs, lines, catalog)


def _cluster_and_price(
    lines: DataFrame, catalog: DataFrame, out: Output
) -> tuple[DataFrame, DataFrame]:
    pair_counts = affinity.count_pairs(lines, catalog)
    assignments = cluster_subcategories(
        affinity.affinity_matrix(pair_counts, catalog), out
    )
    pairs = pairs_within_clusters(price_pairs(pair_counts, catalog), assignments)
    return assignments, materialize(pairs)
