"""Validate clusters, the similarity map and bundles against NumPy reference results."""

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.ml import clustering
from shelfloom.ml.bundling import read_bundles
from shelfloom.ml.clustering import find_elbow
from shelfloom.ml.hotness import SALES_FEATURES

JOBS = """
    subcategory_clusters bundle_recommendations product_hotness_clusters subcategory_map
    subcategory_cooccurrence bundle_candidates product_hotness_profile bundle_cluster_profiles
    product_purchase_stats
""".split()
PAIR_COLUMNS = ["subcategory_a", "subcategory_b"]


def standardize(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).fillna(0).sort_index().to_numpy()


def distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def best_inertia_of_ten_runs(points, num_clusters):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        distances = np.linalg.norm(points - rng.choice(points), axis=1)[:, None]
        while distances.shape[1] < num_clusters:
            weights = distances.min(axis=1) ** 2
            centroid = rng.choice(points, p=weights / weights.sum())
            distances = np.column_stack(
                [distances, np.linalg.norm(points - centroid, axis=1)]
            )
        for _ in range(100):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        inertias.append((distances.min(axis=1) ** 2).sum())
    return min(inertias)


@pytest.fixture(scope="module")
def vectors(finished):
    pairs = finished("subcategory_cooccurrence").result
    return standardize(
        pairs.pivot(index=PAIR_COLUMNS[0], columns=PAIR_COLUMNS[1], values="affinity")
    )


def test_find_elbow_returns_sharpest_bend_in_inertia_curve():
    assert find_elbow({2: 100, 3: 60, 4: 20, 5: 18, 6: 17}) == 4
    assert find_elbow({2: 9, 3: 5, 4: 2, 5: 0}) == 3
    assert find_elbow({2: 9, 3: 1}) is None


def test_subcategory_clusters_converge_with_low_inertia(finished, vectors):
    run = finished("subcategory_clusters")
    members = run.result.sort_values("subcategory")
    labels, (num_clusters,) = members.cluster_id.to_numpy(), set(members.cluster_count)
    assert members.cluster_id.unique().tolist() == list(range(num_clusters))
    distances = distances_to_centroids(vectors, labels)
    assert (distances.argmin(axis=1) == labels).all()
    assert np.allclose(members.distance, distances.min(axis=1))
    assert (members.distance**2).sum() <= 1.25 * best_inertia_of_ten_runs(
        vectors, num_clusters
    )
    curve = run.figures("subcategory_elbow")["inertia_by_clusters"]
    assert list(curve) == list("23456789")
    best_inertias = {int(k): best_inertia_of_ten_runs(vectors, int(k)) for k in curve}
    assert all(inertia <= 1.02 * best_inertias[int(k)] for k, inertia in curve.items())
    assert find_elbow(best_inertias) == num_clusters


def create_features_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": range(len(points)), "features": list(points)})
    )


def test_kmeans_converges_on_all_rows_and_finds_small_outlier_cluster(scattered):
    rng = np.random.default_rng(5)
    groups = [
        rng.normal(mean, 1, (size, 2))
        for mean, size in ((-4, 6000), (4, 6000), (400, 2))
    ]
    fit = clustering.fit_kmeans(
        create_features_df(scattered, np.vstack(groups)), "id", [3]
    )[3]
    assert np.allclose(
        sorted(fit.centres.tolist()), [group.mean(axis=0) for group in groups]
    )


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    features_df = create_features_df(spark, np.array([[0.0]] * 50 + [[1.0], [5.0]]))
    fits = clustering.fit_kmeans(features_df, "id", [2, 3, 4])
    assert {k: len(fit.centres) for k, fit in fits.items()} == {2: 2, 3: 3, 4: 3}


def test_kmeans_raises_when_not_converged(spark):
    features_df = create_features_df(spark, np.random.default_rng(1).random((500, 2)))
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_kmeans(features_df, "id", [2], max_passes=1)


def test_product_clusters_have_low_inertia_and_correct_stats(finished):
    profiles = (
        finished("product_hotness_profile").result.set_index("product_id").sort_index()
    )
    codes = profiles[["category", "subcategory"]].fillna("未知").rank(method="dense")
    points = standardize(profiles[SALES_FEATURES].join(codes))
    members = (
        finished("product_hotness_clusters").result.set_index("product_id").sort_index()
    )
    labels = members.cluster_id.to_numpy()
    assert members.cluster_id.unique().tolist() == [0, 1, 2, 3]
    distances = distances_to_centroids(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances**2).sum() <= 1.25 * best_inertia_of_ten_runs(points, 4)
    by_cluster = profiles.total_qty.groupby(labels)
    assert np.allclose(members.cluster_total_qty, by_cluster.transform("mean"))
    assert members.cluster_size.eq(by_cluster.transform("size")).all()


def test_subcategory_map_matches_first_two_principal_components(finished, vectors):
    coords = finished("subcategory_map").result.sort_values("subcategory")
    u, sigma, _ = np.linalg.svd(vectors)
    for component, axis in enumerate("xy"):
        projection = u[:, component] * sigma[component]
        assert np.allclose(coords[axis], projection * np.sign(max(projection, key=abs)))
        assert np.allclose(
            coords[f"{axis}_share"], sigma[component] ** 2 / (sigma**2).sum()
        )


def test_bundles_are_top_ranked_pairs_per_cluster(finished):
    cluster_ids = (
        finished("subcategory_clusters").result.set_index("subcategory").cluster_id
    )
    pairs = finished("bundle_candidates").result
    pairs = pairs.assign(cluster_id=pairs.subcategory_a.map(cluster_ids))
    intra_cluster = pairs[pairs.cluster_id == pairs.subcategory_b.map(cluster_ids)]
    expected = (
        intra_cluster.sort_values(["cluster_id", "pair_rank"])
        .groupby("cluster_id")
        .head(20)
    )

    run = finished("bundle_recommendations")
    bundles = run.result.set_index("bundle_id").sort_index()
    assert bundles.index.tolist() == list(range(1, len(expected) + 1))
    assert bundles.to_numpy().tolist() == expected[bundles.columns].to_numpy().tolist()
    clusters = run.json("bundle_clusters")
    assert sorted(clusters.subcategories.explode()) == sorted(cluster_ids.index)
    assert clusters.inner_pair_count.sum() == intra_cluster.pair_count.sum()
    totals = {"clusters": len(clusters), "subcategories": len(cluster_ids)}
    totals |= clusters[["products", "qty"]].sum().to_dict()
    assert totals.items() <= run.figures("bundles").items()
    saving = (bundles.original_price - bundles.bundle_price).sum()
    assert run.figures("bundles")["saving"] == pytest.approx(saving)


def test_cluster_profiles_aggregate_product_stats(finished):
    cluster_ids = (
        finished("subcategory_clusters").result.set_index("subcategory").cluster_id
    )
    products = finished("product_purchase_stats").result
    expected = products.groupby(products.subcategory.map(cluster_ids))
    profiles = (
        finished("bundle_cluster_profiles").result.set_index("cluster_id").sort_index()
    )
    assert profiles.qty.eq(
        expected.qty.sum().reindex(profiles.index, fill_value=0)
    ).all()
    assert np.allclose(profiles.avg_unit_price.dropna(), expected.avg_unit_price.mean())


def test_read_bundles_filters_by_support_and_cluster(spark, finished):
    run = finished("bundle_recommendations")
    least = float(run.result.support.median())
    actual = read_bundles(
        spark, str(run.folder), min_support=least, clusters=[0, 1]
    ).toPandas()
    expected = run.result.query("support >= @least and cluster_id <= 1")
    assert sorted(actual.bundle_id) == sorted(expected.bundle_id)
