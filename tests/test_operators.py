"""Test the generic operators against brute-force results, with a hot key in at least a third of rows."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfloom.operators import cooccurrence
from shelfloom.operators.dedup import first_per_key, last_per_key
from shelfloom.operators.encoding import apply_label_encoding, fit_label_encoding
from shelfloom.operators.joins import (
    join_lookup,
    join_group_stats,
    build_matrix_grid,
    combine_summaries,
)
from shelfloom.operators.ordering import (
    top_n,
    with_small_group_running_totals,
    with_row_number,
    with_running_totals,
)
from shelfloom.operators.quantiles import compute_average_ranks, quartiles
from shelfloom.operators.splits import is_held_out, cache_for_training, split_stratified
from shelfloom.sources.tables import with_catalog
from shelfloom.workspace import materialize, release
from tests.comparing import index_rows_by_key


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    keys = ["hot"] * 12 + [None] * 6 + list("abcde")
    return [
        {
            "id": record_id,
            "key": rng.choice(keys),
            "value": rng.choice([3, 3, 3, rng.randint(-50, 50)]),
            "note": rng.choice([None, "x", "y"]),
        }
        for record_id in rng.sample(range(5000), 600)
    ]


def create_df(session, records):
    return session.createDataFrame(pa.Table.from_pylist(records))


def test_row_numbers_are_consecutive_across_partitions(scattered, records):
    numbered_df = with_row_number(
        create_df(scattered, records), [F.desc("value"), "id"], "position"
    )
    sorted_records = sorted(
        records, key=lambda record: (-record["value"], record["id"])
    )
    expected = {
        record["id"]: position for position, record in enumerate(sorted_records, 1)
    }
    assert dict(numbered_df.select("id", "position").collect()) == expected


def test_running_totals_accumulate_across_partitions(scattered, records):
    totals_df = with_running_totals(
        create_df(scattered, records),
        ["key"],
        [F.desc("id")],
        {"sum": "value"},
        {"before": "note"},
    )
    sums, previous_notes, expected = Counter(), {}, {}
    for record in sorted(records, key=lambda record: -record["id"]):
        sums[record["key"]] += record["value"]
        expected[record["id"]] = sums[record["key"]], previous_notes.get(record["key"])
        previous_notes[record["key"]] = record["note"]
    assert {
        row_id: (row.sum, row.before)
        for row_id, row in index_rows_by_key(totals_df, "id").items()
    } == expected


def test_running_totals_distribute_single_key_across_partitions(scattered):
    df = scattered.range(4000).withColumn("key", F.lit("hot"))
    totals_df = with_running_totals(df, ["key"], ["id"], {"sum": "id"})
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("sum").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 1300


@pytest.mark.parametrize("max_window_rows", [100, 1000])
def test_running_totals_match_with_and_without_skewed_groups(
    scattered, records, max_window_rows
):
    df = create_df(scattered, records)
    window_args = ([F.desc("id")], {"sum": "value"}, {"before": "note"})
    windowed_df = with_small_group_running_totals(
        df, "key", *window_args, max_window_rows
    )
    assert index_rows_by_key(windowed_df, "id") == index_rows_by_key(
        with_running_totals(df, ["key"], *window_args), "id"
    )


def test_top_n_returns_ranked_rows(spark, records):
    top_df = top_n(create_df(spark, records), 3, [F.desc("id")], "rank")
    sorted_ids = sorted((record["id"] for record in records), reverse=True)
    assert dict(top_df.select("rank", "id").collect()) == dict(
        enumerate(sorted_ids[:3], 1)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 6, 7, 600])
def test_quartiles_interpolate_like_numpy(scattered, records, size):
    results = quartiles(create_df(scattered, records).limit(size), ["id", "value"])
    for column, result in zip(["id", "value"], results):
        expected = np.quantile(
            [record[column] for record in records[:size]], [0.25, 0.5, 0.75]
        )
        assert (result.size, list(result.cuts)) == (size, expected.tolist())


def test_quartile_boundaries_break_ties_within_dominant_value(scattered):
    value = F.when(F.col("id") < 50_000, 7).otherwise(-F.col("id"))
    (result,) = quartiles(
        scattered.range(60_001).withColumn("value", value), ["value"], "id"
    )
    assert result.boundaries == ((7, 4999), (7, 19_999), (7, 34_999))


def test_quartiles_are_null_for_empty_input(spark):
    (result,) = quartiles(spark.range(0), ["id"])
    assert (result.size, result.cuts) == (0, (None, None, None))


def test_tied_values_get_average_rank(scattered, records):
    df = create_df(scattered, records).withColumn("negated", -F.col("id"))
    ranked_pdf = (
        compute_average_ranks(df, "id", ["value", "negated"])
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    input_pdf = pd.DataFrame(records).set_index("id").sort_index()
    assert ranked_pdf.value_rank.tolist() == input_pdf.value.rank().tolist()
    assert ranked_pdf.negated_rank.tolist() == list(range(len(records), 0, -1))
    assert set(ranked_pdf.ranked_rows) == {len(records)}


def test_deduplication_preserves_entire_row_including_nulls(scattered, records):
    df = create_df(scattered, records)
    sorted_records = sorted(records, key=lambda record: record["id"])
    for deduplicate, sequence in (
        (first_per_key, sorted_records[::-1]),
        (last_per_key, sorted_records),
    ):
        actual = index_rows_by_key(deduplicate(df, ["key"], "id"), "key")
        expected = {record["key"]: record for record in sequence}
        assert {key: row.asDict() for key, row in actual.items()} == expected


def test_join_lookup_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(60_000, numPartitions=8).withColumn("key", key)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 40_000,
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_join_group_stats_distributes_skewed_group_across_partitions(scattered):
    key = F.when(F.col("id") % 3 != 0, F.col("id"))
    df = scattered.range(30_000).withColumn("key", key)
    stats_df = df.groupBy("key").agg(
        F.count("id").alias("size"), F.max("id").alias("last")
    )
    joined_df = join_group_stats(df, stats_df, ["key"], "size", row_key="id")
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(actual) == 30_000 and actual["last"].eq(actual.key.fillna(29_997)).all()
    assert actual.task[actual.key.isna()].value_counts().max() < 3000


@pytest.mark.parametrize("lookup", ["catalog", "codes"])
def test_lookups_distribute_hot_and_null_keys_without_aqe(spark, lookup):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    number = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("number")
    lines_df = session.range(9000).select(F.col("id").alias("row_no"), number)
    lines_df = lines_df.withColumn("product_id", F.lpad("number", 4, "0"))
    catalog_df = (
        session.range(9000)
        .toDF("code")
        .withColumn("product_id", F.lpad("code", 4, "0"))
    )
    if lookup == "catalog":
        joined_df = with_catalog(lines_df, catalog_df, "code")
    else:
        source_columns = {"code": "product_id"}
        joined_df = apply_label_encoding(
            lines_df,
            fit_label_encoding(catalog_df, source_columns),
            source_columns,
            ["row_no"],
        )
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    expected = actual.number.fillna(-1 if lookup == "catalog" else 0)
    assert len(actual) == 9000 and actual.code.fillna(-1).eq(expected).all()
    assert actual.task.value_counts().max() < 1.3 * 9000 / 8


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (external_df, scratch_df)
    ]
    release(external_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_matrix_grid_contains_each_cell_once(scattered):
    grid_df = build_matrix_grid(
        scattered.range(3).toDF("row"), scattered.range(5).toDF("col"), "col"
    )
    assert set(index_rows_by_key(grid_df, "row", "col")) == {
        (row, col) for row in range(3) for col in range(5)
    }
    assert build_matrix_grid(
        scattered.range(3), scattered.range(0).toDF("col"), "col"
    ).isEmpty()


def test_summaries_combine_into_one_row(spark):
    summary_df = spark.range(4).agg(F.sum("id").alias("a"))
    null_summary_df = spark.range(0).agg(F.max("id").alias("b"))
    assert [
        row.asDict() for row in combine_summaries(summary_df, null_summary_df).collect()
    ] == [{"a": 6, "b": None}]


def test_label_encoding_orders_by_code_point_and_maps_unseen_values_to_zero(scattered):
    train_df = create_df(
        scattered, [{"a": a, "b": "same"} for a in ("𠮷", "ｚ", "B", "a", "B", None)]
    )
    source_columns = {"a_code": "a", "b_code": "b"}
    df = train_df.union(create_df(scattered, [{"a": "new", "b": "new"}]))
    encoded_rows = apply_label_encoding(
        df, fit_label_encoding(train_df, source_columns), source_columns
    ).collect()
    expected = {None: 0, "B": 1, "a": 2, "ｚ": 3, "𠮷": 4, "new": 0}
    assert {row.a: row.a_code for row in encoded_rows} == expected
    assert [row.b_code for row in encoded_rows] == [0] * 7


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_cooccurrence_matches_brute_force_pair_counts(
    scattered, records, monkeypatch, tiny_blocks
):
    if tiny_blocks:
        monkeypatch.setattr(cooccurrence, "_BLOCK_CELLS", 16)
        monkeypatch.setattr(cooccurrence, "_EXACT_IN_DOUBLES", 0)
    baskets = defaultdict(list)
    for record in records:
        if record["key"] is not None:
            baskets[record["value"]].append(record["key"])
    expected = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    basket_sizes = Counter(record["value"] for record in records)
    expected[None, None] = sum(size >= 2 for size in basket_sizes.values())
    counts_df = cooccurrence.count_cooccurrences(
        create_df(scattered, records), "value", "key"
    )
    assert {(a, b): count for a, b, count in counts_df.collect()} == expected


def test_cooccurrence_counts_large_basket_without_enumerating_pairs(spark):
    item = (F.col("id") % 2).cast("string")
    lines_df = spark.range(2_000_000).select(
        F.lit(1).alias("basket"), item.alias("item")
    )
    pair_counts = (
        cooccurrence.count_cooccurrences(lines_df, "basket", "item").dropna().collect()
    )
    assert (
        sorted(row.pair_count for row in pair_counts)
        == [10**12 - 10**6] * 2 + [10**12] * 2
    )


def test_stratified_split_is_exact_and_independent_of_order_and_partitioning(
    spark, scattered, records
):
    split_df = split_stratified(create_df(scattered, records), ["id"], "key")
    reversed_split_df = split_stratified(
        create_df(spark, records[::-1]).repartition(3), ["id"], "key"
    )
    assert index_rows_by_key(split_df, "id") == index_rows_by_key(
        reversed_split_df, "id"
    )
    for _, stratum_size, test_count in (
        split_df.groupBy("key").agg(F.count("id"), F.sum("is_test")).collect()
    ):
        assert test_count == round(stratum_size / 5)


def test_holdout_is_about_20_percent_of_each_id_range(spark):
    df = spark.range(40_000).withColumn("is_test", is_held_out(["id"]))
    for _, test_count in (
        df.groupBy(F.floor(F.col("id") / 10_000)).sum("is_test").collect()
    ):
        assert abs(test_count - 2000) <= 200


def test_training_cache_is_independent_of_input_order_and_partitioning(spark):
    def collect_with_partition_ids(df):
        with cache_for_training(df, ["id"], 40_000) as cached_df:
            return cached_df.withColumn("task", F.spark_partition_id()).toArrow()

    reversed_df = spark.range(39_999, -1, -1, numPartitions=7)
    assert collect_with_partition_ids(spark.range(40_000, numPartitions=1)).equals(
        collect_with_partition_ids(reversed_df)
    )
