"""Test that jobs avoid unnecessary writes, shuffles and memory use. All test data is synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfloom import jobs
from shelfloom.ml.neural import select_epoch_blocks, build_shuffled_blocks
from shelfloom.operators import partitioning
from shelfloom.operators.summaries import count_distinct_per_key
from shelfloom.plans.inventory.items import online_items
from shelfloom.plans.preparation import cleaning
from shelfloom.sources.tables import Tables
from shelfloom.streaming.upsert_table import UpsertTable
from tests.comparing import assert_same_rows
from tests.sheets import make_wholesale_line, write_sheets


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    lines = [
        make_wholesale_line(
            order_id=f"W{i // 3}",
            order_date=f"2025-06-{i // 30 + 1:02}",
            customer_id=f"K{i % 7}" if i % 7 else None,
            product_id=f"X{i % 2}",
            province=f"P{i % 5}",
        )
        for i in range(600)
    ]
    catalog = [
        {"product_id": f"X{i}", "category": f"C{i}", "list_price": "9"} for i in (0, 5)
    ]
    data_dir = tmp_path_factory.mktemp("sales")
    return write_sheets(
        data_dir, channel_lines=lines + lines[:50], product_catalog=catalog
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet or CSV during a test."""
    written_dfs = []

    def make_spy(write):
        def spy_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        return spy_write

    for method_name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            make_spy(getattr(DataFrameWriter, method_name)),
        )
    return written_dfs


def test_features_are_materialized_once_for_all_horizons(spark, sales_dir, written):
    forecasts_df = jobs.product_horizon_forecast(
        spark, sales_dir, forest_trees=1, forest_depth=1
    )
    assert forecasts_df.count() == 2 * 20 * 3
    assert sum("lag_30" in df.columns for df in written) == 1


def get_physical_plan(df):
    """Return the physical plan of an unexecuted DataFrame, with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 8000)
    repartitioned_dfs = [
        partitioning.repartition_by_keys(spark.range(size), ["id"])
        for size in (3000, 30_000)
    ]
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [3, 30]


def test_input_of_unknown_size_uses_session_partition_count(scattered):
    df = scattered.createDataFrame(
        scattered.sparkContext.parallelize([(1,), (2,)], 1), "id int"
    )
    assert partitioning.repartition_by_keys(df, ["id"]).rdd.getNumPartitions() == 4


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target partition size so a few kilobytes of input span several tasks."""
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 4000)


def assert_dedup_after_shuffle(plan):
    assert re.search(
        r"Exchange hashpartitioning\(order_id, order_date, .*REPARTITION_BY_NUM", plan
    )
    assert not re.search(
        r"hashpartitioning\(order_id, order_date, .*ENSURE_REQUIREMENTS", plan
    )


def test_cleaning_repartitions_before_deduplication(
    spark, sales_dir, written, small_tasks
):
    assert jobs.clean_channel_lines(spark, sales_dir).count() == 600
    assert_dedup_after_shuffle(get_physical_plan(written[0]))


def assert_distinct_count_after_shuffle(written_dfs):
    plan = get_physical_plan(
        next(df for df in written_dfs if "provinces" in df.columns)
    )
    assert "Expand" not in plan and "REPARTITION_BY_NUM" in plan


def test_distinct_counts_are_per_column_and_ignore_nulls(scattered):
    rows = [
        ("a", "x", "x"),
        ("a", "x", "y"),
        ("a", None, "y"),
        ("b", None, None),
        (None, "x", ""),
    ]
    df = scattered.createDataFrame(rows, "key string, one string, two string")
    counts_df = count_distinct_per_key(df, "key", ones="one", twos="two")
    assert set(counts_df.collect()) == {("a", 1, 2), ("b", 0, 0), (None, 1, 1)}


def test_hotness_training_repartitions_before_distinct_count(spark, sales_dir, written):
    assert jobs.hotness_model_train(spark, sales_dir).count() == 2
    assert_distinct_count_after_shuffle(written)


def test_hotness_scoring_repartitions_before_distinct_count(
    spark, sales_dir, written, tmp_path
):
    jobs.inventory_hotness_scoring(spark, sales_dir, model_dir=str(tmp_path))
    assert_distinct_count_after_shuffle(written)


def test_product_profiles_repartition_before_distinct_count(spark, sales_dir, written):
    profiles_df = jobs.product_hotness_profile(spark, sales_dir)
    assert (
        profiles_df.select("orders", "provinces", "customers").collect()
        == [(200, 5, 6)] * 2
    )
    assert_distinct_count_after_shuffle(written)


@pytest.mark.parametrize("size", [7, 105])
def test_epoch_selects_only_blocks_containing_its_samples(spark, size):
    df = spark.range(size, numPartitions=1).selectExpr(
        "array(double(id)) x", "double(id) y"
    )
    blocks = build_shuffled_blocks(df, 10, seed=3)
    permutation = np.random.default_rng(3).permutation(size)
    for epoch in (0, 10, 11):
        expected_ids = set(permutation[np.arange(epoch * 10, epoch * 10 + 10) % size])
        selected_blocks = [
            set(np.frombuffer(row.y))
            for row in select_epoch_blocks(blocks, epoch, 10).collect()
        ]
        assert expected_ids <= set().union(*selected_blocks) and all(
            expected_ids & block for block in selected_blocks
        )


def test_large_insert_joins_existing_rows_once(scattered, tmp_path, written):
    table = UpsertTable(scattered, str(tmp_path / "ids"), ["id"], "id long", part="id")
    table.insert_unseen(scattered.range(60), 0)
    inserted_df = table.insert_unseen(scattered.range(40, 100), 1)
    assert sorted(row.id for row in inserted_df.collect()) == list(range(60, 100))
    assert get_physical_plan(written[-1]).count("Join") == 1


def test_audit_repartitions_before_deduplication(spark, sales_dir, small_tasks):
    audit_df = jobs.cleaning_audit(spark, sales_dir)
    assert_dedup_after_shuffle(get_physical_plan(audit_df))
    assert audit_df.where("sheet = 'channel_lines'").first().repeats == 50


@pytest.fixture(scope="module")
def hot_orders_dir(tmp_path_factory):
    """Write small orders with nulls and late duplicates, a large order and a heavily duplicated line."""
    small_order_lines = [
        make_wholesale_line(
            order_id=f"W{i // 3}",
            customer_id=f"K{i % 7}" if i % 7 else None,
            qty=str(i),
        )
        for i in range(900)
    ]
    large_order_lines = [
        make_wholesale_line(order_id="large", qty=str(i)) for i in range(600)
    ]
    duplicates = [make_wholesale_line(order_id="copied", city=None)] * 300
    edge_cases = [
        make_wholesale_line(order_id=None),
        make_wholesale_line(order_id=" "),
        make_wholesale_line(order_id=" large", qty="5"),
        {},
    ]
    lines = (
        small_order_lines
        + large_order_lines
        + duplicates
        + edge_cases
        + small_order_lines[:20]
        + large_order_lines[:20]
    )
    data_dir = tmp_path_factory.mktemp("hot_orders")
    return write_sheets(
        data_dir, channel_lines=lines, product_catalog=[{"product_id": "X1"}]
    )


def get_shuffle_keys(df):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), [A-Z]", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    "folder", ["sales_dir", "hot_orders_dir", "awkward_dir", "empty_dir"]
)
def test_cleaning_by_order_matches_default_cleaning(scattered, request, folder):
    lines_df = Tables(scattered, request.getfixturevalue(folder)).dated_lines()
    assert_same_rows(
        cleaning.cleaned_lines_by_order(lines_df), cleaning.cleaned_lines(lines_df)
    )


def test_only_large_orders_span_multiple_partitions(
    scattered, hot_orders_dir, small_tasks
):
    lines_df = cleaning.cleaned_lines_by_order(
        Tables(scattered, hot_orders_dir).dated_lines()
    )
    partitions_pdf = lines_df.select(
        "order_id", F.spark_partition_id().alias("task")
    ).toPandas()
    partitions_per_order = partitions_pdf.groupby("order_id").task.nunique()
    assert (
        partitions_per_order["large"] > 1 and (partitions_per_order == 1).mean() > 0.9
    )


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_keys_are_detected_in_input_of_unknown_size(scattered, hot):
    keys_rdd = scattered.sparkContext.parallelize(
        [(key,) for key in [*range(4000), *[hot] * 1000]], 2
    )
    df = scattered.createDataFrame(keys_rdd, "id int")
    non_skewed_df = df.where(~partitioning.hot_key_condition(df, "id"))
    assert (
        3900 < non_skewed_df.count() <= 4000
        and non_skewed_df.where(F.col("id").eqNullSafe(hot)).isEmpty()
    )
    assert partitioning.hot_key_condition(non_skewed_df, "id") is None


def test_inventory_plan_shuffles_lines_by_order_id(
    spark, sales_dir, written, small_tasks
):
    (item,) = jobs.inventory_adjustment_plan(spark, sales_dir).collect()
    assert item.forecast_qty == pytest.approx(300 * 30 / 365)
    assert [keys for keys in get_shuffle_keys(written[0]) if "order_id" in keys] == [
        "order_id"
    ]


def test_inventory_shuffles_titles_of_stocked_listings_only(
    scattered, awkward_dir, written
):
    jobs.inventory_table_build(scattered, awkward_dir)
    pre_shuffle_plan = get_physical_plan(written[0]).rpartition("partial_min_by(title")[
        2
    ]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", pre_shuffle_plan.partition("FileScan")[0], re.S
    )


def test_stocked_listings_are_ranked_by_first_snapshot_per_shop(scattered, tmp_path):
    rows = [
        (None, "S1", "no id", 99),
        ("grown", "S1", "first", 1),
        ("grown", "S1", "later", 90),
        ("shared", "S1", "weaker shop", 2),
        (" shared", None, None, 8),
        ("shared", None, "later", 70),
        ("tied", "S1", "earlier", 5),
        ("tied", "S1", "earlier", 5),
        ("tied", "S2", "other shop", 5),
        ("also tied", "S1", "too late", 5),
        ("uncounted", "S1", "no sales", None),
    ]
    snapshots = [
        dict(zip(("listing_id", "shop", "title", "sale_count"), row)) for row in rows
    ]
    tables = Tables(scattered, write_sheets(tmp_path, listing_snapshots=snapshots))
    items_df = online_items(cleaning.cleaned_listings(tables.snapshots()), count=2)
    actual = sorted(
        items_df.select("product_id", "product_name", "total_qty").collect()
    )
    assert actual == [("TB-shared", "未知商品", 8), ("TB-tied", "earlier", 5)]
