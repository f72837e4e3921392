"""Boundary tests for planning rules and their reports, with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from shelfloom import jobs
from shelfloom.ml.hotness import label_items
from shelfloom.ml.market_potential import build_heatmap
from shelfloom.operators.summaries import create_literal_df
from shelfloom.plans.inventory.adjustment import plan_adjustments
from shelfloom.plans.inventory.replenishment import plan_restocking, stock_by_category
from tests.comparing import index_rows_by_key
from tests.running import run_job
from tests.sheets import make_wholesale_line, write_sheets

NOON = datetime(2025, 11, 3, 12)


def make_order(**overrides):
    return {
        "address": "甲省",
        "created_at": NOON,
        "gross": "100",
        "paid": "100",
        **overrides,
    }


def test_stock_status_at_two_units_per_day(spark):
    # (channel, stock) -> (safety stock, days to depletion, status, restock quantity)
    expected = {
        ("wholesale", 0): (14, 0, "已断货", 134),
        ("wholesale", 14): (14, 0, "告急", 120),
        ("wholesale", 29): (14, 7, "偏低", 60),
        ("wholesale", 30): (14, 8, "正常", 60),
        ("wholesale", 43): (14, 14, "正常", 60),
        ("wholesale", 44): (14, 15, "正常", 0),
        ("wholesale", 59): (14, 22, "正常", 0),
        ("wholesale", 60): (42, 9, "正常", 60),
        ("wholesale", 103): (42, 30, "正常", 0),
        ("wholesale", 104): (42, 31, "充足", 0),
        ("online", 28): (28, 0, "告急", 90),
        ("online", 29): (28, 0, "偏低", 40),
    }
    items_df = create_literal_df(
        spark,
        [
            (channel, channel, stock, 120, date(2025, 4, 9))
            for channel, stock in expected
        ],
        "channel string, category string, stock bigint, total_qty bigint, last_sold date",
    )
    plan_df = plan_restocking(items_df)
    actual_df = plan_df.select(
        *"channel stock safety_stock depletion_days status restock_qty".split()
    )
    assert {row[:2]: row[2:] for row in actual_df.collect()} == expected
    per_category = sorted(stock_by_category(plan_df).collect())
    assert per_category == [("online", 2, 57, 1), ("wholesale", 10, 486, 2)]


def test_action_priorities_on_both_sides_of_each_turnover_threshold(spark):
    # At one unit a day, turnover days are half the stock.
    stock_levels = (60, 61, 180, 181, 360, 361)
    expected = {
        "热销": [1, 2, 2, 9, 9, 9],
        "正常": [10, 10, 10, 6, 6, 5],
        "滞销预警": [7, 7, 7, 4, 4, 3],
        "呆滞": [8] * 6,
    }
    rows = [(hotness, stock, 365) for hotness in expected for stock in stock_levels]
    items_df = create_literal_df(
        spark, rows, "hotness string, stock bigint, total_qty bigint"
    )
    plan = index_rows_by_key(plan_adjustments(items_df), "hotness", "stock")
    for hotness, priorities in expected.items():
        assert [
            plan[hotness, stock].action_priority for stock in stock_levels
        ] == priorities
    assert {key for key, row in plan.items() if row.is_urgent} == {
        ("热销", 60),
        ("滞销预警", 361),
    }


def test_bids_at_order_shares_of_exactly_five_and_two_percent(spark, tmp_path):
    orders_per_hour = {8: 23, 9: 23, 10: 23, 11: 23, 12: 5, 13: 2, 14: 1}
    hours = [hour for hour, count in orders_per_hour.items() for _ in range(count)]
    orders = [make_order(created_at=NOON.replace(hour=hour)) for hour in hours]
    data_dir = write_sheets(tmp_path, retail_orders=orders)
    advice = index_rows_by_key(jobs.ad_hour_advice(spark, data_dir), "order_hour")
    assert [advice[hour].bid_pct for hour in orders_per_hour] == [
        100,
        100,
        100,
        80,
        70,
        70,
        50,
    ]
    assert {hour for hour, row in advice.items() if row.is_low} == set(range(6))


def test_bundle_tiers_begin_at_one_and_three_percent_support(spark, tmp_path):
    paired_products = ["B"] * 6 + ["C"] * 5 + ["D"] * 2 + ["E"] + ["unlisted"] * 186
    lines = [
        make_wholesale_line(order_id=f"W{i}", product_id=product)
        for i, paired_product in enumerate(paired_products)
        for product in ("A", paired_product)
    ]
    lines += [
        make_wholesale_line(order_id="single"),
        make_wholesale_line(order_id=None),
        make_wholesale_line(order_id=None),
    ]
    catalog = [
        {"product_id": name, "subcategory": name, "list_price": "2.5"}
        for name in "ABCDE"
    ]
    data_dir = write_sheets(tmp_path, channel_lines=lines, product_catalog=catalog)
    bundles_df = jobs.bundle_candidates(spark, data_dir).orderBy("pair_rank")
    assert bundles_df.select("support", "recommendation", "bundle_price").collect() == [
        (0.03, "强烈推荐", 4.2),
        (0.025, "推荐", 4.0),
        (0.01, "推荐", 4.0),
        (0.005, "常规", 3.8),
    ]


def test_price_list_reports_summary_metrics_and_category_counts(spark, tmp_path):
    prices = {"X1": "10", "X2": "0"}
    data_dir = write_sheets(
        tmp_path / "in",
        channel_lines=[
            make_wholesale_line(product_id=product_id) for product_id in prices
        ],
        product_catalog=[
            {"product_id": product_id, "category": "护肤", "list_price": price}
            for product_id, price in prices.items()
        ],
        listing_snapshots=[{"listing_id": "1", "title": "面膜礼盒", "price": "40"}],
    )
    run = run_job(jobs.price_list_build, spark, data_dir, tmp_path / "out")
    expected_counts = {"items": 3, "wholesale": 2, "online": 1, "bundles": 1}
    assert run.figures("price_list") == expected_counts | {
        "min_price": 10,
        "max_price": 40,
        "avg_price": 25,
    }
    per_category = run.json("reports/price_list_items")
    assert dict(zip(per_category.category, per_category["items"])) == {
        "护肤": 2,
        "面膜": 1,
    }


def test_listings_are_labelled_by_units_rule_instead_of_model(spark):
    class PassthroughModel:
        best = "forest"

        def score(self, profiles_df, output_col):
            return profiles_df.withColumn(output_col, profiles_df.hotness)

    rows = [
        ("X1", 40, 3),
        ("X2", 50, 3),
        ("TB-weak", 1, 0),
        ("TB-mid", 45, 0),
        ("TB-top", 9999, 0),
    ]
    items_df = create_literal_df(
        spark, rows, "product_id string, total_qty bigint, order_count bigint"
    )
    profile_rows = [("X1", "热销"), ("X2", "正常")]
    profiles_df = create_literal_df(
        spark, profile_rows, "product_id string, hotness string"
    )
    labelled_rows = label_items(items_df, profiles_df, PassthroughModel()).collect()
    assert {
        row.product_id: (row.hotness, row.labelled_by) for row in labelled_rows
    } == {
        "X1": ("热销", "forest"),
        "X2": ("正常", "forest"),
        "TB-weak": ("滞销预警", "units_rule"),
        "TB-mid": ("正常", "units_rule"),
        "TB-top": ("热销", "units_rule"),
    }


def test_heatmap_includes_omitted_markets_in_totals_and_requires_five_markets(spark):
    rows = [
        ("甲", "x", 5.0),
        ("甲", "z", 1.0),
        ("乙", "y", 4.0),
        ("丙", "y", 2.0),
        ("丁", "x", 1.0),
    ]
    schema = (
        "province string, category string, forecast_amount double, potential string"
    )
    opportunities_df = create_literal_df(
        spark, [(*row, "高潜力") for row in rows], schema
    )
    assert sorted(
        build_heatmap(opportunities_df, 2, 2).collect(), key=lambda cell: cell[2:4]
    ) == [
        ("甲", "x", 1, 1, 5, "高潜力", 6, 6),
        ("甲", "y", 1, 2, 0, None, 6, 6),
        ("乙", "x", 2, 1, 0, None, 4, 6),
        ("乙", "y", 2, 2, 4, "高潜力", 4, 6),
    ]
    assert build_heatmap(opportunities_df.filter("province != '丁'")).collect() == []


def test_horizon_without_training_data_falls_back_to_recent_mean(spark, tmp_path):
    # The last two of the nine days are held out, so even day one's 7-day target overlaps the test set.
    lines = [
        make_wholesale_line(order_date=f"2025-06-0{day}", qty=str(day))
        for day in range(1, 10)
    ]
    forecasts_df = jobs.product_horizon_forecast(
        spark, write_sheets(tmp_path, channel_lines=lines)
    )
    latest_df = forecasts_df.filter("is_latest = 1").select("horizon", "forecast_qty")
    assert dict(latest_df.collect()) == {7: 42, 14: 84, 30: 180}
