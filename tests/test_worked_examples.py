"""Test the business rules on examples small enough to verify by hand."""

from datetime import date

import pytest

from shelfloom import jobs
from tests.comparing import index_rows_by_key
from tests.sheets import make_wholesale_line, write_sheets


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given sheets and indexes its rows by the first column."""

    def run_job(job, **sheets):
        result_df = job(spark, write_sheets(tmp_path, **sheets))
        return index_rows_by_key(result_df, result_df.columns[0])

    return run_job


def test_cleaning_reconciles_amounts_and_deduplicates_normalized_lines(run):
    lines = [
        make_wholesale_line(qty="3", amount="20"),
        make_wholesale_line(
            qty="3.0", amount="¥20.00", order_date="2025/6/1", customer_id=" K1 "
        ),
        make_wholesale_line(qty="3", amount="19.99"),
        make_wholesale_line(qty="0", amount="20"),
        make_wholesale_line(unit_price="0.5", amount=None),
        make_wholesale_line(order_date="2052-06-01"),
    ]
    cleaned = run(jobs.clean_channel_lines, channel_lines=lines)
    assert {row_no: row.amount for row_no, row in cleaned.items()} == {
        1: 20,
        3: 30,
        4: 0,
        5: 0,
    }


def test_score_at_threshold_gets_higher_segment(run):
    (customer,) = run(
        jobs.customer_value_scores, channel_lines=[make_wholesale_line()]
    ).values()
    assert (customer.r_pct, customer.score, customer.segment) == (0, 80, "优质客户")


def test_discount_is_allowed_when_stock_exactly_covers_demand(run):
    # At a rate of 0.8, a baseline of 10 units a day gives a 30-day demand of 372, which is 80% of 465.
    offers = [
        {"price": "100", "stock": stock, "total_qty": 3650}
        for stock in (465, 464, 0, 9000)
    ]
    plan = run(jobs.discount_plan, price_uploads=offers)
    assert [(row.rate, row.stock_gap) for _, row in sorted(plan.items())] == [
        (0.8, 0),
        (0.85, 0),
        (0.95, 318),
        (0.7, 0),
    ]
    assert plan[1].profit == pytest.approx(372 * 80 * (1 - 0.6 * 0.8))


def test_price_list_uses_natural_sort_order_and_rounds_half_to_even(run):
    prices = {"X1000": "2.345", "X999": "2.355", "X0999": "1"}
    price_list = run(
        jobs.price_list_build,
        channel_lines=[
            make_wholesale_line(product_id=product_id, qty="61")
            for product_id in prices
        ],
        product_catalog=[
            {"product_id": product_id, "list_price": price}
            for product_id, price in prices.items()
        ],
        listing_snapshots=[{"listing_id": "1", "title": "长" * 49 + "礼盒"}],
        stock_counts=[{"product_id": "X999", "stock": 0}],
    )
    sorted_rows = sorted(price_list.values(), key=lambda row: row.list_position)
    assert [
        (row.product_id, row.price, row.stock, row.is_bundle) for row in sorted_rows
    ] == [
        ("X0999", 1, 2, 0),
        ("X999", 2.36, 0, 0),
        ("X1000", 2.34, 2, 0),
        ("TB-1", 0, 3, 0),
    ]
