"""Tests that sketch-based estimates stay within their error bounds."""

import pandas as pd
import pytest

from shelfloom import jobs
from shelfloom.definitions import sql_definition
from tests.comparing import connect_duckdb


@pytest.fixture
def lines(data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql_definition("dated_lines")).df()


def test_approx_market_reach_is_within_five_percent(spark, data_dir, lines):
    periods = [lines.order_date.dt.strftime("%Y-%m"), "all"]
    period_lines = pd.concat([lines.assign(period=period) for period in periods])
    groups = period_lines.groupby(["province", "period"])
    actual = jobs.approx_market_reach(spark, data_dir).toPandas()
    actual = actual.set_index(["province", "period"]).sort_index()
    assert actual.line_count.to_dict() == groups.size().to_dict()
    for entity in ("customer", "order", "product"):
        exact = groups[f"{entity}_id"].nunique()
        assert (
            (actual[f"{entity}s"] - exact).abs().le((0.05 * exact).clip(lower=3)).all()
        )
        assert actual[f"{entity}s"].eq(0).equals(exact.eq(0))


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, lines):
    dealers = lines.groupby("customer_id")
    products = lines.groupby("product_id")
    measures = {
        "line_qty": lines.qty,
        "customer_amount": dealers.amount.sum().round(6),
        "customer_orders": dealers.order_id.nunique(),
        "product_qty": products.qty.sum(),
        "product_lines": products.size(),
    }
    actual = jobs.approx_quartile_thresholds(spark, data_dir).collect()
    assert len(actual) == 15
    for measure, quartile, size, threshold in actual:
        diffs = (measures[measure] - threshold).round(4)
        assert size == len(diffs) and diffs.eq(0).any()
        assert diffs.lt(0).sum() <= (quartile / 4 + 0.001) * size + 1
        assert diffs.le(0).sum() >= (quartile / 4 - 0.001) * size - 1
