"""Tests for job exports, reports and parameters."""

import pytest

from shelfloom import cli, jobs
from shelfloom.plans.discounts.policy import DiscountPolicy
from tests.running import run_job

JOBS = """
    clean_retail_orders monthly_channel_sales customer_rfm customer_value_scores source_overview
    price_list_build stock_status_plan inventory_adjustment_plan top_demand_forecasts
    ad_hour_advice discount_plan discount_category_risk discount_bundle_match
    discount_strategy_sheet product_hotness_profile
""".split()


@pytest.fixture(scope="module")
def data_dir(patterned_dir):
    return patterned_dir


@pytest.mark.parametrize(
    ("job", "export", "column", "sign"),
    [
        ("customer_value_scores", "customer_value_scores", "score", -1),
        ("price_list_build", "price_list", "list_position", 1),
        (
            "inventory_adjustment_plan",
            "inventory_adjustment_plan",
            "action_priority",
            1,
        ),
        ("ad_hour_advice", "ad_hour_advice", "order_hour", 1),
    ],
)
def test_csv_exports_are_complete_and_sorted(finished, job, export, column, sign):
    exported = finished(job).csv(export)
    assert len(exported) == len(finished(job).result)
    assert (exported[column] * sign).is_monotonic_increasing


@pytest.mark.parametrize(
    ("job", "report", "label", "count"),
    [
        ("stock_status_plan", "items_per_status", "status", "items"),
        ("product_hotness_profile", "products_per_hotness", "hotness", "products"),
    ],
)
def test_reported_label_counts_match_results(finished, job, report, label, count):
    reported = finished(job).json(f"reports/{report}").set_index(label)
    assert (
        reported[count].to_dict()
        == finished(job).result[label].value_counts().to_dict()
    )
    assert reported.share.sum() == pytest.approx(1)


def test_cleaning_metrics_reconcile_with_row_counts(finished):
    run = finished("clean_retail_orders")
    metrics = run.figures("clean_retail_orders_rows")
    assert metrics["rows_read"] - metrics["rows_dropped"] == len(run.result)
    assert metrics["without_paid_at"] == run.result.paid_at.isna().sum()


def test_preview_contains_first_thousand_lines(finished):
    preview = finished("source_overview").csv("channel_lines_preview")
    assert len(preview) == 1000 and preview.row_no.is_monotonic_increasing


def test_stock_export_is_sorted_by_urgency(finished):
    exported = finished("stock_status_plan").csv("stock_status_plan")
    urgency = exported.status.map(["已断货", "告急", "偏低", "正常", "充足"].index)
    sort_keys = list(zip(urgency, exported.depletion_days))
    assert sort_keys == sorted(sort_keys)


def test_top_forecasts_match_largest_in_inventory_plan(finished):
    top_forecasts = finished("top_demand_forecasts").result.sort_values("demand_rank")
    forecasts = finished("inventory_adjustment_plan").result.forecast_qty
    assert top_forecasts.forecast_qty.tolist() == forecasts.nlargest(20).tolist()


def test_portfolio_report_matches_plan_totals(finished):
    plan = finished("discount_plan").result
    run = finished("discount_category_risk")
    metrics = run.figures("discount_portfolio")
    assert metrics["profit"] == pytest.approx(plan.profit.sum())
    assert metrics["short_products"] == plan.stock_gap.gt(0).sum()
    assert len(run.json("reports/highest_margins")) == 10


def test_strategy_sheet_text_matches_plan_and_bundles(finished):
    sheet, plan, bundle_matches = (
        finished(f"discount_{name}").result.set_index("row_no").sort_index()
        for name in ("strategy_sheet", "plan", "bundle_match")
    )
    assert sheet.rate_text.eq(plan.rate.map("{:.0%}".format)).all()
    assert sheet.strategy.str.contains("需补货").eq(plan.stock_gap > 0).all()
    assert (
        sheet.strategy.str.contains("套餐").eq(bundle_matches.pair_rank.notna()).all()
    )


def test_custom_policy_selects_best_rate(spark, awkward_dir):
    policy = {
        "lowest_rate": 40,
        "highest_rate": 100,
        "rate_step": 3,
        "forecast_days": 14,
    }
    scenarios = jobs.discount_rate_scenarios(
        spark, awkward_dir, safety_stock_pct=35, **policy
    )
    scenarios = scenarios.toPandas().sort_values(
        ["stock_gap", "profit", "rate_pct"], ascending=[1, 0, 1]
    )
    assert scenarios.groupby("row_no").head(1).is_chosen.eq(1).all()
    assert set(scenarios.rate_pct) == set(range(40, 101, 3))


def test_policy_rejects_inverted_rate_range():
    with pytest.raises(ValueError, match="Rates must rise"):
        DiscountPolicy(lowest_rate=90, highest_rate=80)


def test_inventory_plan_filters_preserve_ratings(spark, data_dir, finished, tmp_path):
    options = {"hotness": ["热销"], "health": ["库存偏低", "库存正常"]}
    filtered_run = run_job(
        jobs.inventory_adjustment_plan, spark, data_dir, tmp_path, **options
    )
    expected = finished("inventory_adjustment_plan").result.query(
        "action_priority <= 2"
    )
    assert sorted(filtered_run.result.product_id) == sorted(expected.product_id)


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__


def test_cli_runs_job_with_parameters(spark, small_dir, tmp_path):
    command = [
        "run",
        "top_abandoned_orders",
        "--input",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    cli.main([*command, "--set", "count=3"])
    assert (
        spark.read.parquet(
            str(tmp_path / "results/top_abandoned_orders.parquet")
        ).count()
        == 3
    )
    with pytest.raises(SystemExit):
        cli.main([*command, "--set", "colour=red"])
