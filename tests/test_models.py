"""Tests that models beat simple baselines on holdout data and downstream jobs are consistent."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfloom import jobs
from shelfloom.sources.tables import Tables
from tests.running import run_job

JOBS = """
    refund_model_train payment_model_train order_quantity_model_train listing_demand_model_train
    hotness_model_train province_demand_model_train daily_sales_model_train model_leaderboard
    refund_risk_report feature_importances stream_upload_scoring price_response_curves
    province_reorder_plan market_potential_scan inventory_hotness_scoring neural_demand_models
    refund_driver_coefficients refund_features payment_features order_quantity_features
    order_upload_records order_upload_validation blank_markets market_month_features
    inventory_adjustment_plan stratified_order_split product_horizon_forecast clean_retail_orders
    product_forward_targets product_daily_features province_dealer_coverage
""".split()
ACTIONS_BY_RISK_LEVEL = {
    "高风险": "coupon_and_call",
    "中风险": "track_and_guide",
    "低风险": "fulfil",
}


def auc(labels, scores):
    positive = labels == 1
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def mse(targets, predictions):
    return ((targets - predictions) ** 2).mean()


def split(pdf):
    return pdf[pdf.is_test == 0], pdf[pdf.is_test == 1]


def assert_holdout_fraction(pdf):
    assert abs(pdf.is_test.sum() - len(pdf) / 5) <= 2 * math.sqrt(len(pdf))


def test_payment_model_auc_meets_order_value_baseline(finished):
    gross = finished("payment_features").result[["row_no", "gross"]]
    scored = finished("payment_model_train").result.merge(
        gross, on="row_no", validate="1:1"
    )
    assert len(scored) == len(gross)
    _, test = split(scored)
    baseline_auc = auc(test.is_paid, test.gross)
    assert (
        auc(test.is_paid, test.probability)
        >= max(baseline_auc, 1 - baseline_auc) - 0.02
    )


def test_hotness_model_meets_accuracy_threshold(finished):
    train, test = split(finished("hotness_model_train").result)
    assert set(test.predicted) <= set(train.hotness)
    assert test.predicted.eq(test.hotness).mean() >= 0.85


def test_market_scan_uses_history_when_available(finished):
    market_keys = ["province", "category"]
    scan = finished("market_potential_scan").result.set_index(market_keys).sort_index()
    history = (
        finished("market_month_features").result.groupby(market_keys).amount.mean()
    )
    covered = scan[scan.status == "已覆盖"]
    untapped = scan[scan.status == "空白-预测"]
    assert np.allclose(covered.forecast_amount, history)
    assert set(untapped.index) == set(
        finished("blank_markets").result.set_index(market_keys).index
    )
    assert untapped.forecast_amount.ge(0).all() and untapped.history_amount.isna().all()
    quartile = sum(
        map(scan.forecast_amount.ge, scan.forecast_amount.quantile([0.25, 0.5, 0.75]))
    )
    assert scan.potential.eq(
        np.take(["建议放弃", "低潜力", "中潜力", "高潜力"], quartile)
    ).all()


@pytest.mark.parametrize("potentials", [["高潜力"], ["建议放弃", "低潜力"]])
def test_shortlist_selects_top_untapped_markets(
    spark, data_dir, finished, tmp_path, potentials
):
    scan = finished("market_potential_scan")
    options = {"scan_dir": str(scan.folder), "potentials": potentials}
    shortlist = run_job(
        jobs.expansion_shortlist, spark, data_dir, tmp_path, **options
    ).result
    candidates = scan.result.query("status == '空白-预测' and potential in @potentials")
    expected = candidates.forecast_amount.nlargest(10)
    assert (
        shortlist.sort_values("market_rank").forecast_amount.tolist()
        == expected.tolist()
    )
    assert shortlist.teams.eq(max(1, len(candidates) // 3)).all()


def test_inventory_scoring_uses_model_predictions(finished):
    scored = finished("inventory_hotness_scoring").result
    assert set(scored.product_id) == set(
        finished("inventory_adjustment_plan").result.product_id
    )
    assert scored.notna().all(axis=None)
    predictions = (
        finished("hotness_model_train").result.set_index("product_id").predicted
    )
    wholesale = scored[scored.channel == "wholesale"]
    assert wholesale.hotness.eq(wholesale.product_id.map(predictions)).all()
    assert scored.labelled_by.eq("units_rule").eq(scored.channel == "online").all()


def test_inventory_scoring_falls_back_to_rule_without_model(
    spark, data_dir, finished, tmp_path
):
    options = {"model_dir": str(tmp_path / "nothing")}
    scored = run_job(
        jobs.inventory_hotness_scoring, spark, data_dir, tmp_path, **options
    ).result
    rule_labels = (
        finished("inventory_adjustment_plan").result.set_index("product_id").hotness
    )
    assert (
        set(scored.labelled_by) == {"rule"}
        and scored.hotness.eq(scored.product_id.map(rule_labels)).all()
    )


def test_refund_coefficients_match_reference_logistic_regression(
    spark, data_dir, finished
):
    orders = (
        Tables(spark, data_dir).located_orders().toPandas().dropna(subset="created_at")
    )
    orders = orders.assign(refunded=orders.refund > 0, is_paid=orders.paid > 0)
    provinces = orders.groupby("province")[["refunded", "is_paid"]].sum()
    paid = orders[orders.is_paid]
    delay_hours = (paid.paid_at - paid.created_at).dt.total_seconds() / 3600
    features = {
        "gross": paid.gross.astype(float),
        "order_hour": paid.created_at.dt.hour,
        "is_weekend": paid.created_at.dt.weekday >= 5,
        "delay_hours": delay_hours.fillna(0).clip(lower=0),
        "province_risk": paid.province.map(provinces.refunded / provinces.is_paid),
    }
    x = np.column_stack(list(features.values()))
    y = paid.refunded.to_numpy()
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(y))])
    weight = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.diag([2.0] * 5 + [0.0])
    coefficients = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * weight * p * (1 - p)) @ x + penalty
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weight * (p - y)) + penalty @ coefficients
        )

    run = finished("refund_driver_coefficients")
    expected = dict(zip([*features, "intercept"], coefficients))
    assert dict(run.result.to_numpy()) == pytest.approx(expected, abs=1e-3)
    metrics = run.figures("refund_factor_model")
    assert metrics["true_pos"] + metrics["false_neg"] == round(0.3 * y.sum())


def test_reminder_queue_ranks_unpaid_orders_using_saved_model(
    spark, data_dir, finished, tmp_path
):
    training_run = finished("payment_model_train")
    options = {"model_dir": str(training_run.folder / "models" / "payment")}
    run = run_job(jobs.payment_reminder_queue, spark, data_dir, tmp_path, **options)
    orders = finished("clean_retail_orders").result.dropna(subset="created_at")
    unpaid = orders[orders.paid_at.isna() & orders.paid.eq(0)].merge(
        training_run.result, on="row_no"
    )
    unpaid["expected_amount"] = unpaid.probability * unpaid.gross
    expected = unpaid.sort_values(
        ["expected_amount", "row_no"], ascending=[False, True]
    )
    expected = expected.assign(queue_rank=range(1, len(expected) + 1)).set_index(
        "queue_rank"
    )
    queue = run.result.set_index("queue_rank").sort_index()
    pd.testing.assert_frame_equal(queue, expected[queue.columns])
    assert (
        run.csv("payment_reminder_queue").queue_rank.tolist()
        == queue.index.tolist()
        != []
    )
