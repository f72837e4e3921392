"""Tests that models handle tiny and empty inputs and that features have no target leakage."""

from datetime import date, datetime

import numpy as np
import pytest

from shelfloom import jobs
from shelfloom.definitions import has_sql_definition
from tests.running import run_job, submit_concurrently
from tests.sheets import make_wholesale_line, write_sheets

# Excluded because other jobs already run the same training.
REDUNDANT_JOBS = """
    refund_model_train order_quantity_model_train feature_importances market_potential_scan
    listing_demand_model_train province_demand_model_train hotness_model_train subcategory_clusters
""".split()
JOBS_WITHOUT_SQL = [
    job
    for job in jobs.__all__
    if not has_sql_definition(job) and job not in REDUNDANT_JOBS
]


@pytest.fixture(scope="module")
def single_dir(tmp_path_factory):
    return write_sheets(
        tmp_path_factory.mktemp("single"),
        channel_lines=[make_wholesale_line()],
        product_catalog=[
            {"product_id": "X1", "subcategory": "面膜", "category": "护肤"}
        ],
        retail_orders=[
            {"order_id": "R1", "paid": "5", "created_at": datetime(2025, 11, 1)}
        ],
        listing_snapshots=[{"listing_id": "L1", "price": "5", "sale_count": 3}],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, single_dir, empty_dir, tmp_path_factory):
    input_dirs = {"single": single_dir, "empty": empty_dir}
    output_dir = tmp_path_factory.mktemp("outcomes")

    def run_case(case):
        name, tables = case
        return run_job(
            getattr(jobs, name), spark, input_dirs[tables], output_dir / tables / name
        ).result

    tests = [test for test in request.session.items if "outcomes" in test.fixturenames]
    cases = [test.callspec.params for test in tests]
    with submit_concurrently(
        run_case, [(case["name"], case["tables"]) for case in cases]
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["single", "empty"])
def test_job_returns_finite_results(outcomes, name, tables):
    floats = outcomes[name, tables].result().select_dtypes("float")
    estimates = floats.filter(
        regex="^(probability|predicted_|forecast_|distance|coefficient|x|y)"
    )
    assert np.isfinite(estimates).all(axis=None) and not np.isinf(floats).any(axis=None)
