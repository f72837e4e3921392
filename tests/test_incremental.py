"""Tests that streams and merges match batch results regardless of input splits or interruptions."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfloom import jobs
from shelfloom.definitions import sql_definition
from shelfloom.streaming import upsert_table
from shelfloom.streaming.merges import DealerTotalsStore
from shelfloom.streaming.upsert_table import UpsertTable
from tests.comparing import assert_matches_sql
from tests.running import run_job
from tests.sheets import (
    to_arrow_table,
    generate_edge_case_sheets,
    make_wholesale_line,
    write_sheets,
)

SHEETS = generate_edge_case_sheets()


def split_into_three_batches(sheet):
    return [SHEETS[sheet][start::3] for start in range(3)]


def setup_incremental_input(tmp_path, source_dir, sheet):
    """Return an input directory with one sheet left empty and a function to append files to it."""
    input_dir = tmp_path / "in"
    shutil.copytree(
        source_dir, input_dir, ignore=shutil.ignore_patterns(f"{sheet}.parquet")
    )
    landing_dir = input_dir / f"{sheet}.parquet"
    landing_dir.mkdir()

    def write_batch(rows):
        pq.write_table(
            to_arrow_table(sheet, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )

    return str(input_dir), write_batch


def interrupt_before_commit(monkeypatch, action, table=""):
    """Run the action and inject a failure just before it commits its write to the table."""
    original_upsert = UpsertTable.upsert

    def failing_upsert(self, rows, version):
        if not self.folder.endswith(table):
            return original_upsert(self, rows, version)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{self.folder}/version-{version}")
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        action()


@pytest.mark.parametrize(
    ("name", "sheet", "last_table"),
    [
        ("stream_order_ingest", "retail_orders", "orders"),
        ("stream_hourly_payments", "retail_orders", "hourly_payments"),
    ],
)
def test_stream_recovers_from_interrupted_write(
    spark, awkward_dir, tmp_path, monkeypatch, name, sheet, last_table
):
    data_dir, write_batch = setup_incremental_input(tmp_path, awkward_dir, sheet)
    first, second, third = split_into_three_batches(sheet)

    def run_stream():
        return getattr(jobs, name)(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    write_batch(third)
    run_stream()
    write_batch(first)
    write_batch(second)
    interrupt_before_commit(monkeypatch, run_stream, last_table)
    assert_matches_sql(run_stream(), sql_definition(name), awkward_dir)


def test_order_ingest_deduplicates_redelivered_export(spark, awkward_dir, tmp_path):
    data_dir, write_batch = setup_incremental_input(
        tmp_path, awkward_dir, "retail_orders"
    )
    for _ in range(2):
        write_batch(
            [
                {"order_id": "R1", "paid": "5"},
                {"order_id": "R1", "paid": "9"},
                {"paid": "1"},
            ]
        )
    run = run_job(
        jobs.stream_order_ingest, spark, data_dir, tmp_path / "out", files_per_batch=1
    )
    assert run.result[["paid", "times_seen"]].to_numpy().tolist() == [[5, 2]]
    assert run.figures("order_ingest") == {"rows_without_id": 1}
    assert not (run.folder / "checkpoints/orders/state").exists()


def test_stock_merge_keeps_latest_count(spark, awkward_dir, tmp_path, monkeypatch):
    first, second, third = (
        write_sheets(tmp_path / f"load{index}", stock_counts=rows)
        for index, rows in enumerate(split_into_three_batches("stock_counts"))
    )
    store_dir = str(tmp_path / "store")
    interrupt_before_commit(
        monkeypatch, lambda: jobs.apply_stock_load(spark, first, store_dir)
    )
    for load_dir in (second, first, third, second):
        stock_df = jobs.apply_stock_load(spark, load_dir, store_dir)
    assert_matches_sql(stock_df, sql_definition("counted_stock"), awkward_dir)


def test_snapshots_limit_directories_scanned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_VERSIONS_TO_READ", 2)
    table = UpsertTable(spark, str(tmp_path), ["id"], "id bigint, written_in int")
    for version in (0, 1, 2, 3, 3, 4, 5):
        table.upsert(
            spark.range(version, 8).selectExpr("id", f"{version} AS written_in"),
            version,
        )
    assert dict(table.read().collect()) == {key: min(key, 5) for key in range(8)}
    assert dict(table.read(before=4).collect()) == {
        key: min(key, 3) for key in range(8)
    }
    scanned_dirs = {file.split("/")[-3] for file in table.read().inputFiles()}
    assert (scanned_dirs, table.next_version()) == ({"snapshot-4", "version-5"}, 6)


def test_small_load_reads_only_affected_week_partition(spark, tmp_path):
    monthly_lines = [
        make_wholesale_line(order_date=f"2025-{month}-15") for month in range(1, 13)
    ]
    jobs.apply_line_load(
        spark, write_sheets(tmp_path / "in", channel_lines=monthly_lines), str(tmp_path)
    )
    table = DealerTotalsStore(spark, str(tmp_path)).lines
    june_df = table.read().filter("month(order_date) = 6")
    assert len(table.changes().inputFiles()) == 12
    assert (
        len(table.changes(spark.createDataFrame(june_df.toArrow())).inputFiles()) == 1
    )


def test_only_updated_partitions_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_VERSIONS_TO_READ", 2)
    table = UpsertTable(
        spark, str(tmp_path), ["id"], "id bigint, written_in int", F.col("id") % 2
    )
    for version, num_keys in enumerate((2, 2, 2, 1)):
        table.upsert(
            spark.range(num_keys).selectExpr("id", f"{version} AS written_in"), version
        )
    assert dict(table.read().collect()) == {0: 3, 1: 2}
    assert [partition.name for partition in tmp_path.glob("snapshot-*/part=*")] == [
        "part=0"
    ]


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(upsert_table.KEY_BUCKETS_SETTING, "23")
    UpsertTable(session, str(tmp_path), ["id"], "id bigint", "id").upsert(
        session.range(500), 0
    )
    assert len(list(tmp_path.glob("version-0/part=*"))) == 23

    reopened = UpsertTable(spark, str(tmp_path), ["id"], "id bigint", "id")
    matched_df = reopened.read(matching=spark.range(3))
    assert sorted(matched_df.collect()) == [(0,), (1,), (2,)]
    assert len(matched_df.inputFiles()) <= 3
