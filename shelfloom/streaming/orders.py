"""Incremental ingestion of retail orders and their hourly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import (
    safe_divide,
    row_count,
    sum_columns,
    sum_or_zero,
)
from shelfloom.plans.preparation.cleaning import ORDER_COLUMNS, clip_amounts
from shelfloom.sources import schemas, typed
from shelfloom.sources.output import Output, collect_metrics, format_output
from shelfloom.sources.schemas import ROW_NO
from shelfloom.sources.tables import Tables
from shelfloom.streaming.runner import FILES_PER_BATCH, catch_up, read_arrivals
from shelfloom.streaming.upsert_table import UpsertTable
from shelfloom.workspace import materialize, release

ORDERS_SCHEMA = """
    order_id string, row_no bigint, gross decimal(18,6), paid decimal(18,6), refund decimal(18,6),
    province string, created_at timestamp_ntz, paid_at timestamp_ntz, times_seen bigint"""
HOURS_SCHEMA = """
    province string, hour_start timestamp_ntz, orders bigint, paid_orders bigint,
    abandoned_orders bigint, paid decimal(38,6), refund decimal(38,6), refund_rate double"""

_ROWS_PER_RANGE = 10_000_000
_NUM_RANGES = 4096


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_no`` per order, summing ``times_seen`` over all its rows.

    Rows with a null ``order_id`` are treated as one group.
    """
    value_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    return (
        orders.groupBy("order_id")
        .agg(
            F.min_by(F.struct(*value_columns), ROW_NO).alias("first"),
            *sum_columns("times_seen"),
        )
        .select("order_id", "first.*", "times_seen")
    )


def hourly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders, payments and refunds by province and hour of order creation."""
    created_at = F.col("created_at")
    hour_start = F.to_date(created_at).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(created_at)
    )
    return (
        orders.filter(created_at.isNotNull())
        .groupBy("province", hour_start.alias("hour_start"))
        .agg(
            row_count("orders"),
            F.count_if(F.col("paid") > 0).alias("paid_orders"),
            F.count_if(F.col("paid") == 0).alias("abandoned_orders"),
            *sum_columns("paid", "refund"),
        )
        .withColumn("refund_rate", safe_divide("refund", "paid"))
    )


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new order exports into the cleaned orders table and return the table.

    The streaming query is stateless. Redelivered rows are detected using a persisted table of row
    numbers, partitioned by range so that each micro-batch reads only the ranges it touches.
    """
    out = Output(spark, out_dir)
    range_partition = F.pmod(
        F.floor(F.col(ROW_NO) / _ROWS_PER_RANGE), F.lit(_NUM_RANGES)
    )
    seen_rows = UpsertTable(
        spark, out.path("seen_rows"), [ROW_NO], "row_no bigint", range_partition
    )
    table = UpsertTable(
        spark, out.path("orders"), ["order_id"], ORDERS_SCHEMA, "order_id"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        incoming = materialize(
            clip_amounts(batch).select(ORDER_COLUMNS).dropDuplicates([ROW_NO])
        )
        new_keys = seen_rows.insert_unseen(incoming, version)
        new_rows = incoming.join(new_keys, ROW_NO, "left_semi").withColumn(
            "times_seen", F.lit(1)
        )
        existing = table.read(
            matching=incoming.select("order_id").distinct(), before=version
        )
        table.upsert(deduplicate_orders(new_rows.unionByName(existing)), version)
        release(incoming)

    order_stream = _read_order_stream(spark, data_dir, files_per_batch)
    catch_up(order_stream, out.path("checkpoints/orders"), process_batch)
    orders = table.read()
    has_id = F.col("order_id").isNotNull()
    dropped = orders.filter(~has_id).agg(
        sum_or_zero("times_seen").alias("rows_without_id")
    )
    out.figures("order_ingest", collect_metrics(dropped))
    return format_output(orders.filter(has_id))


def stream_hourly_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Add new orders to the hourly totals per province and return all totals."""
    out = Output(spark, out_dir)
    keys = ["province", "hour_start"]
    table = UpsertTable(spark, out.path("hourly_payments"), keys, HOURS_SCHEMA)
    updates = hourly_totals(_read_order_stream(spark, data_dir, files_per_batch))
    catch_up(updates, out.path("checkpoints/hourly_payments"), table.upsert)
    return format_output(table.read())


def _read_order_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    raw_orders = read_arrivals(spark, data_dir, schemas.RETAIL_ORDERS, files_per_batch)
    aliases = Tables(spark, data_dir).raw(schemas.PROVINCE_ALIASES)
    return typed.with_province(typed.parse_orders(raw_orders), aliases)
