"""Merge incremental loads into stored tables without reprocessing earlier loads.

Loads can be split arbitrarily and applied in any order. Merges are idempotent, so a duplicate load
is a no-op and an interrupted one is safe to retry. Reads are pruned to the partitions a load
affects: the weeks of its lines and the buckets of its orders, dealers or products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count, sum_columns, sum_or_zero
from shelfloom.plans.preparation.cleaning import LINE_VALUE_COLUMNS, valid_lines
from shelfloom.sources import schemas, typed
from shelfloom.sources.output import format_output
from shelfloom.sources.tables import Tables, get_latest_stock_counts
from shelfloom.streaming.upsert_table import UpsertTable
from shelfloom.workspace import materialize, release

DEALER_KEY = "customer_id"
DEALER_ORDER_KEYS = [DEALER_KEY, "order_id"]

LINES_SCHEMA = """
    order_id string, order_date date, customer_id string, sales_region string, province string,
    city string, product_id string, qty bigint, unit_price decimal(18,6), amount decimal(31,6)"""
ORDERS_SCHEMA = "customer_id string, order_id string"
TOTALS_SCHEMA = """
    customer_id string, first_day date, last_day date, line_count bigint, frequency bigint,
    monetary decimal(38,6)"""


class DealerTotalsStore:
    """Store of running totals per dealer, plus the processed lines and orders for deduplication.

    A load writes the same version to all three tables, committing the totals last. Reads only see
    versions below the totals table's next version, so each load is atomic across all three tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        week = F.floor(F.unix_date("order_date") / 7)
        self.lines = UpsertTable(
            spark, f"{folder}/counted_lines", LINE_VALUE_COLUMNS, LINES_SCHEMA, week
        )
        self.orders = UpsertTable(
            spark,
            f"{folder}/counted_orders",
            DEALER_ORDER_KEYS,
            ORDERS_SCHEMA,
            "order_id",
        )
        self.totals = UpsertTable(
            spark, f"{folder}/dealer_totals", [DEALER_KEY], TOTALS_SCHEMA, DEALER_KEY
        )

    def apply(self, raw_lines: DataFrame) -> None:
        """Merge one load of raw wholesale lines."""
        version = self.totals.next_version()
        incoming = valid_lines(typed.parse_dated_lines(raw_lines))
        new_lines = self.lines.insert_unseen(
            incoming.select(LINE_VALUE_COLUMNS).distinct(), version
        )
        new_orders = self.orders.insert_unseen(
            new_lines.select(DEALER_ORDER_KEYS).distinct(), version
        )

        line_deltas = new_lines.groupBy("customer_id").agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            row_count("line_count"),
            sum_or_zero("amount").alias("monetary"),
        )
        order_deltas = new_orders.groupBy("customer_id").agg(row_count("frequency"))
        merged = (
            self.totals.read(matching=line_deltas.select("customer_id"))
            .unionByName(line_deltas, allowMissingColumns=True)
            .unionByName(order_deltas, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                *sum_columns("line_count", "frequency", "monetary"),
            )
        )
        self.totals.upsert(merged, version)

    def read(self) -> DataFrame:
        """Return the totals for all dealers in the schema used for quartile scoring."""
        return self.totals.read()


class StockCountStore:
    """Store of the latest stock count per product."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = schemas.STOCK_COUNTS.ddl
        key = "product_id"
        self.stock = UpsertTable(
            spark, f"{folder}/current_stock", [key], schema, part=key
        )

    def apply(self, raw_counts: DataFrame) -> None:
        """Upsert one load of raw stock counts. An older count never overwrites a newer one."""
        incoming = materialize(
            get_latest_stock_counts(typed.parse_stock_counts(raw_counts))
        )
        recency_key = F.struct("last_restock", "stock")
        existing = self.stock.read(matching=incoming.select("product_id"))
        existing_recency = existing.select("product_id", recency_key.alias("known"))
        should_upsert = F.col("known").isNull() | (recency_key > F.col("known"))
        updates = incoming.join(existing_recency, "product_id", "left").filter(
            should_upsert
        )
        self.stock.upsert(updates, self.stock.next_version())
        release(incoming)

    def read(self) -> DataFrame:
        return self.stock.read()


def apply_line_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the wholesale lines in ``data_dir`` into the dealer totals stored in ``out_dir``."""
    store = DealerTotalsStore(spark, out_dir)
    store.apply(Tables(spark, data_dir).raw(schemas.CHANNEL_LINES))
    return format_output(store.read())


def apply_stock_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the stock counts in ``data_dir`` into the current stock table in ``out_dir``."""
    store = StockCountStore(spark, out_dir)
    store.apply(Tables(spark, data_dir).raw(schemas.STOCK_COUNTS))
    return store.read()
