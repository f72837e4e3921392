"""Load source tables from a job's input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.operators.dedup import first_per_key, last_per_key
from shelfloom.operators.joins import join_lookup, join_dimension
from shelfloom.operators.ordering import with_row_number
from shelfloom.sources import csv_files, schemas, typed
from shelfloom.sources.files import StoragePath
from shelfloom.sources.schemas import ROW_NO, Sheet


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product, so joins to the catalog do not fan out."""
    return first_per_key(products.dropna(subset="product_id"), ["product_id"], ROW_NO)


def get_latest_stock_counts(counts: DataFrame) -> DataFrame:
    """Keep the latest count per product. Null dates sort first; ties keep the highest stock."""
    valid_counts = counts.dropna(subset="product_id")
    return last_per_key(valid_counts, ["product_id"], F.struct("last_restock", "stock"))


def with_catalog(lines: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join catalog columns on ``product_id``; they are null for unknown products.

    The join is salted by row number to mitigate skew. Inputs without a row number are already
    aggregated, so they have no hot keys.
    """
    lookup = catalog.select("product_id", *columns)
    if ROW_NO in lines.columns:
        return join_dimension(lines, lookup, "product_id", ROW_NO)
    return join_lookup(lines, lookup, ["product_id"])


class Tables:
    """Reader for the raw tables in a directory, stored as ``<name>.parquet`` or ``<name>.csv``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._bound: dict[str, DataFrame] = {}

    def raw(self, sheet: Sheet) -> DataFrame:
        """Return the table conformed to its declared schema, with no further parsing."""
        if sheet.name not in self._bound:
            self._bound[sheet.name] = sheet.bind(self._load(sheet))
        return self._bound[sheet.name]

    def lines(self) -> DataFrame:
        """Return all wholesale lines without validating their dates."""
        return typed.parse_lines(self.raw(schemas.CHANNEL_LINES))

    def dated_lines(self) -> DataFrame:
        """Return the wholesale lines with a valid order date, including duplicates."""
        return typed.parse_dated_lines(self.raw(schemas.CHANNEL_LINES))

    def catalog(self) -> DataFrame:
        """Return the deduplicated catalog, keeping the first row per product."""
        return deduplicate_products(
            typed.parse_products(self.raw(schemas.PRODUCT_CATALOG))
        )

    def orders(self) -> DataFrame:
        """Return all retail orders, including duplicates."""
        return typed.parse_orders(self.raw(schemas.RETAIL_ORDERS))

    def located_orders(self) -> DataFrame:
        """Return all retail orders with their province."""
        return typed.with_province(self.orders(), self.raw(schemas.PROVINCE_ALIASES))

    def snapshots(self) -> DataFrame:
        """Return all listing snapshots, including duplicates."""
        return typed.parse_snapshots(self.raw(schemas.LISTING_SNAPSHOTS))

    def counted_stock(self) -> DataFrame:
        """Return the latest stock count for each product that has one."""
        return get_latest_stock_counts(
            typed.parse_stock_counts(self.raw(schemas.STOCK_COUNTS))
        )

    def price_uploads(self) -> DataFrame:
        """Return all products uploaded for discount planning."""
        return typed.parse_price_uploads(self.raw(schemas.PRICE_UPLOADS))

    def _load(self, sheet: Sheet) -> DataFrame:
        base_path = f"{self.folder}/{sheet.name}"
        if StoragePath(self.spark, f"{base_path}.parquet").exists():
            return self.spark.read.parquet(f"{base_path}.parquet")
        if not StoragePath(self.spark, f"{base_path}.csv").exists():
            raise FileNotFoundError(
                f"Neither {base_path}.parquet nor {base_path}.csv exists"
            )
        df = csv_files.read_sheet(self.spark, f"{base_path}.csv")
        if ROW_NO in sheet.types and ROW_NO not in df.columns:
            return _add_file_order_row_no(df)
        return df


def _add_file_order_row_no(df: DataFrame) -> DataFrame:
    """Prepend ``row_no``, ordered by file path, split offset and position within the split."""
    indexed_df = df.select(
        F.lit(None).cast("bigint").alias(ROW_NO),
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_line"),
    )
    order_by = ["_file", "_split", "_line"]
    return with_row_number(indexed_df, order_by, ROW_NO).drop(*order_by)
