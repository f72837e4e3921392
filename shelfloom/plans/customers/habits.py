"""Dealer purchase frequency and first-purchase cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.functions.arithmetic import row_count
from shelfloom.functions.bands import Bands
from shelfloom.functions.dates import format_month
from shelfloom.sources.tables import Tables

# Bands by a dealer's number of order lines.
FREQUENCY_BANDS = Bands((1, 3, 5, 10), ("1次", "2-3次", "4-5次", "6-10次", "10次以上"))


def dealers_by_frequency(lines: DataFrame, bands: Bands = FREQUENCY_BANDS) -> DataFrame:
    """Count dealers per frequency band, omitting empty bands."""
    dealers = (
        lines.groupBy("customer_id")
        .agg(row_count("lines"))
        .dropna(subset="customer_id")
    )
    return dealers.groupBy(
        bands.label("lines").alias("band"), (bands.index("lines") + 1).alias("band_no")
    ).agg(row_count("customers"))


def dealers_by_first_month(lines: DataFrame) -> DataFrame:
    """Count dealers by the month of their earliest order date."""
    dealers = lines.groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    return (
        dealers.dropna(subset="customer_id")
        .groupBy(format_month("first_day").alias("first_month"))
        .agg(row_count("new_customers"))
    )


def purchase_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dealers by how many lines they have ordered."""
    return dealers_by_frequency(Tables(spark, data_dir).dated_lines())


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dealers by the month of their first purchase."""
    return dealers_by_first_month(Tables(spark, data_dir).dated_lines())
