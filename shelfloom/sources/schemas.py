"""Schema definitions and schema enforcement for the raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfloom.functions import cells

ROW_NO = "row_no"


class SheetError(ValueError):
    """Raised when a raw table cannot be conformed to its declared schema."""


@dataclass(frozen=True)
class Sheet:
    """A raw table's schema. Amounts, quantities and wholesale dates stay strings until parsed.

    Exports from external systems are ``positional``: headers vary, but the column order is fixed.
    """

    name: str
    ddl: str
    positional: bool = False
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    def bind(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, raising ``SheetError`` if required columns are missing."""
        types = self.types
        if self.positional and len(df.columns) >= len(types) and self._missing(df):
            extra_columns = [
                f"_surplus_{index}" for index in range(len(types), len(df.columns))
            ]
            df = df.toDF(*types, *extra_columns)
        if missing := self._missing(df):
            raise SheetError(f"{self.name} lacks the columns: {', '.join(missing)}")
        source_types = dict(df.dtypes)
        return df.select(
            [
                _cast_to_declared_type(name, source_types.get(name), dtype)
                for name, dtype in types.items()
            ]
        )

    def _missing(self, df: DataFrame) -> list[str]:
        return [
            name for name in self.types if name not in (*df.columns, *self.optional)
        ]


def _cast_to_declared_type(
    name: str, source_type: str | None, declared_type: str
) -> Column | str:
    if source_type == declared_type:
        return name
    value = F.col(name) if source_type else F.lit(None)
    if source_type == "string" and declared_type in ("date", "timestamp_ntz"):
        value = cells.parse_timestamp_ntz(value)
    elif source_type == "string" and declared_type in ("int", "bigint"):
        parsed_integer = F.when(
            cells.text(value).isNotNull(), cells.parse_integer(value)
        )
        value = F.coalesce(value.try_cast("bigint"), parsed_integer)
    return value.try_cast(declared_type).alias(name)


CHANNEL_LINES = Sheet(
    "channel_lines",
    "row_no bigint, order_id string, order_date string, customer_id string, sales_region string, "
    "province string, city string, product_id string, qty string, unit_price string, amount string",
    positional=True,
)
PRODUCT_CATALOG = Sheet(
    "product_catalog",
    "row_no bigint, product_id string, product_name string, subcategory string, category string, "
    "list_price string",
    positional=True,
)
RETAIL_ORDERS = Sheet(
    "retail_orders",
    "row_no bigint, order_id string, gross string, paid string, address string, "
    "created_at timestamp_ntz, paid_at timestamp_ntz, refund string",
    positional=True,
)
LISTING_SNAPSHOTS = Sheet(
    "listing_snapshots",
    "row_no bigint, snapshot_date date, listing_id string, title string, price string, "
    "sale_count bigint, comment_count bigint, shop string",
    positional=True,
)
STOCK_COUNTS = Sheet(
    "stock_counts", "product_id string, stock bigint, last_restock date"
)
PRICE_UPLOADS = Sheet(
    "price_uploads",
    "row_no bigint, product_id string, product_name string, subcategory string, category string, "
    "price string, stock bigint, total_qty bigint, is_bundle int",
    optional=("total_qty", "is_bundle"),
)
ORDER_UPLOADS = Sheet(
    "order_uploads",
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string",
)
PROVINCE_ALIASES = Sheet("province_aliases", "short_name string, province string")
PROVINCE_POINTS = Sheet("province_points", "province string, lon double, lat double")
CITY_DIRECTORY = Sheet("city_directory", "city_id bigint, province string, city string")
