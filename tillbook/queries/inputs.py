"""Shared input loaders and default dates for the queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import LINE_KEY
from tillbook.operators.orders import (
    filter_orders_through,
    aggregate_order_lines,
    compute_order_revenue,
)
from tillbook.operators.rfm import with_rfm
from tillbook.operators.snapshots import build_customer_snapshot
from tillbook.sources.folder import ITEMS, OPTIONS, FolderSource
from tillbook.sources.lake import Lake
from tillbook.sources.scratch import materialize, create_temp_folder

# Defaults: the first trading day, the full load date, and the last day of the incremental changes after it.
TRADE_START = date(2024, 1, 1)
AS_OF = date(2026, 3, 13)
CHANGES_THROUGH = AS_OF + timedelta(7)


def open_lake(spark: SparkSession, root: str | None) -> Lake:
    """Open the lake at ``root``, or a temporary lake scoped to the Spark application."""
    return Lake(spark, root or create_temp_folder(spark, "lake"))


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders from a source folder and compute their revenue."""
    source = FolderSource(spark, folder)
    return compute_order_revenue(source.items, source.options)


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders without joining their options, for queries that do not need net revenue."""
    return aggregate_order_lines(FolderSource(spark, folder).items)


def load_customer_snapshot(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Build the customer snapshot with a 90-day window and materialize it for reuse."""
    return materialize(
        build_customer_snapshot(load_orders(spark, folder), as_of, windows=[90])
    )


def load_orders_and_scores(
    spark: SparkSession, folder: str, as_of: date, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized orders through ``as_of``, with any ``extra_cols``, and their customers' RFM scores."""
    columns = [
        "user_id",
        "restaurant_id",
        "order_date",
        "order_loyalty_flag",
        "net_order_revenue",
        *extra_cols,
    ]
    orders = materialize(
        filter_orders_through(load_orders(spark, folder), as_of).select(columns)
    )
    return orders, with_rfm(
        materialize(build_customer_snapshot(orders, as_of, windows=[90]))
    )


def union_items_and_options(
    items: DataFrame, options: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both order tables into a common schema: source table, line key, price, quantity and ``extra_cols``."""
    item_rows, option_rows = (
        df.select(
            F.lit(table).alias("source_table"),
            *LINE_KEY,
            F.col(f"{prefix}_price").alias("price"),
            F.col(f"{prefix}_quantity").alias("quantity"),
            *extra_cols,
        )
        for df, table, prefix in ((items, ITEMS, "item"), (options, OPTIONS, "option"))
    )
    return item_rows.unionByName(option_rows)
