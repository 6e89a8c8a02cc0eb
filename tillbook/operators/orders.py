"""Net revenue per order, the fact table that most downstream tables are derived from."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.operators.cleaning import (
    LINE_KEY,
    clean_items,
    clean_options,
    has_line_key,
)

# SQL expressions over typed item or option rows, keyed by the order column they are aggregated into.
LINE_VALUES = {
    "user_id": "user_id",
    "restaurant_id": "restaurant_id",
    "order_date": "order_date",
    "order_loyalty_flag": "try_cast(is_loyalty AS int)",
    "gross_item_revenue": money.decimal_line_amount_sql("item_price", "item_quantity"),
}
OPTION_EXPRESSIONS = {
    "option_revenue": money.decimal_line_amount_sql("option_price", "option_quantity"),
    "has_discount": "is_discount_option",
}
AMOUNT_COLUMNS = ("gross_item_revenue", "option_revenue")

# Aggregate function per column. Each is commutative and associative, so partial results can be merged and batch
# jobs, upserts and streams can share them. Conflicts between lines resolve to the smallest ID and the earliest
# date. Amounts remain decimals until the order is fully aggregated.
LINE_AGGREGATIONS = {
    "user_id": F.min,
    "restaurant_id": F.min,
    "order_date": F.min,
    "order_loyalty_flag": F.max,
    "gross_item_revenue": money.exact_total,
}
OPTION_AGGREGATIONS = {"option_revenue": money.exact_total, "has_discount": F.max}


def build_aggregates(
    agg_funcs: Mapping[str, Callable], exprs: Mapping[str, str] | None = None
) -> list[Column]:
    """Apply each aggregate function to its SQL expression, or to the same-named column if ``exprs`` is omitted."""
    return [
        agg_func(F.expr(exprs[name]) if exprs else name).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def aggregate_order_lines(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with its customer, restaurant, date, loyalty flag, gross revenue and ``extra_aggs``."""
    return _cast_amounts_to_double(_aggregate_line_totals(items, *extra_aggs))


def aggregate_order_lines_with_count(
    items: DataFrame, single_scan: bool = False
) -> DataFrame:
    """Aggregate like :func:`aggregate_order_lines`, with decimal revenue and a distinct ``lineitems_count``.

    A distinct count shuffles by line and then by order, which distributes even an order too large for one task.
    By default only the two key columns go through both shuffles; the rest are partially aggregated per order and
    shuffled once. With ``single_scan``, the items are read once and all columns go through both shuffles, which
    suits small or bucketed inputs.
    """
    if single_scan:
        return _aggregate_line_totals(
            items, F.count_distinct("lineitem_id").alias("lineitems_count")
        )
    line_counts = (
        items.filter(has_line_key())
        .select(*LINE_KEY)
        .distinct()
        .groupBy("order_id")
        .count()
    )
    return _aggregate_line_totals(items).join(
        line_counts.toDF("order_id", "lineitems_count").hint("merge"), "order_id"
    )


def aggregate_order_options(options: DataFrame) -> DataFrame:
    """Return one row per order with its decimal option revenue, discount flag and discount amount."""
    discount = money.total("-option_revenue * is_discount_option").alias(
        "discount_amount"
    )
    return (
        clean_options(options)
        .groupBy("order_id")
        .agg(*build_aggregates(OPTION_AGGREGATIONS, OPTION_EXPRESSIONS), discount)
    )


def compute_order_revenue(
    items: DataFrame, options: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute gross, option and net revenue and ``discount_amount`` for each order with at least one line.

    Options count toward their order even if they reference an unknown line. Both sides are aggregated to one row
    per order first, so the join needs no extra shuffle and large orders cannot skew it. ``extra_aggs`` are
    additional aggregates over the order's lines.
    """
    return _join_options(_aggregate_line_totals(items, *extra_aggs), options)


def order_fact(
    items: DataFrame, options: DataFrame, as_of: date, single_scan: bool = False
) -> DataFrame:
    """Build the fact table for ``as_of`` from all orders in the extract, including undated and future-dated ones."""
    orders = _join_options(
        aggregate_order_lines_with_count(items, single_scan), options
    )
    return orders.select(*schemas.ORDER_REVENUE.names, F.lit(as_of).alias("as_of_date"))


def with_net_revenue(orders: DataFrame) -> DataFrame:
    """Add ``net_order_revenue``, filling option revenue and discount columns with 0 for orders without options."""
    option_cols = [
        name
        for name in (*OPTION_AGGREGATIONS, "discount_amount")
        if name in orders.columns
    ]
    net = money.to_decimal("gross_item_revenue") + money.to_decimal("option_revenue")
    return _cast_amounts_to_double(
        orders.fillna(0, option_cols).withColumn(
            "net_order_revenue", net.cast("double")
        )
    )


def filter_orders_through(orders: DataFrame, through: date) -> DataFrame:
    """Return orders dated on or before ``through``, excluding those with a null date."""
    return orders.filter(F.col("order_date") <= through)


def _aggregate_line_totals(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        clean_items(items)
        .groupBy("order_id")
        .agg(*build_aggregates(LINE_AGGREGATIONS, LINE_VALUES), *extra_aggs)
    )


def _cast_amounts_to_double(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            name: F.col(name).cast("double")
            for name in AMOUNT_COLUMNS
            if name in orders.columns
        }
    )


def _join_options(orders: DataFrame, options: DataFrame) -> DataFrame:
    # Both sides are already partitioned by the join key after aggregation; a broadcast would only add an exchange.
    return with_net_revenue(
        orders.join(aggregate_order_options(options).hint("merge"), "order_id", "left")
    )
