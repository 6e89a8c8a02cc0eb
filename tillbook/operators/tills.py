"""Point-of-sale anomalies: duplicate order submissions and voided, free or refunded order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.functions.times import month_start, epoch_period
from tillbook.operators.cleaning import clean_items
from tillbook.operators.orders import filter_orders_through, aggregate_order_lines
from tillbook.sources.scratch import materialize

# Orders that match on all of these columns are duplicate candidates.
DUPLICATE_MATCH_COLUMNS = (
    "user_id",
    "restaurant_id",
    "item_rows",
    "gross_item_revenue",
)


def find_duplicate_submissions(items: DataFrame, minutes: int = 10) -> DataFrame:
    """Return one row per burst of matching orders, each placed at most ``minutes`` after the previous one.

    A retry gets a new ``order_id``, so it passes key uniqueness checks while inflating revenue and the customer's
    frequency. ``excess_revenue`` is the item revenue of all but one of a burst's orders. Orders with a null
    customer, restaurant or timestamp cannot be compared and are excluded.

    Orders are pre-aggregated into time buckets of ``minutes``, within which no gap can exceed the threshold. The
    window then runs over buckets, so a kiosk that keeps resubmitting one order does not cause task skew.
    """
    if minutes < 1:
        raise ValueError(f"minutes must be at least 1, got {minutes}")
    max_gap_seconds = 60 * minutes
    orders = (
        aggregate_order_lines(
            items,
            F.min("creation_ts").alias("first_at"),
            F.count("*").alias("item_rows"),
        )
        .dropna(subset=["user_id", "restaurant_id", "first_at"])
        .withColumns(
            {
                "last_at": F.col("first_at"),
                "lowest_order_id": F.col("order_id"),
                "orders": F.lit(1),
            }
        )
    )
    window = Window.partitionBy(*DUPLICATE_MATCH_COLUMNS).orderBy("first_at")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    time_buckets = (
        _merge_bursts(orders, epoch_period("first_at", max_gap_seconds))
        .withColumn("starts_anew", flag(gap_micros > max_gap_seconds * 1_000_000))
        .withColumn("burst", F.sum("starts_anew").over(window))
    )
    return (
        _merge_bursts(time_buckets, F.col("burst"))
        .filter("orders > 1")
        .withColumn(
            "excess_revenue", money.round_to_cents("(orders - 1) * gross_item_revenue")
        )
    )


def summarize_voids_and_refunds(items: DataFrame, through: date) -> DataFrame:
    """Compare each restaurant's monthly share of adjusted lines with the chain-wide share.

    A line is voided if its quantity is 0, free if it has a positive quantity and a price of 0, and refunded if its
    revenue is negative. Lines are grouped by their own restaurant and month, not their order's. ``surprise`` is the
    z-score against the chain-wide share, so that a small restaurant does not stand out by chance.
    """
    is_refund = F.col("item_revenue") < 0
    monthly = materialize(
        filter_orders_through(clean_items(items), through)
        .groupBy("restaurant_id", month_start("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("item_quantity") == 0).alias("voided_lines"),
            F.count_if((F.col("item_price") == 0) & (F.col("item_quantity") > 0)).alias(
                "free_lines"
            ),
            F.count_if(is_refund).alias("refunded_lines"),
            money.total_where(is_refund, "-item_revenue").alias("refunded_amount"),
        )
    )
    adjusted_lines = F.expr("voided_lines + free_lines + refunded_lines")
    chain_share = F.col("chain_share")
    # Safe to broadcast: one row per month, regardless of the number of restaurants.
    chain_monthly = monthly.groupBy("month_start").agg(
        (F.sum(adjusted_lines) / F.sum("line_count")).alias("chain_share")
    )
    standard_error = F.sqrt(chain_share * (1 - chain_share) / F.col("line_count"))
    return (
        monthly.join(F.broadcast(chain_monthly), "month_start")
        .select(
            *monthly.columns,
            (adjusted_lines / F.col("line_count")).alias("adjusted_share"),
            chain_share,
        )
        .withColumn(
            "surprise",
            F.try_divide(F.col("adjusted_share") - chain_share, standard_error),
        )
    )


def _merge_bursts(partial_bursts: DataFrame, group_key: Column) -> DataFrame:
    merged = partial_bursts.groupBy(
        *DUPLICATE_MATCH_COLUMNS, group_key.alias("piece")
    ).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("lowest_order_id").alias("lowest_order_id"),
        F.sum("orders").alias("orders"),
    )
    return merged.drop("piece")
