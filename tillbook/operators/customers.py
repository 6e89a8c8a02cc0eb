"""Lifetime value and order frequency of identified customers.

A kiosk account can hold a third of all orders, so windowing over its orders would cause severe skew. Windows for
such accounts run over daily aggregates instead, whose size is bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import ratio_to_positive
from tillbook.operators import ranks
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.skew import KeySpread
from tillbook.sources.scratch import materialize


def get_customer_orders(orders: DataFrame, through: date) -> DataFrame:
    """Return the orders of identified customers dated on or before ``through``."""
    return filter_orders_through(orders, through).filter(F.col("user_id").isNotNull())


def aggregate_customer_days(orders: DataFrame, through: date) -> DataFrame:
    """Aggregate orders to one row per identified customer and order date."""
    return (
        get_customer_orders(orders, through)
        .groupBy("user_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
            F.sum("has_discount").alias("discounted_orders"),
            F.count_if(F.col("order_loyalty_flag") == 1).alias("loyal_orders"),
        )
    )


def compute_ltv_history(
    orders: DataFrame, through: date, trailing_days: int = 90
) -> DataFrame:
    """Return each order's sequence number, running lifetime value, days since the previous order and trailing spend.

    Most customers need one shuffle and one window. Hot accounts too large for one task are split into blocks.
    """
    history = materialize(
        get_customer_orders(orders, through).select(
            "order_id",
            "user_id",
            "order_date",
            F.col("net_order_revenue").alias("revenue"),
        )
    )
    key_spread = KeySpread.measure(history, "user_id")
    non_hot_orders = history.filter(~key_spread.is_hot()).withColumn("orders", F.lit(1))
    running_metrics = _compute_running_metrics(
        non_hot_orders, "order_id", trailing_days
    )
    if key_spread.hot_hashes:
        hot_key_metrics = _compute_running_metrics_by_block(
            history.filter(key_spread.is_hot()), trailing_days
        )
        running_metrics = running_metrics.unionByName(
            hot_key_metrics, allowMissingColumns=True
        )
    return running_metrics.select(
        "order_id",
        "user_id",
        "order_date",
        F.col("orders_so_far").alias("order_number"),
        F.col("revenue_so_far").alias("ltv_after_order"),
        "days_since_previous",
        F.col("trailing_spend").alias(f"spend_last_{trailing_days}d"),
    )


def ltv_deciles(snapshot: DataFrame) -> DataFrame:
    """Aggregate identified customers' revenue by as-of date and lifetime value decile; decile 1 is the highest.

    Tied customers are interchangeable here, so no per-customer ranking is needed: each distinct value covers a
    range of ranks, which is allocated across the deciles that it overlaps.
    """
    customers = snapshot.filter(F.col("user_id").isNotNull())
    rank_ranges = ranks.compute_cumulative_counts(
        customers, ["as_of_date"], "ltv_to_date"
    ).withColumns(
        {
            "ahead": F.col("population") - F.col("through"),
            "last": F.expr("population - through + ties"),
        }
    )
    decile_range = F.expr(
        "sequence((10 * ahead + 9) div population + 1, (10 * last - 1) div population + 1)"
    )
    overlap = F.expr(
        "least(last, decile * population div 10) - greatest(ahead, (decile - 1) * population div 10)"
    )
    deciles = (
        rank_ranges.withColumn("decile", F.explode(decile_range))
        .withColumn("customers", overlap)
        .filter("customers > 0")
        .groupBy("as_of_date", F.col("decile").cast("int").alias("decile"))
        .agg(
            F.sum("customers").alias("customers"),
            F.min("ltv_to_date").alias("min_ltv"),
            F.max("ltv_to_date").alias("max_ltv"),
            money.total(F.col("ltv_to_date") * F.col("customers")).alias("revenue"),
            F.max("value_total").alias("total"),
        )
    )
    running_revenue = money.total(
        "revenue", Window.partitionBy("as_of_date").orderBy("decile")
    )
    return deciles.withColumns(
        {
            "revenue_share": F.try_divide("revenue", "total"),
            "cumulative_share": F.try_divide(running_revenue, "total"),
        }
    ).drop("total")


def compute_churn_indicators(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute churn indicators per customer: recency versus their mean order gap, and recent versus prior spend.

    A customer is overdue after more than twice their mean gap between order days. The two spend periods are
    equally long, and the recent one matches the snapshot's 30-day window.
    """
    day = F.col("order_date")
    recent_start = as_of - timedelta(30)
    in_prior_period = day.between(
        recent_start - timedelta(31), recent_start - timedelta(1)
    )
    gap = F.date_diff(day, F.lag(day).over(Window.partitionBy("user_id").orderBy(day)))
    recency_days = F.date_diff(F.lit(as_of), F.max(day))
    return (
        aggregate_customer_days(orders, as_of)
        .withColumn("gap", gap)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            recency_days.alias("days_since_last_order"),
            (recency_days * F.count("gap") > 2 * F.sum("gap")).alias("overdue"),
            money.total_where(day >= recent_start, "revenue").alias("spend_last_30d"),
            money.total_where(in_prior_period, "revenue").alias("spend_prior_30d"),
        )
        .withColumn(
            "spend_ratio", ratio_to_positive("spend_last_30d", "spend_prior_30d")
        )
    )


def _compute_running_metrics(
    df: DataFrame, tiebreak_col: str, trailing_days: int
) -> DataFrame:
    """Compute running metrics per customer, where each row represents ``orders`` orders on a single day."""
    day_window = Window.partitionBy("user_id").orderBy("day")
    sequence_window = Window.partitionBy("user_id").orderBy("day", tiebreak_col)
    cumulative_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cumulative_spend(days_back: int):
        return money.total(
            "revenue", day_window.rangeBetween(Window.unboundedPreceding, -days_back)
        )

    # Subtract cumulative sums: Spark recomputes a sliding frame per row but updates an expanding one incrementally.
    return df.withColumn("day", F.unix_date("order_date")).withColumns(
        {
            "orders_so_far": F.sum("orders").over(cumulative_window),
            "revenue_so_far": money.total("revenue", cumulative_window),
            "days_since_previous": F.col("day") - F.lag("day").over(sequence_window),
            "trailing_spend": money.round_to_cents(
                cumulative_spend(0) - cumulative_spend(trailing_days + 1)
            ),
        }
    )


def _compute_running_metrics_by_block(
    history: DataFrame, trailing_days: int
) -> DataFrame:
    """Compute running metrics per order in two stages: across a customer's blocks, then within each block.

    A block is a customer's orders for one day in one range partition, so it fits a task regardless of date or id skew.
    """
    block_keys = ["user_id", "order_date", "block"]
    partitioned = history.repartitionByRange("user_id", "order_date", "order_id")
    history = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    totals = history.groupBy(block_keys).agg(
        F.count("*").alias("orders"), money.total("revenue").alias("revenue")
    )
    block_offsets = _compute_running_metrics(totals, "block", trailing_days).select(
        *block_keys,
        (F.col("orders_so_far") - F.col("orders")).alias("orders_before"),
        (F.col("revenue_so_far") - F.col("revenue")).alias("revenue_before"),
        "days_since_previous",
        "trailing_spend",
    )
    block_window = Window.partitionBy(block_keys).orderBy("order_id")
    row_number = F.row_number().over(block_window)
    return history.join(block_offsets, block_keys).withColumns(
        {
            "orders_so_far": F.col("orders_before") + row_number,
            "revenue_so_far": money.round_to_cents(
                F.col("revenue_before") + money.total("revenue", block_window)
            ),
            "days_since_previous": F.when(
                row_number == 1, F.col("days_since_previous")
            ).otherwise(0),
        }
    )
