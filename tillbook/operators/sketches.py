"""Approximate distinct counts and percentiles using mergeable, bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import month_start
from tillbook.operators.customers import get_customer_orders
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.snapshots import ROLLING_DAYS

# HyperLogLog sketches have 2^14 registers: at most 16 KiB each, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 95)


def estimate_active_customers(
    orders: DataFrame, calendar: DataFrame, through: date
) -> DataFrame:
    """Estimate distinct customers over the trailing 30, 60 and 90 days for each calendar day.

    Orders are aggregated into one sketch per day, so the remaining cost depends only on the number of days. Sketch
    unions are unaffected by overlap, so the longer windows are built by merging 30-day sketches.
    """
    step = ROLLING_DAYS[0]
    daily = (
        get_customer_orders(orders, through)
        .groupBy(F.col("order_date").alias("as_of_date"))
        .agg(F.count("*").alias("orders_on_day"), _customer_sketch().alias("sketch"))
    )

    def group_by_offset_date(sketches: DataFrame, day_offsets: range):
        exploded = sketches.withColumn("age", F.explode(F.lit(list(day_offsets))))
        return exploded.groupBy(F.date_add("as_of_date", "age").alias("as_of_date"))

    orders_on_day = F.sum(F.when(F.col("age") == 0, F.col("orders_on_day"))).alias(
        "orders_on_day"
    )
    rolling = group_by_offset_date(daily, range(step + 1)).agg(
        orders_on_day, F.hll_union_agg("sketch").alias("sketch")
    )
    estimates = group_by_offset_date(rolling, range(0, ROLLING_DAYS[-1], step)).agg(
        orders_on_day,
        *(
            _estimate_distinct_count(
                F.when(F.col("age") < days, F.col("sketch"))
            ).alias(f"active_{days}d")
            for days in ROLLING_DAYS
        ),
    )
    date_spine = calendar.filter(F.col("date_key") <= through).select(
        F.col("date_key").alias("as_of_date")
    )
    return date_spine.join(estimates, "as_of_date", "left").fillna(0)


def build_monthly_reach(orders: DataFrame, through: date) -> DataFrame:
    """Build an order count and a HyperLogLog sketch of customers for each restaurant and month."""
    return (
        get_customer_orders(orders, through)
        .filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("orders"), _customer_sketch().alias("sketch"))
    )


def rollup_reach(monthly_reach: DataFrame) -> DataFrame:
    """Roll up orders and estimated distinct customers from :func:`build_monthly_reach`.

    A null restaurant or month marks the total across that dimension.
    """
    return monthly_reach.cube("restaurant_id", "month_start").agg(
        F.sum("orders").alias("orders"),
        _estimate_distinct_count(F.col("sketch")).alias("customers"),
    )


def estimate_order_value_percentiles(orders: DataFrame, through: date) -> DataFrame:
    """Estimate order value percentiles per restaurant, with and without a discount. The min and max are exact."""
    order_value = F.col("net_order_revenue")
    percentiles = F.percentile_approx(
        order_value, [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        filter_orders_through(orders, through)
        .groupBy("restaurant_id", "has_discount")
        .agg(
            F.count("*").alias("orders"),
            F.min(order_value).alias("min_value"),
            *(
                F.get(percentiles, index).alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
            F.max(order_value).alias("max_value"),
        )
    )


def _customer_sketch() -> Column:
    # Hash first: the sketch ignores empty strings, but an empty string is a valid user ID.
    return F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
