"""Discount cost and repeat purchase metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag, explode_rows
from tillbook.functions.text import normalize_menu_name
from tillbook.functions.times import month_start
from tillbook.operators.cleaning import clean_options
from tillbook.operators.customers import aggregate_customer_days
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.segments import UNSCORED
from tillbook.operators.skew import skew_aware_join
from tillbook.sources.scratch import materialize

# Upper bounds of the discount depth bands, as percentages of an order's gross item revenue.
DISCOUNT_DEPTH_THRESHOLDS = (10, 25, 50)
GUEST = "Guest"


def aggregate_discount_depth_by_location(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and discounts by restaurant and discount depth band, across all order dates."""
    discount = money.to_cents("discount_amount")
    gross = money.to_cents("gross_item_revenue")
    band = F.when(F.col("has_discount") == 0, "none").when(gross <= 0, "no_base")
    for percent in DISCOUNT_DEPTH_THRESHOLDS:
        band = band.when(discount * 100 < gross * percent, f"under_{percent}")
    return (
        orders.groupBy(
            "restaurant_id",
            band.otherwise(f"{DISCOUNT_DEPTH_THRESHOLDS[-1]}_or_more").alias(
                "depth_band"
            ),
        )
        .agg(
            F.count("*").alias("orders"),
            money.total("gross_item_revenue").alias("gross_item_revenue"),
            money.total("discount_amount").alias("discount_amount"),
            money.total("net_order_revenue").alias("net_revenue"),
        )
        .withColumn("aov", F.col("net_revenue") / F.col("orders"))
    )


def compute_offer_performance(options: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and cost per offer, across all order dates. Unnamed offers share one row.

    An order counts toward every offer that it used. It is stacked if other offers also reduced its price,
    and free if its net revenue is zero or negative.
    """
    redemptions = materialize(
        clean_options(options)
        .filter("is_discount_option = 1")
        .groupBy("order_id", normalize_menu_name("option_name").alias("offer"))
        .agg(money.total("-option_revenue").alias("taken_off"))
    )
    return (
        skew_aware_join(redemptions, orders, ["order_id"])
        .groupBy("offer")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            F.count_if(F.col("discount_amount") > F.col("taken_off")).alias(
                "stacked_orders"
            ),
            F.count_if(F.col("net_order_revenue") <= 0).alias("free_orders"),
            money.total("taken_off").alias("discount_amount"),
            money.total("net_order_revenue").alias("net_revenue"),
        )
        .withColumn("aov", F.col("net_revenue") / F.col("orders"))
    )


def compute_repeat_rate(
    orders: DataFrame, as_of: date, follow_up_days: int = 30
) -> DataFrame:
    """Compute repeat rate, mean days to the next order and mean follow-up spend, by month and discount flag.

    Only orders with a complete follow-up period are included, and same-day orders are not repeats. A customer's orders
    on one day share the same follow-up metrics, so these are computed once per day and weighted by order count.
    """
    customer_window = Window.partitionBy("user_id").orderBy(F.unix_date("order_date"))
    days_to_next = F.date_diff(F.lead("order_date").over(customer_window), "order_date")
    customer_days = aggregate_customer_days(orders, as_of).withColumns(
        {
            "wait": F.when(days_to_next <= follow_up_days, days_to_next),
            "follow_up_spend": money.total(
                "revenue", customer_window.rangeBetween(1, follow_up_days)
            ),
        }
    )
    eligible_days = customer_days.filter(
        F.col("order_date") <= as_of - timedelta(follow_up_days)
    ).select(
        month_start("order_date").alias("month_start"),
        "wait",
        "follow_up_spend",
        explode_rows(
            {"has_discount": 1, "weight": F.col("discounted_orders")},
            {"has_discount": 0, "weight": F.col("orders") - F.col("discounted_orders")},
        ),
    )
    weight = F.col("weight")
    order_count = F.sum(weight)
    repeat_count = F.sum(weight * flag(F.col("wait").isNotNull()))
    return (
        eligible_days.filter(weight > 0)
        .groupBy("month_start", "has_discount")
        .agg(
            order_count.alias("orders"),
            repeat_count.alias("followed_orders"),
            (repeat_count / order_count).alias("repeat_rate"),
            F.try_divide(F.sum(weight * F.col("wait")), repeat_count).alias(
                "mean_days_to_next"
            ),
            (money.total(weight * F.col("follow_up_spend")) / order_count).alias(
                "mean_follow_up_spend"
            ),
        )
    )


def aggregate_by_prior_segment(
    orders: DataFrame, month_end_rfm: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate orders by discount flag and the customer's segment at the previous month-end.

    Using the current segment would bias results in favour of discounts, since the order itself contributes to it.
    """
    prior_month_end = F.date_sub(month_start("order_date"), 1)
    monthly = (
        filter_orders_through(orders, as_of)
        .groupBy("user_id", prior_month_end.alias("as_of_date"), "has_discount")
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
        )
    )
    prior_segment = F.when(F.col("user_id").isNull(), GUEST).otherwise(
        F.coalesce("segment", F.lit(UNSCORED))
    )
    return (
        monthly.join(
            month_end_rfm.select("user_id", "as_of_date", "segment"),
            ["user_id", "as_of_date"],
            "left",
        )
        .groupBy(prior_segment.alias("prior_segment"), "has_discount")
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            money.total("revenue").alias("revenue"),
        )
        .withColumn("aov", F.col("revenue") / F.col("orders"))
    )
