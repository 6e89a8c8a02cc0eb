"""Customer behaviour associated with loyalty membership."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.functions.times import month_start
from tillbook.operators import ranks
from tillbook.operators.customers import aggregate_customer_days


def compare_members_to_non_members(snapshot: DataFrame) -> DataFrame:
    """Compare members with identified non-members on lifetime value, repeat purchase rate and activity.

    Scans the input twice.
    """
    customers = snapshot.filter(F.col("user_id").isNotNull())
    medians = (
        ranks.compute_cumulative_counts(customers, ["loyalty_flag"], "ltv_to_date")
        .groupBy("loyalty_flag")
        .agg(ranks.median("ltv_to_date").alias("median_ltv"))
    )
    totals = customers.groupBy("loyalty_flag").agg(
        F.count("*").alias("customers"),
        F.sum("orders_to_date").alias("orders"),
        money.total("ltv_to_date").alias("revenue"),
        F.avg(flag(F.col("orders_to_date") >= 2)).alias("repeat_share"),
        F.avg(flag(F.col("orders_last_90d") > 0)).alias("active_share"),
    )
    return totals.join(medians, "loyalty_flag").select(
        "loyalty_flag",
        "customers",
        "orders",
        "revenue",
        (F.col("revenue") / F.col("customers")).alias("mean_ltv"),
        "median_ltv",
        (F.col("revenue") / F.col("orders")).alias("aov"),
        "repeat_share",
        "active_share",
    )


def compare_pre_post_enrolment(
    orders: DataFrame, as_of: date, window_days: int = 90
) -> DataFrame:
    """Compare orders and spend in the ``window_days`` before and after enrolment, by monthly enrolment cohort.

    The enrolment date is the date of a customer's first loyalty order and is excluded from both windows. Only
    customers with an earlier order and a complete post-enrolment window are included.
    """
    customer_window = Window.partitionBy("user_id")
    daily_totals = aggregate_customer_days(orders, as_of).withColumns(
        {
            "joined": F.min(
                F.when(F.col("loyal_orders") > 0, F.col("order_date"))
            ).over(customer_window),
            "first_day": F.min("order_date").over(customer_window),
        }
    )
    day_offset = F.date_diff("order_date", "joined")
    metrics = []
    for period, in_period in {
        "before": day_offset.between(-window_days, -1),
        "after": day_offset.between(1, window_days),
    }.items():
        metrics.append(
            F.sum(flag(in_period) * F.col("orders")).alias(f"orders_{period}")
        )
        metrics.append(money.total_where(in_period, "revenue").alias(f"spend_{period}"))
    return (
        daily_totals.filter(
            (F.col("first_day") < F.col("joined"))
            & (F.col("joined") <= as_of - timedelta(window_days))
        )
        .groupBy(month_start("joined").alias("join_month"))
        .agg(F.count_if(day_offset == 0).alias("customers"), *metrics)
    )
