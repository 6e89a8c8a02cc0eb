"""Daily trading status and sales per restaurant, in the restaurant's local time zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.times import to_local_timestamp, get_timezone_names
from tillbook.operators.orders import compute_order_revenue
from tillbook.operators.skew import skew_aware_join
from tillbook.sources.scratch import materialize


def build_trading_calendar(
    items: DataFrame,
    options: DataFrame,
    restaurants: DataFrame,
    calendar: DataFrame,
    through: date,
) -> DataFrame:
    """Return ``status``, ``orders`` and ``revenue`` per calendar day for each restaurant that is listed or has orders.

    An order is assigned to the local date of its earliest line, or the UTC date if ``time_zone`` is missing or
    invalid. The status is the first match among ``unlisted``, ``not_yet_open``, ``closed``, ``paused``, ``silent``
    (open, but without orders) and ``trading``.
    """
    order_revenue = compute_order_revenue(
        items, options, F.min("creation_ts").alias("ordered_at")
    ).dropna(subset="restaurant_id")
    orders = materialize(
        order_revenue.select("restaurant_id", "ordered_at", "net_order_revenue")
    )
    valid_zone = F.when(
        F.col("time_zone").isin(get_timezone_names(items.sparkSession)),
        F.col("time_zone"),
    )
    local_date = to_local_timestamp(
        "ordered_at", F.coalesce("zone", F.lit("UTC"))
    ).cast("date")
    daily_sales = (
        skew_aware_join(
            orders,
            restaurants.select("restaurant_id", valid_zone.alias("zone")),
            ["restaurant_id"],
            "left",
        )
        .groupBy("restaurant_id", local_date.alias("business_date"))
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
        )
    )

    business_date = F.col("business_date")
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(business_date < F.col("opened_on"), "not_yet_open")
        .when(business_date > F.col("closed_on"), "closed")
        .when(business_date.between(F.col("paused_from"), F.col("paused_to")), "paused")
        .when(F.col("orders").isNull(), "silent")
        .otherwise("trading")
    )
    calendar_dates = (
        calendar.filter(F.col("date_key") <= through)
        .agg(F.collect_set("date_key"))
        .scalar()
    )
    return (
        restaurants.withColumn("is_listed", F.lit(True))
        .join(orders.select("restaurant_id").distinct(), "restaurant_id", "full")
        .withColumn("business_date", F.explode(calendar_dates))
        .join(daily_sales, ["restaurant_id", "business_date"], "left")
        .select(
            "restaurant_id", business_date, status.alias("status"), "orders", "revenue"
        )
        .fillna(0)
    )
