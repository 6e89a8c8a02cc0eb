"""Customer activity by restaurant. Orders missing a customer or restaurant ID are excluded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators import ranks
from tillbook.operators.customers import get_customer_orders
from tillbook.operators.rfm import CHURN_RISK, SEGMENTS
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.sources.scratch import materialize


def aggregate_customer_visits(orders: DataFrame, through: date) -> DataFrame:
    """Compute revenue, order count and last order date per customer and restaurant."""
    return (
        get_customer_orders(orders, through)
        .filter(F.col("restaurant_id").isNotNull())
        .groupBy("user_id", "restaurant_id")
        .agg(
            money.total("net_order_revenue").alias("revenue"),
            F.count("*").alias("orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def assign_home_restaurants(customer_visits: DataFrame) -> DataFrame:
    """Return the restaurant each customer ordered at most as ``home_restaurant_id``, breaking ties by smallest ID."""
    top_restaurants = ranks.top_n_per_group(
        customer_visits, "user_id", [F.desc("orders"), F.asc("restaurant_id")], 1
    )
    return top_restaurants.select(
        "user_id", F.col("restaurant_id").alias("home_restaurant_id")
    )


def get_top_customers(
    orders: DataFrame, rfm: DataFrame, as_of: date, n: int = 10
) -> DataFrame:
    """Return each restaurant's top ``n`` customers by spend, with their chain-wide segment.

    Expects ``orders`` to be materialized.
    """
    top_customers = ranks.top_n_per_group(
        aggregate_customer_visits(orders, as_of),
        "restaurant_id",
        [F.desc("revenue"), F.asc("user_id")],
        n,
    )
    segments = rfm.filter(F.col("as_of_date") == as_of).select("user_id", "segment")
    # A kiosk account can rank first at every restaurant and skew the join. Measure skew on the orders, since a
    # customer's order count is an upper bound on the number of rankings they appear in.
    key_spread = KeySpread.measure(orders, "user_id")
    return key_spread.join(top_customers, segments).select(
        "restaurant_id",
        F.col("position").alias("customer_rank"),
        "user_id",
        "revenue",
        "orders",
        "last_order_date",
        "segment",
    )


def compute_segment_mix(
    orders: DataFrame, scored_customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute segment counts and total and at-risk lifetime value by home restaurant.

    ``scored_customers`` is the output of ``rfm.with_rfm``.
    """
    segment = F.col("segment")
    return (
        assign_home_restaurants(aggregate_customer_visits(orders, as_of))
        .join(scored_customers.filter(F.col("as_of_date") == as_of), "user_id")
        .groupBy(F.col("home_restaurant_id").alias("restaurant_id"))
        .agg(
            F.count("*").alias("customers"),
            *(F.count_if(segment == name).alias(name.lower()) for name in SEGMENTS),
            money.total("ltv_to_date").alias("ltv"),
            money.total_where(segment == CHURN_RISK, "ltv_to_date").alias(
                "ltv_at_risk"
            ),
        )
    )


def compute_cross_visits(orders: DataFrame, through: date) -> DataFrame:
    """Aggregate customers, orders and revenue by home and visited restaurant, including home restaurant visits.

    Each visit joins to a single home restaurant, so a customer contributes one row per restaurant visited rather
    than one per pair of restaurants.
    """
    visits = materialize(
        aggregate_customer_visits(orders, through).drop("last_order_date")
    )
    cross_visits = materialize(
        skew_aware_join(visits, assign_home_restaurants(visits), ["user_id"])
        .groupBy(
            "home_restaurant_id", F.col("restaurant_id").alias("visited_restaurant_id")
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            money.total("revenue").alias("revenue"),
        )
    )
    # Every customer has ordered at their home restaurant, so the row where visited = home counts all of them.
    home_counts = cross_visits.filter(
        "visited_restaurant_id = home_restaurant_id"
    ).select("home_restaurant_id", F.col("customers").alias("home_customers"))
    share = (F.col("customers") / F.col("home_customers")).alias("customer_share")
    return skew_aware_join(cross_visits, home_counts, ["home_restaurant_id"]).select(
        *cross_visits.columns, share
    )
