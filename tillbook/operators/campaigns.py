"""Campaign target lists with the customer attributes needed to personalize offers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.text import normalize_menu_name
from tillbook.operators import patronage, ranks
from tillbook.operators.cleaning import has_line_key
from tillbook.operators.customers import get_customer_orders
from tillbook.operators.rfm import CHURN_RISK
from tillbook.operators.skew import skew_aware_join
from tillbook.sources.scratch import materialize


def build_win_back_list(
    items: DataFrame,
    orders: DataFrame,
    rfm: DataFrame,
    as_of: date,
    min_orders: int = 2,
) -> DataFrame:
    """Return identified customers at risk of churning who have at least ``min_orders`` orders.

    Each row includes lifetime value, share of discounted orders, home restaurant and most frequently ordered
    item; the last two are null if no order specifies one. ``orders`` should be a materialized table.
    Orders are filtered to at-risk customers first, so later steps process only a small subset.
    """
    at_risk = rfm.filter(
        (F.col("as_of_date") == as_of) & (F.col("segment") == CHURN_RISK)
    ).select("user_id")
    customer_orders = get_customer_orders(orders, as_of).select(
        "order_id",
        "user_id",
        "restaurant_id",
        "order_date",
        "has_discount",
        "net_order_revenue",
    )
    at_risk_orders = materialize(
        skew_aware_join(customer_orders, at_risk, ["user_id"], "semi")
    )
    profiles = at_risk_orders.groupBy("user_id").agg(
        F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("orders"),
        money.total("net_order_revenue").alias("ltv"),
        F.avg("has_discount").alias("discount_share"),
    )
    return (
        profiles.filter(F.col("orders") >= min_orders)
        .join(
            patronage.assign_home_restaurants(
                patronage.aggregate_customer_visits(at_risk_orders, as_of)
            ),
            "user_id",
            "left",
        )
        .join(_get_favourite_items(items, at_risk_orders), "user_id", "left")
    )


def _get_favourite_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    order_items = items.filter(has_line_key()).select(
        "order_id", normalize_menu_name("item_name").alias("favourite_item")
    )
    item_counts = (
        skew_aware_join(order_items, orders.select("order_id", "user_id"), ["order_id"])
        .filter(F.col("favourite_item").isNotNull())
        .groupBy("user_id", "favourite_item")
        .count()
    )
    favourites = ranks.top_n_per_group(
        item_counts, "user_id", [F.desc("count"), F.asc("favourite_item")], 1
    )
    return favourites.select("user_id", "favourite_item")
