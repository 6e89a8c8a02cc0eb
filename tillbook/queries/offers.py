"""Queries about discounts and the menu."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.dates import month_ends
from tillbook.operators import baskets, discounts, menu, rfm, trials
from tillbook.operators.orders import compute_order_revenue
from tillbook.plans.history import build_scoring_snapshots
from tillbook.queries.inputs import (
    AS_OF,
    TRADE_START,
    load_orders,
    load_customer_snapshot,
)
from tillbook.sources.folder import CAMPAIGNS, FolderSource
from tillbook.sources.scratch import materialize


def discount_depth_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate discount cost and order value by restaurant and discount depth.

    One row per restaurant and depth band. Depth is the discount as a percentage of the order's item revenue.
    ``no_base`` holds discounted orders without positive item revenue.
    """
    return discounts.aggregate_discount_depth_by_location(load_orders(spark, folder))


def discount_repeat_rate(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare repeat orders and spend in the 30 days after discounted and non-discounted orders.

    One row per month and discount flag. Excludes guest orders, as well as orders from the last 30 days, whose
    follow-up window is incomplete. A second order on the same day does not count as a repeat.
    """
    return discounts.compute_repeat_rate(load_orders(spark, folder), as_of)


def discount_by_prior_segment(
    spark: SparkSession, folder: str, as_of: date = AS_OF, since: date = TRADE_START
) -> DataFrame:
    """Measure discount effectiveness by the customer's segment before the order.

    One row per segment and discount flag. The segment is taken from the previous month-end, so the order cannot
    influence it. Customers without a prior segment are ``Unscored``, and orders without a customer are ``Guest``.
    """
    columns = [
        "user_id",
        "order_date",
        "order_loyalty_flag",
        "has_discount",
        "net_order_revenue",
    ]
    orders = materialize(load_orders(spark, folder).select(columns))
    scored = rfm.with_rfm(build_scoring_snapshots(orders, month_ends(since, as_of)))
    return discounts.aggregate_by_prior_segment(orders, scored, as_of)


def campaign_lift(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Measure each discount campaign's 28-day revenue lift over its holdout group.

    One row per completed campaign. Treat ``lift`` as significant only if it exceeds about twice its
    ``standard_error`` and ``prior_gap``, the same difference over the previous 28 days, is comparatively small.
    """
    campaigns = FolderSource(spark, folder).read(CAMPAIGNS)
    return trials.campaign_lift(
        trials.build_campaign_trials(campaigns, load_orders(spark, folder), as_of)
    )


def offer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reach and cost of each named discount, and how often it was stacked or made an order free.

    One row per offer. An order counts under every offer that it used, so only ``discount_amount`` is additive
    across rows.
    """
    source = FolderSource(spark, folder)
    return discounts.compute_offer_performance(
        source.options, compute_order_revenue(source.items, source.options)
    )


def menu_item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per menu item, including the extras and discounts on its lines.

    One row per item. Names are trimmed and lowercased before comparison. ``attach_rate`` is the share of the
    item's lines that have a paid extra.
    """
    source = FolderSource(spark, folder)
    return menu.item_revenue(source.items, source.options)


def menu_item_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the frequency and revenue of the extras added to each menu item.

    One row per item and extra. Use it to choose point-of-sale suggestions for each item. Discounts are excluded;
    see ``offer_performance`` for those.
    """
    source = FolderSource(spark, folder)
    return menu.aggregate_extras_by_item(source.items, source.options)


def menu_price_history(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Infer each item's list price history per restaurant from the prices charged.

    One row per restaurant, item and price interval. A month's list price is its most frequent price, so a typo is
    not mistaken for a price change. ``valid_to`` is null for the current price.
    """
    return menu.build_price_history(FolderSource(spark, folder).items, as_of)


def segment_menu_mix(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each RFM segment's affinity for each menu category.

    One row per segment and menu category. An ``affinity`` above 1 means that the category has a larger share of
    the segment's spend than of overall customer spend.
    """
    scored = rfm.with_rfm(load_customer_snapshot(spark, folder, as_of))
    return menu.compute_menu_mix_by_segment(
        FolderSource(spark, folder).items, scored, as_of
    )


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of two to four menu items that are frequently ordered together.

    One row per itemset. These are candidates for bundles. Minimum support is five baskets and one in every 2,000.
    A ``lift`` above 1 means that the items co-occur more often than expected if they were independent.
    """
    return baskets.find_frequent_itemsets(FolderSource(spark, folder).items)
