"""Menu item revenue, pricing and sales mix by customer segment."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag, ratio_to_positive
from tillbook.functions.text import normalize_menu_name
from tillbook.functions.times import month_start
from tillbook.operators.buckets import bucket_tables
from tillbook.operators.cleaning import (
    LINE_KEY,
    clean_items,
    clean_options,
    has_line_key,
)
from tillbook.operators.customers import get_customer_orders
from tillbook.operators.orders import aggregate_order_lines
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.sources.scratch import materialize


def item_revenue(items: DataFrame, options: DataFrame) -> DataFrame:
    """Compute each menu item's revenue, including extras and discounts, and its attach rate for paid extras.

    Items and options are unioned and aggregated rather than joined, so duplicate lines cannot fan out options.
    Unnamed lines are grouped under a null item. Options without a matching line are excluded.
    """
    item_rows = clean_items(items).select(
        *LINE_KEY,
        F.lit(1).alias("is_line"),
        normalize_menu_name("item_name").alias("item"),
        "item_quantity",
        "item_revenue",
    )
    option_rows = clean_options(options).select(
        *LINE_KEY,
        "option_revenue",
        flag(F.col("option_price") > 0).alias("is_paid_extra"),
    )
    revenue_aggs = [
        money.total(name).alias(name) for name in ("item_revenue", "option_revenue")
    ]
    (bucketed_rows,) = bucket_tables(
        [item_rows.unionByName(option_rows, allowMissingColumns=True)], "order_id"
    )
    lines = (
        bucketed_rows.groupBy(*LINE_KEY)
        .agg(
            F.max("is_line").alias("is_line"),
            F.min("item").alias("item"),
            F.sum("item_quantity").alias("quantity"),
            flag(F.max("is_paid_extra") == 1).alias("has_paid_extra"),
            *revenue_aggs,
        )
        .filter("is_line = 1")
    )
    return lines.groupBy("item").agg(
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("quantity")).alias("quantity"),
        *revenue_aggs,
        money.total(F.col("item_revenue") + F.col("option_revenue")).alias(
            "net_revenue"
        ),
        F.avg("has_paid_extra").alias("attach_rate"),
    )


def aggregate_extras_by_item(items: DataFrame, options: DataFrame) -> DataFrame:
    """Compute line count, revenue and attach rate for each pair of named item and named extra.

    An extra is any non-discount option, including free modifiers such as "no onion". ``attach_rate`` is the
    share of the item's lines that have the extra. Each line counts once, even if it or the extra is duplicated.
    """
    lines = materialize(
        items.filter(has_line_key())
        .groupBy(*LINE_KEY)
        .agg(F.min(normalize_menu_name("item_name")).alias("item"))
        .dropna()
    )
    extras = (
        clean_options(options)
        .withColumn("extra", normalize_menu_name("option_name"))
        .filter("is_discount_option = 0 AND extra IS NOT NULL")
        .groupBy(*LINE_KEY, "extra")
        .agg(money.total("option_revenue").alias("revenue"))
    )
    extra_totals = materialize(
        KeySpread.measure(options, *LINE_KEY)
        .join(extras, lines)
        .groupBy("item", "extra")
        .agg(F.count("*").alias("line_count"), money.total("revenue").alias("revenue"))
    )
    line_counts = lines.groupBy("item").agg(F.count("*").alias("item_lines"))
    return skew_aware_join(extra_totals, line_counts, ["item"]).withColumn(
        "attach_rate", F.col("line_count") / F.col("item_lines")
    )


def build_price_history(
    items: DataFrame, through: date, outlier_factor: int = 5
) -> DataFrame:
    """Infer an SCD Type 2 history of list prices per restaurant and item, which the source does not record.

    A month's list price is its most frequent positive price, excluding rows flagged by :func:`find_price_outliers`.
    Each interval starts in the month the price changed. ``valid_to`` is inclusive, and null for the current price.
    """
    month = F.when(F.col("order_date") <= through, month_start("order_date")).alias(
        "valid_from"
    )
    price_counts = materialize(
        _get_priced_lines(items)
        .groupBy("restaurant_id", "item", month, "item_price")
        .count()
    )
    valid_prices = skew_aware_join(
        price_counts.dropna(), _get_modal_prices(price_counts, "item"), ["item"]
    ).filter(~_is_price_outlier(outlier_factor))
    item_window = Window.partitionBy("restaurant_id", "item").orderBy("valid_from")
    return (
        _get_modal_prices(valid_prices, "restaurant_id", "item", "valid_from")
        .withColumn("previous_price", F.lag("usual_price").over(item_window))
        .filter(~F.col("usual_price").eqNullSafe(F.col("previous_price")))
        .select(
            "restaurant_id",
            "item",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(item_window), 1).alias("valid_to"),
            F.col("usual_price").alias("price"),
            "previous_price",
        )
    )


def find_price_outliers(items: DataFrame, outlier_factor: int = 5) -> DataFrame:
    """Find item rows with a positive price at least ``outlier_factor`` times above or below the item's modal price.

    The usual cause is a misplaced decimal point. ``excess_revenue`` is the row's revenue minus its revenue at
    the modal price.
    """
    lines = _get_priced_lines(items).select(
        *LINE_KEY, "restaurant_id", "item", "item_price", "item_quantity"
    )
    price = F.col("item_price")
    modal_price = F.col("usual_price")
    return (
        skew_aware_join(
            lines,
            materialize(
                _get_modal_prices(lines.groupBy("item", "item_price").count(), "item")
            ),
            ["item"],
        )
        .filter(_is_price_outlier(outlier_factor))
        .select(
            *lines.columns,
            modal_price,
            money.line_amount(price - modal_price, "item_quantity").alias(
                "excess_revenue"
            ),
        )
    )


def compute_menu_mix_by_segment(
    items: DataFrame, rfm: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate identified customers' purchases by segment and menu category.

    ``revenue_share`` is the category's share of the segment's item revenue. ``affinity`` is the lift: that share
    divided by the category's share across all segments.
    """
    lines = clean_items(items).select("order_id", "item_category", "item_revenue")
    customer_orders = get_customer_orders(aggregate_order_lines(items), as_of).select(
        "order_id", "user_id"
    )
    revenue_agg = money.total("item_revenue").alias("item_revenue")
    menu_mix = materialize(
        skew_aware_join(lines, customer_orders.hint("merge"), ["order_id"])
        .groupBy("user_id", "item_category")
        .agg(revenue_agg)
        .join(
            rfm.filter(F.col("as_of_date") == as_of).select("user_id", "segment"),
            "user_id",
        )
        .groupBy("segment", "item_category")
        .agg(F.count("*").alias("customers"), revenue_agg)
    )
    # Safe to broadcast: one row for each of the four segments.
    segment_totals = F.broadcast(
        menu_mix.groupBy("segment").agg(
            money.total("item_revenue").alias("segment_revenue")
        )
    )
    category_revenue = money.total("item_revenue", Window.partitionBy("item_category"))
    overall_share = ratio_to_positive(
        category_revenue, F.lit(menu_mix.agg(revenue_agg).first().item_revenue)
    )
    return (
        menu_mix.join(segment_totals, "segment")
        .withColumn(
            "revenue_share", ratio_to_positive("item_revenue", "segment_revenue")
        )
        .select(
            *menu_mix.columns,
            "revenue_share",
            ratio_to_positive("revenue_share", overall_share).alias("affinity"),
        )
    )


def _get_priced_lines(items: DataFrame) -> DataFrame:
    return (
        clean_items(items)
        .withColumn("item", normalize_menu_name("item_name"))
        .filter("item IS NOT NULL AND item_price > 0")
    )


def _get_modal_prices(price_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's price with the highest total ``count`` as ``usual_price``, breaking ties by lowest price."""
    modal_price = F.min(F.struct((-F.col("count")).alias("place"), "item_price"))[
        "item_price"
    ]
    totals = price_counts.groupBy(*group_cols, "item_price").agg(
        F.sum("count").alias("count")
    )
    return totals.groupBy(*group_cols).agg(modal_price.alias("usual_price"))


def _is_price_outlier(outlier_factor: int) -> Column:
    return (
        F.greatest("item_price", "usual_price")
        >= F.least("item_price", "usual_price") * outlier_factor
    )
