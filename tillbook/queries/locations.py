"""Queries about restaurants and their sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import locations, patronage, sales, sketches, trading_days
from tillbook.plans.history import write_location_reach
from tillbook.queries.inputs import (
    AS_OF,
    open_lake,
    load_order_lines,
    load_orders_and_scores,
    load_orders,
)
from tillbook.sources.folder import RESTAURANTS, FolderSource


def sales_period_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up sales by day, week, month and year, per restaurant and for the whole chain.

    One row per grain, period and restaurant or chain. Weeks start on Monday. ``whole_chain`` distinguishes chain
    totals from rows for orders with a null restaurant. ``customers`` is an exact distinct count and, unlike the
    other metrics, is not additive across rows.
    """
    return sales.rollup_by_period(load_orders(spark, folder), as_of)


def holiday_sales_lift(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each restaurant's holiday revenue with the same weekday in the previous four weeks.

    One row per holiday and restaurant. Use it to plan staff and stock. A ``lift`` of 1 matches the baseline, which
    excludes other holidays.
    """
    return sales.compute_holiday_lift(
        load_orders(spark, folder), FolderSource(spark, folder).calendar, as_of
    )


def same_store_sales(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly year-over-year sales growth, excluding the effect of openings and closures.

    One row per month. A restaurant is included if it was established a year earlier, and only for the days of the
    month on which it traded in both years.
    """
    return sales.compute_same_store_growth(load_orders(spark, folder), as_of)


def location_trading_calendar(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each restaurant's sales by local business day, distinguishing known closures from missing data.

    One row per restaurant and calendar day. ``silent`` days need investigation: they have no orders although the
    restaurants table lists the restaurant as open. Orders are counted regardless of the day's status.
    """
    source = FolderSource(spark, folder)
    return trading_days.build_trading_calendar(
        source.items, source.options, source.read(RESTAURANTS), source.calendar, as_of
    )


def location_peak_hours(
    spark: SparkSession, folder: str, as_of: date = AS_OF, zone: str = "UTC"
) -> DataFrame:
    """Count each restaurant's orders by weekday and hour, ranking the busiest hours first.

    One row per restaurant, weekday and hour. Use it to plan shifts. Weekday 1 is Monday, and hours are in the
    time zone ``zone``.
    """
    return sales.compute_peak_hours(FolderSource(spark, folder).items, as_of, zone)


def location_monthly_rank(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank restaurants by revenue within each month.

    One row per restaurant and month. Ties share a rank. ``previous_rank`` and ``revenue_change`` are null if the
    restaurant had no orders in the previous month.
    """
    return locations.rank_locations_by_month(load_orders(spark, folder), as_of)


def location_top_customers(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each restaurant's top ten customers by revenue, with their segment.

    One row per restaurant and rank. Revenue and orders are per restaurant, while the segment is chain-wide, so a
    manager can see which of their top customers are at risk of churning.
    """
    return patronage.get_top_customers(
        *load_orders_and_scores(spark, folder, as_of), as_of
    )


def location_segment_mix(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the customer segment mix and lifetime value at risk by home restaurant.

    One row per restaurant. Each customer and their full lifetime value are attributed to the restaurant where they
    ordered most often. ``ltv_at_risk`` is the lifetime value of the customers in ``Churn_Risk``.
    """
    return patronage.compute_segment_mix(
        *load_orders_and_scores(spark, folder, as_of), as_of
    )


def location_cross_visits(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure customer overlap between home restaurants and the others that their customers visit.

    One row per home and visited restaurant. A customer's home restaurant is where they ordered most often. A high
    ``customer_share`` means that two restaurants share customers, so closing one would shift some of its revenue
    to the other.
    """
    return patronage.compute_cross_visits(load_orders(spark, folder), as_of)


def location_reach_approx(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write a customer sketch per restaurant and month, and estimate distinct customers at every rollup level.

    One row per restaurant and month. A null restaurant or month marks a total over that dimension. Unlike distinct
    counts, sketches are mergeable, so totals need no rescan of the orders. The standard error is under 1%.
    """
    return sketches.rollup_reach(
        write_location_reach(
            load_order_lines(spark, folder), open_lake(spark, root), as_of
        )
    )


def order_value_percentiles_approx(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate order value percentiles per restaurant, with and without a discount.

    One row per restaurant and discount flag. A few catering orders skew the mean but not the median. Each
    percentile is an actual order value, with a rank error of at most 0.1%.
    """
    return sketches.estimate_order_value_percentiles(load_orders(spark, folder), as_of)
