"""Restaurant performance, to date and over time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.times import month_start
from tillbook.operators import ranks
from tillbook.operators.cleaning import clean_items
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.skew import skew_aware_join
from tillbook.sources.scratch import materialize


def compute_location_performance(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute revenue, order count, AOV, loyalty share and discounted orders per restaurant through ``as_of``.

    Orders with a null restaurant are grouped into one row. The loyalty share excludes orders with a null flag.
    """
    return _derive_performance_metrics(
        filter_orders_through(orders, as_of)
        .groupBy("restaurant_id")
        .agg(*_location_aggregates()),
        F.lit(as_of),
    )


def compute_location_history(
    orders: DataFrame, calendar: DataFrame, through: date
) -> DataFrame:
    """Compute daily :func:`compute_location_performance` snapshots through a date in one pass over the orders.

    Running totals per restaurant are forward-filled across calendar days without orders.
    """
    calendar_dates = calendar.filter(F.col("date_key") <= through).select(
        F.col("date_key").alias("as_of_date")
    )
    start_date = calendar_dates.agg(F.min("as_of_date")).first()[0] or through
    # Clamp order dates to the calendar start so a bad timestamp cannot generate decades of daily rows.
    daily_totals = (
        filter_orders_through(orders, through)
        .groupBy(
            "restaurant_id",
            F.unix_date(F.greatest("order_date", F.lit(start_date))).alias("day"),
        )
        .agg(*_location_aggregates())
    )
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("day")
    running_window = restaurant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = daily_totals.select(
        "restaurant_id",
        "day",
        F.coalesce(
            F.lead("day").over(restaurant_window) - 1, F.unix_date(F.lit(through))
        ).alias("last_day"),
        money.total("revenue", running_window).alias("revenue"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("orders", "loyal", "flagged", "discounted")
        ),
    )
    forward_filled = running_totals.withColumn(
        "day", F.explode(F.sequence("day", "last_day"))
    )
    history = _derive_performance_metrics(forward_filled, F.date_from_unix_date("day"))
    return history.join(calendar_dates, "as_of_date", "semi").select(history.columns)


def rank_locations_by_month(orders: DataFrame, through: date) -> DataFrame:
    """Compute each restaurant's monthly revenue rank, revenue share and month-over-month change."""
    monthly_totals = materialize(
        filter_orders_through(orders, through)
        .filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", month_start("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
        )
    )
    revenue_ranks = ranks.compute_cumulative_counts(
        monthly_totals, ["month_start"], "revenue"
    ).select(
        "month_start",
        "revenue",
        (F.col("population") - F.col("through") + 1).cast("int").alias("revenue_rank"),
        F.try_divide("revenue", "value_total").alias("revenue_share"),
    )
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("month_start")
    has_previous_month = F.lag("month_start").over(restaurant_window) == F.add_months(
        "month_start", -1
    )
    revenue_change = money.round_to_cents(
        F.col("revenue") - F.lag("revenue").over(restaurant_window)
    )
    return skew_aware_join(
        monthly_totals, revenue_ranks, ["month_start", "revenue"]
    ).select(
        *monthly_totals.columns,
        "revenue_rank",
        "revenue_share",
        F.when(has_previous_month, F.lag("revenue_rank").over(restaurant_window)).alias(
            "previous_rank"
        ),
        F.when(has_previous_month, revenue_change).alias("revenue_change"),
    )


def find_feed_gaps(
    orders: DataFrame, calendar: DataFrame, through: date, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days without orders after each restaurant's first order.

    A gap indicates a closure or a feed outage. Order dates missing from the calendar come from bad timestamps
    and are ignored.
    """
    active_days = (
        filter_orders_through(orders, through)
        .filter(F.col("restaurant_id").isNotNull())
        .select("restaurant_id", "order_date")
        .distinct()
        .join(
            calendar.select(F.col("date_key").alias("order_date")), "order_date", "semi"
        )
    )
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    next_date = F.coalesce(
        F.lead("order_date").over(restaurant_window), F.lit(through + timedelta(1))
    )
    return (
        active_days.select(
            "restaurant_id",
            F.date_add("order_date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumns(
            {
                "gap_days": F.date_diff("gap_end", "gap_start") + 1,
                "ongoing": F.col("gap_end") == through,
            }
        )
        .filter(F.col("gap_days") >= min_days)
    )


def detect_volume_anomalies(
    items: DataFrame,
    calendar: DataFrame,
    through: date,
    lookback_weeks: int = 8,
    z_threshold: float = 3,
    min_change: float = 0.3,
) -> DataFrame:
    """Detect partial or replayed feeds by comparing daily order and duplicate counts with a same-weekday baseline.

    Results cover each restaurant and the ``whole_chain``, which reveals data loss too small to distinguish from
    noise at a single restaurant. A replayed feed reuses its IDs, so it increases ``repeated_rows`` but not orders.
    Holidays are excluded, as are days without orders, which :func:`find_feed_gaps` reports. A day is scored only
    if the same weekday had orders in at least half of the preceding ``lookback_weeks``.

    ``surprise`` is the z-score of the order count under a Poisson model. ``alert`` is ``resent``, ``spike`` or
    ``slump`` when a metric deviates by more than both ``z_threshold`` standard deviations and the fraction
    ``min_change``. The relative threshold is needed because large counts drift by more than Poisson noise.
    """
    order_stats = (
        clean_items(items)
        .groupBy("order_id")
        .agg(
            F.min("restaurant_id").alias("restaurant_id"),
            F.min("order_date").alias("order_date"),
            F.count("*").alias("rows"),
            F.count_distinct("lineitem_id").alias("lines"),
        )
    )
    non_holidays = calendar.filter(~F.col("is_holiday").eqNullSafe(True)).select(
        F.col("date_key").alias("order_date")
    )
    weekday_window = (
        Window.partitionBy("restaurant_id", "weekday")
        .orderBy("day")
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    baseline_duplicate_rate = F.sum("repeated_rows").over(weekday_window) / F.sum(
        "lines"
    ).over(weekday_window)

    def z_score(observed: str, expected: str) -> Column:
        return 2 * (F.sqrt(observed) - F.sqrt(expected))

    def exceeds_thresholds(metric: str, reference: str, base: str) -> Column:
        return (z_score(metric, reference) > z_threshold) & (
            F.col(metric) - F.col(reference) > min_change * F.col(base)
        )

    alert = (
        F.when(exceeds_thresholds("repeated_rows", "usual_repeats", "lines"), "resent")
        .when(exceeds_thresholds("orders", "usual_orders", "usual_orders"), "spike")
        .when(exceeds_thresholds("usual_orders", "orders", "usual_orders"), "slump")
    )
    return (
        filter_orders_through(order_stats, through)
        .groupingSets(
            [["order_date", "restaurant_id"], ["order_date"]],
            "order_date",
            "restaurant_id",
        )
        .agg(
            (F.grouping("restaurant_id") == 1).alias("whole_chain"),
            F.count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum(F.col("rows") - F.col("lines")).alias("repeated_rows"),
        )
        .filter("whole_chain OR restaurant_id IS NOT NULL")
        .join(non_holidays, "order_date", "semi")
        .withColumns(
            {"weekday": F.weekday("order_date"), "day": F.unix_date("order_date")}
        )
        .withColumns(
            {
                "weeks": F.count("*").over(weekday_window),
                "usual_orders": F.avg("orders").over(weekday_window),
            }
        )
        .withColumn("usual_repeats", F.col("lines") * baseline_duplicate_rate)
        .filter(2 * F.col("weeks") >= lookback_weeks)
        .withColumns({"surprise": z_score("orders", "usual_orders"), "alert": alert})
        .drop("lines", "weekday", "day", "weeks", "usual_repeats")
    )


def _location_aggregates() -> list[Column]:
    return [
        money.total("net_order_revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.sum("order_loyalty_flag").alias("loyal"),
        F.count("order_loyalty_flag").alias("flagged"),
        F.sum("has_discount").alias("discounted"),
    ]


def _derive_performance_metrics(totals: DataFrame, as_of: Column) -> DataFrame:
    return totals.select(
        "restaurant_id",
        F.col("revenue").alias("revenue_to_date"),
        F.col("orders").alias("orders_to_date"),
        F.try_divide("revenue", "orders").alias("aov_to_date"),
        F.try_divide("loyal", "flagged").alias("loyalty_order_share"),
        F.col("discounted").alias("discounted_orders_to_date"),
        as_of.alias("as_of_date"),
    )
