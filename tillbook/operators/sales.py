"""Time-based sales metrics: period rollups, holiday lift, same-store growth and peak hours."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag, ratio_to_positive, explode_rows
from tillbook.functions.times import month_index, month_start, to_local_timestamp
from tillbook.operators.orders import filter_orders_through, aggregate_order_lines

GRAINS = ("day", "week", "month", "year")
BASELINE_WEEKS = 4


def rollup_by_period(orders: DataFrame, through: date) -> DataFrame:
    """Roll up orders, distinct customers and revenue by day, week, month and year, per restaurant and chain-wide.

    Distinct counts are not additive, and computing them for eight grouping sets would shuffle every order eight
    times. Instead, each customer's first order date in a period is identified from their previous order date.
    Counts of those first dates are additive, so orders are shuffled for only two scopes and every grain is rolled
    up from daily totals.
    """
    revenue_cols = ("gross_item_revenue", "option_revenue")
    sum_exprs = [
        F.sum("orders").alias("orders"),
        *(money.total(name).alias(name) for name in revenue_cols),
    ]
    scope_cols = ("whole_chain", "restaurant_id")
    scoped_orders = filter_orders_through(orders, through).select(
        explode_rows(
            {"whole_chain": False, "restaurant_id": F.col("restaurant_id")},
            {"whole_chain": True, "restaurant_id": None},
        ),
        "user_id",
        "order_date",
        F.lit(1).alias("orders"),
        *revenue_cols,
    )
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy(*scope_cols, "user_id").orderBy("order_date")
    )

    def is_first_in_period(grain: str) -> Column:
        has_earlier_order = F.coalesce(
            F.col("previous_day") >= _period_start(grain), F.lit(False)
        )
        return F.col("user_id").isNotNull() & ~has_earlier_order

    daily_totals = (
        scoped_orders.groupBy(*scope_cols, "user_id", "order_date")
        .agg(*sum_exprs)
        .withColumn("previous_day", previous_order_date)
        .groupBy(*scope_cols, "order_date")
        .agg(
            *sum_exprs,
            *(
                F.count_if(is_first_in_period(grain)).alias(f"first_in_{grain}")
                for grain in GRAINS
            ),
        )
    )
    period_rows = (
        {
            "grain": grain,
            "period_start": _period_start(grain),
            "customers": F.col(f"first_in_{grain}"),
        }
        for grain in GRAINS
    )
    return (
        daily_totals.select(
            explode_rows(*period_rows), *scope_cols, "orders", *revenue_cols
        )
        .groupBy("grain", "period_start", *scope_cols)
        .agg(sum_exprs[0], F.sum("customers").alias("customers"), *sum_exprs[1:])
        .withColumn(
            "net_revenue",
            money.round_to_cents(F.col("gross_item_revenue") + F.col("option_revenue")),
        )
        .withColumn("aov", F.col("net_revenue") / F.col("orders"))
    )


def compute_holiday_lift(
    orders: DataFrame, calendar: DataFrame, through: date
) -> DataFrame:
    """Compare each restaurant's holiday revenue with its mean for the same weekday in the preceding weeks.

    Baseline days must be non-holiday dates in the calendar. A baseline day without orders counts as zero revenue.
    """
    holidays = calendar.filter(
        F.col("is_holiday") & (F.col("date_key") <= through)
    ).select(
        F.col("date_key").alias("holiday_date"),
        "holiday_name",
        F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS))).alias("weeks_before"),
    )
    on_holiday = F.col("weeks_before") == 0
    comparison_days = (
        holidays.withColumn(
            "order_date", F.date_sub("holiday_date", F.col("weeks_before") * 7)
        )
        .join(
            calendar.select(F.col("date_key").alias("order_date"), "is_holiday"),
            "order_date",
        )
        .filter(on_holiday | ~F.col("is_holiday").eqNullSafe(True))
        .withColumn(
            "baseline_days",
            F.count_if(~on_holiday)
            .over(Window.partitionBy("holiday_date"))
            .cast("int"),
        )
    )
    # Safe to broadcast: at most five rows per calendar day, regardless of order volume.
    totals = (
        orders.join(F.broadcast(comparison_days), "order_date")
        .groupBy("holiday_date", "restaurant_id", "holiday_name", "baseline_days")
        .agg(
            F.sum(flag(on_holiday)).alias("orders"),
            money.total_where(on_holiday, "net_order_revenue").alias("revenue"),
            money.total_where(~on_holiday, "net_order_revenue").alias("baseline_total"),
        )
    )
    baseline = F.try_divide("baseline_total", "baseline_days")
    return totals.select(
        "holiday_date",
        "restaurant_id",
        "holiday_name",
        "orders",
        "revenue",
        "baseline_days",
        baseline.alias("baseline_revenue"),
        ratio_to_positive("revenue", baseline).alias("lift"),
    )


def compute_same_store_growth(orders: DataFrame, through: date) -> DataFrame:
    """Compute monthly year-over-year growth, using only days on which a restaurant had orders in both years.

    This excludes the effect of openings and temporary or permanent closures, even mid-month, and compares a partial
    month with the same days of the prior year. A restaurant must also have had orders in the month before the
    prior-year month, so that its ramp-up period does not inflate growth.
    """
    day = F.col("order_date")
    day_window = Window.partitionBy("restaurant_id").orderBy(
        32 * month_index(day) + F.day(day)
    )
    prior_year_window = day_window.rangeBetween(-32 * 12, -32 * 12)
    eligibility_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(month_index(day))
        .rangeBetween(-13, -13)
    )
    totals = (
        filter_orders_through(orders, through)
        .filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
        )
        .withColumns(
            {
                f"prior_{name}": F.max(name).over(prior_year_window)
                for name in ("orders", "revenue")
            }
        )
        .withColumn("was_established", F.count("*").over(eligibility_window) > 0)
        .filter("was_established AND prior_orders > 0")
        .withColumn("month_start", month_start(day))
        .groupBy("month_start")
        .agg(
            F.count_distinct("restaurant_id").alias("restaurants"),
            *(F.sum(name).alias(name) for name in ("orders", "prior_orders")),
            *(money.total(name).alias(name) for name in ("revenue", "prior_revenue")),
        )
    )
    return totals.withColumns(
        {
            "order_growth": (F.col("orders") - F.col("prior_orders"))
            / F.col("prior_orders"),
            "revenue_growth": ratio_to_positive(
                money.round_to_cents("revenue - prior_revenue"), "prior_revenue"
            ),
        }
    )


def compute_peak_hours(
    items: DataFrame, through: date, time_zone: str = "UTC"
) -> DataFrame:
    """Aggregate each restaurant's orders by weekday (1 is Monday) and hour in ``time_zone``, for shift planning.

    An order's timestamp is that of its earliest line item. ``order_share`` and ``busy_rank`` are computed over the
    restaurant's hourly buckets for the week (at most 168).
    """
    orders = aggregate_order_lines(items, F.min("creation_ts").alias("ordered_at"))
    restaurant_window = Window.partitionBy("restaurant_id")
    return (
        filter_orders_through(orders, through)
        .withColumn("clock", to_local_timestamp("ordered_at", time_zone))
        .groupBy(
            "restaurant_id",
            (F.weekday("clock") + 1).alias("weekday"),
            F.hour("clock").alias("hour"),
        )
        .agg(
            F.count("*").alias("orders"),
            money.total("gross_item_revenue").alias("gross_item_revenue"),
        )
        .withColumn(
            "order_share", F.col("orders") / F.sum("orders").over(restaurant_window)
        )
        .withColumn(
            "busy_rank", F.rank().over(restaurant_window.orderBy(F.desc("orders")))
        )
    )


def _period_start(grain: str) -> Column:
    """Truncate ``order_date`` to the start of its period. Weeks start on Monday."""
    return F.col("order_date") if grain == "day" else F.trunc("order_date", grain)
