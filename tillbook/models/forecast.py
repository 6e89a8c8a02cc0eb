"""Daily revenue forecasts per restaurant.

Daily revenue is modelled as the restaurant's current level times a seasonal factor. A single restaurant has too few
orders to separate weekday and holiday effects from noise, so the factors are estimated across the whole chain.
"""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.dates import each_day
from tillbook.functions import money
from tillbook.functions.columns import explode_rows
from tillbook.schemas import DATE, DOUBLE, struct
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize

HORIZON_DAYS = 28
# The level is exponentially weighted over this window with a two-week half-life. Holidays use a longer lookback.
LEVEL_LOOKBACK_DAYS = 112
HALF_LIFE_DAYS = 14
HOLIDAY_LOOKBACK_DAYS = 3 * 365
# Pseudo-count of orders that shrinks the seasonal factors toward 1.
PRIOR_ORDERS = 20
# Cap a day's average order value at this multiple of the median to limit outliers from catering and typos.
MAX_VALUE_MULTIPLE = 3
# Treat a restaurant as closed once it has missed this many consecutive expected orders.
CLOSURE_MISSED_ORDERS_THRESHOLD = 10


def aggregate_daily_revenue(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate order count and revenue by restaurant and day, excluding null restaurant ids."""
    return (
        orders.filter(
            F.col("restaurant_id").isNotNull()
            & F.col("order_date").between(start_date, end_date)
        )
        .groupBy("restaurant_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            money.total("net_order_revenue").alias("revenue"),
        )
    )


def forecast(
    daily: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    level_days: int = LEVEL_LOOKBACK_DAYS,
    holiday_days: int = HOLIDAY_LOOKBACK_DAYS,
) -> DataFrame:
    """Forecast the four weeks after ``cutoff`` for each restaurant with orders in the four weeks ending on it.

    ``daily`` is the materialized output of :func:`aggregate_daily_revenue`; rows after the cutoff are ignored. Levels
    and weekday factors are estimated from the last ``level_days``, and holiday factors from the last ``holiday_days``.
    """
    factors = _compute_seasonal_factors(
        daily, calendar, cutoff, level_days, holiday_days
    )
    lookback_dates = [cutoff - timedelta(age) for age in range(level_days)]
    weights = [0.5 ** (age / HALF_LIFE_DAYS) for age in range(level_days)]
    # Cumulative factors from each day through the cutoff: weighted including that day, and unweighted excluding it.
    exposures = accumulate(
        weight * factors[day] for day, weight in zip(lookback_dates, weights)
    )
    subsequent_factor_sums = accumulate(
        (factors[day] for day in lookback_dates[:-1]), initial=0.0
    )
    day_weights = create_dataframe(
        daily.sparkSession,
        zip(lookback_dates, weights, exposures, subsequent_factor_sums),
        struct(order_date=DATE, weight=DOUBLE, exposure=DOUBLE, silence=DOUBLE),
    )

    avg_order_value = F.greatest("revenue", F.lit(0.0)) / F.col("orders")
    median_value = F.median(avg_order_value).over(Window.partitionBy("restaurant_id"))
    weighted_orders = F.col("weight") * F.col("orders")
    levels = (
        daily.join(F.broadcast(day_weights), "order_date")
        .withColumn(
            "value", F.least(avg_order_value, median_value * MAX_VALUE_MULTIPLE)
        )
        .groupBy("restaurant_id")
        .agg(
            (F.sum(weighted_orders * F.col("value")) / F.max("exposure")).alias(
                "level"
            ),
            (F.sum(weighted_orders) / F.max("exposure") * F.min("silence")).alias(
                "missed_orders"
            ),
            F.max("order_date").alias("last_day"),
        )
        .filter(F.col("last_day") > cutoff - timedelta(HORIZON_DAYS))
    )
    future_factors = (
        {"forecast_date": day, "factor": factor}
        for day, factor in factors.items()
        if day > cutoff
    )
    level = F.when(
        F.col("missed_orders") < CLOSURE_MISSED_ORDERS_THRESHOLD, F.col("level")
    ).otherwise(0.0)
    return levels.select("*", explode_rows(*future_factors)).select(
        "restaurant_id",
        "forecast_date",
        money.round_to_cents(level * F.col("factor")).alias("forecast_revenue"),
    )


def backtest(
    orders: DataFrame,
    calendar: DataFrame,
    as_of: date,
    level_days: int = LEVEL_LOOKBACK_DAYS,
    holiday_days: int = HOLIDAY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the forecast made four weeks before ``as_of`` alongside actuals and a seasonal naive baseline.

    The baseline is the revenue on the same weekday in the week ending on the cutoff.
    """
    cutoff = as_of - timedelta(HORIZON_DAYS)
    daily = materialize(
        aggregate_daily_revenue(
            orders, cutoff - timedelta(max(level_days, holiday_days)), as_of
        )
    )
    weeks_ahead = F.ceil(F.date_diff("forecast_date", F.lit(cutoff)) / 7).cast("int")
    result = forecast(daily, calendar, cutoff, level_days, holiday_days)
    result = result.withColumn(
        "naive_date", F.date_sub("forecast_date", weeks_ahead * 7)
    )
    recent = daily.filter(F.col("order_date") > cutoff - timedelta(7))
    for date_col, value_col in (
        ("forecast_date", "actual_revenue"),
        ("naive_date", "naive_revenue"),
    ):
        actuals = recent.select(
            "restaurant_id",
            F.col("order_date").alias(date_col),
            F.col("revenue").alias(value_col),
        )
        result = result.join(actuals, ["restaurant_id", date_col], "left").fillna(
            0.0, [value_col]
        )
    return result.select(
        "restaurant_id",
        "forecast_date",
        "actual_revenue",
        "naive_revenue",
        "forecast_revenue",
    )


def _compute_seasonal_factors(
    daily: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    level_days: int,
    holiday_days: int,
) -> dict[date, float]:
    """Compute the combined weekday and holiday factor for each day in the level lookback and forecast horizon.

    A factor of 1 is an average day. Uses a single chain-wide order count per day.
    """
    start_date = cutoff - timedelta(max(level_days, holiday_days))
    end_date = cutoff + timedelta(HORIZON_DAYS)
    history = daily.filter(F.col("order_date").between(start_date, cutoff))
    order_counts = Counter(
        dict(history.groupBy("order_date").agg(F.sum("orders")).collect())
    )
    holiday_df = calendar.filter(
        F.col("is_holiday") & F.col("date_key").between(start_date, end_date)
    )
    holidays = dict(holiday_df.select("date_key", "holiday_name").collect())

    def mean_orders(days: list[date]) -> float:
        return sum(order_counts[day] for day in days) / max(len(days), 1)

    def smoothed_ratio(observed: float, expected: float) -> float:
        return (observed + PRIOR_ORDERS) / (expected + PRIOR_ORDERS)

    non_holidays = [
        day
        for day in each_day(cutoff - timedelta(level_days - 1), cutoff)
        if day not in holidays
    ]
    days_by_weekday = [
        [day for day in non_holidays if day.weekday() == weekday]
        for weekday in range(7)
    ]
    weekday_factors = [
        smoothed_ratio(
            mean_orders(days) * len(days), mean_orders(non_holidays) * len(days)
        )
        for days in days_by_weekday
    ]

    observed, expected = Counter(), Counter()
    for day, name in sorted(holidays.items()):
        baseline_days = [
            earlier
            for weeks in range(1, 5)
            if (earlier := day - timedelta(7 * weeks)) not in holidays
        ]
        if name is not None and day <= cutoff and mean_orders(baseline_days):
            observed[name] += order_counts[day]
            expected[name] += mean_orders(baseline_days)

    return {
        day: weekday_factors[day.weekday()]
        * smoothed_ratio(observed[holidays.get(day)], expected[holidays.get(day)])
        for day in each_day(cutoff - timedelta(level_days - 1), end_date)
    }
