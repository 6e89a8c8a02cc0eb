"""Customer retention metrics: cohorts, lifecycle states, revenue bridge and time to second order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag, explode_rows
from tillbook.functions.times import month_index, month_start
from tillbook.operators.customers import aggregate_customer_days, get_customer_orders
from tillbook.operators.orders import filter_orders_through


def compute_cohort_retention(orders: DataFrame, through: date) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-order month and months elapsed."""
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_totals = (
        get_customer_orders(orders, through)
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(money.total("net_order_revenue").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money.total("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        (money.total("revenue", cohort_window) / cohort_size).alias("ltv_per_customer"),
    )


def compute_monthly_lifecycle(orders: DataFrame, through: date) -> DataFrame:
    """Count new, retained (active the previous month), reactivated and lapsed customers per month."""
    activity = get_customer_orders(orders, through).select(
        "user_id", month_start("order_date").alias("month")
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    active_months = activity.distinct().select(
        "month",
        F.lag("month").over(user_window).alias("before"),
        F.lead("month").over(user_window).alias("after"),
    )
    active_state = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") == F.add_months("month", -1), "retained")
        .otherwise("reactivated")
    )
    next_month = F.add_months("month", 1)
    lapsed_state = F.when(~F.col("after").eqNullSafe(next_month), "lapsed")
    state = F.col("state")
    return (
        active_months.select(
            explode_rows(
                {"month_start": F.col("month"), "state": active_state},
                {"month_start": next_month, "state": lapsed_state},
            )
        )
        .filter(state.isNotNull() & (F.col("month_start") <= through))
        .groupBy("month_start")
        .agg(
            *(
                F.count_if(state == name).alias(f"{name}_customers")
                for name in ("new", "retained", "reactivated", "lapsed")
            ),
            F.count_if(state != "lapsed").alias("active_customers"),
        )
    )


def compute_revenue_bridge(orders: DataFrame, through: date) -> DataFrame:
    """Decompose the month-over-month revenue change into six additive components.

    Customers who ordered in both months contribute to ``expansion`` (spent more) or ``contraction`` (spent less).
    The others are ``new``, ``reactivated`` or ``lapsed``. Guests cannot be tracked across months, so they are
    reported as a single net amount.
    """
    month, revenue = F.col("month"), F.col("revenue")
    current_revenue = F.col("now")
    previous_revenue = F.col("before")
    month_pairs = (
        filter_orders_through(orders, through)
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(money.total("net_order_revenue").alias("revenue"))
        .withColumn("first_month", F.min(month).over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            "first_month",
            explode_rows(
                {"month_start": month, "now": revenue, "before": None},
                {"month_start": F.add_months(month, 1), "now": None, "before": revenue},
            ),
        )
        .filter(F.col("month_start") <= through)
        .groupBy("user_id", "first_month", "month_start")
        .agg(
            F.max(current_revenue).alias("now"), F.max(previous_revenue).alias("before")
        )
    )
    change = F.zeroifnull(current_revenue) - F.zeroifnull(previous_revenue)
    # Evaluated in order; the first matching condition determines the cause.
    causes = {
        "guests": F.col("user_id").isNull(),
        "new": F.col("month_start") == F.col("first_month"),
        "reactivated": previous_revenue.isNull(),
        "lapsed": current_revenue.isNull(),
        "expansion": change > 0,
        "contraction": change <= 0,
    }
    return (
        month_pairs.withColumn(
            "cause",
            F.coalesce(
                *(F.when(condition, name) for name, condition in causes.items())
            ),
        )
        .groupBy("month_start")
        .agg(
            money.total(previous_revenue).alias("previous_revenue"),
            *(
                money.total_where(F.col("cause") == name, change).alias(f"from_{name}")
                for name in causes
            ),
            money.total(current_revenue).alias("revenue"),
        )
    )


def second_order_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of days to the second order date, split by discount use on the first.

    Customers without a second order date are right-censored at ``as_of``.
    """
    user_window = Window.partitionBy("user_id").orderBy("order_date")
    first_visits = (
        aggregate_customer_days(orders, as_of)
        .withColumns(
            {
                "visit": F.row_number().over(user_window),
                "second_day": F.lead("order_date").over(user_window),
            }
        )
        .filter("visit = 1")
    )
    durations = first_visits.groupBy(
        flag(F.col("discounted_orders") > 0).alias("first_day_discount"),
        F.date_diff(F.coalesce("second_day", F.lit(as_of)), "order_date").alias(
            "duration_days"
        ),
    ).agg(F.count("*").alias("customers"), F.count("second_day").alias("returned"))

    cohort_window = Window.partitionBy("first_day_discount")
    at_risk = F.sum("customers").over(cohort_window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return durations.withColumn("at_risk", at_risk).select(
        "first_day_discount",
        "duration_days",
        "at_risk",
        "returned",
        (F.col("customers") - F.col("returned")).alias("censored"),
        F.product(conditional_survival)
        .over(cohort_window.orderBy("duration_days"))
        .alias("survival"),
    )
