"""Customer churn and spend predictions over a 90-day horizon.

Both models are trained on customer features as of 90 days before a cutoff, with labels observed from then through
the cutoff. This prevents leakage of any data from after the cutoff.
"""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.dates import distinct_dates
from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.models.linear import LinearModel, fit_classifier
from tillbook.operators.customers import get_customer_orders
from tillbook.sources.scratch import materialize

HORIZON_DAYS = 90
FEATURES = (
    "log_recency",
    "log_orders",
    "log_recent_orders",
    "log_faded_orders",
    "log_pace",
    "log_missed_visits",
    "log_order_value",
    "loyalty_share",
    "discount_share",
)
# Pad tenure by this many days so that a new customer's single order does not imply a daily order rate.
PRIOR_DAYS = 30
# During training, cap each customer's spend at this multiple of their baseline spend.
MAX_SPEND_MULTIPLE = 10
# Cap a customer's order value at this multiple of the typical value for each order they have placed, so that
# a single mistyped price does not inflate the prediction.
VALUE_MULTIPLE_PER_ORDER = 3


def build_customer_features(
    orders: DataFrame, as_of_dates: Iterable[date]
) -> DataFrame:
    """Materialize one row per as-of date and identified customer with an order on or before it, in a single pass.

    ``FEATURES``, ``recency_days`` and ``past_spend`` cover orders through the as-of date. The labels ``churned`` and
    ``actual_spend`` cover the following 90 days, truncated at the latest of ``as_of_dates``.
    """
    as_of_dates = distinct_dates(as_of_dates)
    age = F.col("age")
    revenue = F.col("net_order_revenue")
    is_past = age >= 0

    def decayed_order_count(half_life: int) -> Column:
        return F.sum(F.when(is_past, F.exp(age * (-math.log(2) / half_life))))

    histories = (
        get_customer_orders(orders, as_of_dates[-1])
        .withColumn("as_of_date", F.explode(F.lit(as_of_dates)))
        .withColumn("age", F.date_diff("as_of_date", "order_date"))
        .filter(age >= -HORIZON_DAYS)
        .groupBy("user_id", "as_of_date")
        .agg(
            F.min(F.when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.count_if(is_past).alias("orders"),
            decayed_order_count(30).alias("recent_orders"),
            decayed_order_count(HORIZON_DAYS).alias("faded_orders"),
            F.avg(F.when(is_past, F.log1p(F.greatest(revenue, F.lit(0.0))))).alias(
                "log_order_value"
            ),
            F.avg(F.when(is_past, flag(F.col("order_loyalty_flag") == 1))).alias(
                "loyalty_share"
            ),
            F.avg(F.when(is_past, F.col("has_discount"))).alias("discount_share"),
            money.total_where(age.between(0, HORIZON_DAYS), revenue).alias(
                "past_spend"
            ),
            money.total_where(~is_past, revenue).alias("actual_spend"),
            flag(F.count_if(~is_past) == 0).alias("churned"),
        )
        .filter("orders > 0")
    )
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    decayed_exposure = (
        1 - F.pow(0.5, (tenure + PRIOR_DAYS) / HORIZON_DAYS)
    ) / math.log(2)
    avg_order_interval = (tenure - recency + 2 * PRIOR_DAYS) / F.col("orders")
    raw_features = {
        "recency": recency,
        "orders": F.col("orders"),
        "recent_orders": F.col("recent_orders"),
        "faded_orders": F.col("faded_orders"),
        "pace": F.col("faded_orders") / decayed_exposure,
        "missed_visits": recency / avg_order_interval,
    }
    return materialize(
        histories.withColumns(
            {f"log_{name}": F.log1p(value) for name, value in raw_features.items()}
        )
    )


def training_date(cutoff: date) -> date:
    """Return the latest as-of date whose 90-day label window is complete at ``cutoff``."""
    return cutoff - timedelta(HORIZON_DAYS)


def learn_churn(examples: DataFrame) -> Column:
    """Fit the churn model and return its probability as an expression over :func:`build_customer_features`.

    Churn means no order within the horizon. The prior odds are days since the last order divided by the horizon length.
    """
    prior = LinearModel(-math.log(HORIZON_DAYS), {"log_recency": 1.0})
    return F.round(
        fit_classifier(examples, FEATURES, "churned", prior).probability(), 6
    )


def learn_spend(examples: DataFrame) -> Column:
    """Fit and return expected spend over the horizon: retention probability * order rate * typical order value.

    Predictions are calibrated to sum to the observed spend of the training examples. Because they are proportional
    to each customer's own order rate, they also hold for accounts that are far more active than any other.
    """
    typical_value = F.lit(examples.agg(F.expm1(F.avg("log_order_value"))).first()[0])
    order_value = F.least(
        F.expm1("log_order_value"),
        typical_value * F.col("orders") * VALUE_MULTIPLE_PER_ORDER,
    )
    baseline_spend = F.exp("log_pace") * order_value
    expected = (1 - learn_churn(examples)) * baseline_spend
    observed = F.least(
        F.greatest("actual_spend", F.lit(0.0)), baseline_spend * MAX_SPEND_MULTIPLE
    )
    scale = examples.agg(F.try_divide(F.sum(observed), F.sum(expected))).first()[0]
    return money.round_to_cents(expected * (1.0 if scale is None else scale))
