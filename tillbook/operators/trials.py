"""Revenue lift of discount campaigns, measured against a randomized holdout group."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.customers import get_customer_orders

OFFER_DAYS = 28


def build_campaign_trials(
    campaigns: DataFrame, orders: DataFrame, as_of: date, days: int = OFFER_DAYS
) -> DataFrame:
    """Return one row per customer and campaign whose offer had expired by ``as_of``.

    A customer is ``held_out`` only if all their rows are flagged: one who was sent the offer by mistake counts as
    treated. ``actual_spend`` covers the ``days`` after ``sent_on``, and ``past_spend`` the same number of days up to
    and including it. Orders are pre-aggregated per customer and day, so even the busiest account contributes at
    most one row per day to the join.
    """
    trials = (
        campaigns.filter(F.col("sent_on") <= as_of - timedelta(days))
        .groupBy("user_id", "sent_on")
        .agg(F.bool_and("held_out").alias("held_out"))
    )
    daily_orders = get_customer_orders(orders, as_of).groupBy(
        F.col("user_id").alias("buyer"), "order_date"
    )
    days_since_sent = F.date_diff("order_date", "sent_on")
    join_condition = (F.col("user_id") == F.col("buyer")) & days_since_sent.between(
        1 - days, days
    )
    return (
        trials.join(
            daily_orders.agg(money.total("net_order_revenue").alias("spend")),
            join_condition,
            "left",
        )
        .groupBy("user_id", "sent_on", "held_out")
        .agg(
            money.total_where(days_since_sent <= 0, "spend").alias("past_spend"),
            money.total_where(days_since_sent > 0, "spend").alias("actual_spend"),
        )
    )


def campaign_lift(trials: DataFrame) -> DataFrame:
    """Compute treatment and holdout group sizes, mean spend, ``lift`` and its standard error per campaign.

    ``prior_gap`` is the pre-campaign difference in means, and should be near 0 if the groups were properly
    randomized. A statistic is null when a group is too small to compute it.
    """

    def aggregate_by_group(
        agg_func, spend_column: str = "actual_spend"
    ) -> list[Column]:
        return [
            agg_func(F.when(F.col("held_out") == held_out, F.col(spend_column)))
            for held_out in (False, True)
        ]

    def mean(spend: Column) -> Column:
        return F.try_divide(money.total(spend), F.count(spend))

    treatment_count, holdout_count = aggregate_by_group(F.count)
    treatment_mean, holdout_mean = aggregate_by_group(mean)
    treatment_prior_mean, holdout_prior_mean = aggregate_by_group(mean, "past_spend")
    treatment_se_squared, holdout_se_squared = aggregate_by_group(
        lambda spend: F.try_divide(F.var_samp(spend), F.count(spend))
    )
    return trials.groupBy("sent_on").agg(
        treatment_count.alias("sent_customers"),
        holdout_count.alias("held_out_customers"),
        treatment_mean.alias("sent_mean"),
        holdout_mean.alias("held_out_mean"),
        (treatment_mean - holdout_mean).alias("lift"),
        F.sqrt(treatment_se_squared + holdout_se_squared).alias("standard_error"),
        ((treatment_mean - holdout_mean) * treatment_count).alias("extra_revenue"),
        (treatment_prior_mean - holdout_prior_mean).alias("prior_gap"),
    )
