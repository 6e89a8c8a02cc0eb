"""Uplift model estimating a customer's incremental spend after a discount.

Each customer order day is a training example: the treatment is a discount on that day, the outcome is the
spend in the following 30 days, and the covariates describe the customer before that day. Discounts are not
randomly assigned, so examples are weighted by their probability of the opposite treatment (overlap weights; Li,
Morgan and Zaslavsky, 2018) in a regression with treatment-covariate interactions. This adjusts only for
confounders observed in the order history; validate a campaign with a hold-out group.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag, explode_rows
from tillbook.models.linear import LinearModel, fit_classifier, fit_regression
from tillbook.operators.customers import get_customer_orders
from tillbook.sources.scratch import materialize

FOLLOW_UP_DAYS = 30
LOOKBACK_DAYS = 90
COVARIATES = (
    "log_visits",
    "log_recent_visits",
    "log_absence",
    "log_usual_spend",
    "discount_share",
    "loyalty_share",
)
# Outcomes are normalized by the customer's baseline spend. Flooring the baseline and capping the ratio keeps
# outliers, such as a kiosk account or a mistyped price, from dominating the fit.
MIN_BASELINE_SPEND = 20.0
MAX_SPEND_MULTIPLE = 10.0


def estimate_discount_uplift(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate uplift per identified customer for a hypothetical order on the day after ``as_of``.

    ``expected_spend`` is their spend in the following 30 days without a discount, and ``uplift`` is the incremental
    spend with one. ``discount_cost`` is the average historical cost of a discount, and ``worth_discounting`` flags
    an uplift above that cost. Estimates shrink toward 0 when there are few treated or few control examples.
    """
    visits = materialize(_build_visit_features(orders, as_of))
    examples = visits.filter(F.col("day") <= -FOLLOW_UP_DAYS)
    cost, *means = (
        examples.filter("treated = 1")
        .groupBy()
        .avg("discount", *COVARIATES)
        .fillna(0)
        .first()
    )
    # Centre on the treated means so a covariate that is constant in that group absorbs none of the treatment effect.
    centred = {name: F.col(name) - mean for name, mean in zip(COVARIATES, means)}
    visits = visits.withColumns(centred)
    examples = examples.withColumns(centred)
    propensity = fit_classifier(examples, COVARIATES, "treated")

    interactions = {
        f"treated_{name}": F.col("treated") * F.col(name) for name in COVARIATES
    }
    weighted = examples.withColumns(
        {**interactions, "overlap": F.abs(F.col("treated") - propensity.probability())}
    )
    model = fit_regression(
        weighted,
        [*COVARIATES, "treated", *interactions],
        "outcome",
        "overlap",
        LinearModel(1.0),
    )
    weights = model.weights
    control_model = LinearModel(
        model.intercept, {name: weights[name] for name in COVARIATES}
    )
    effect_model = LinearModel(
        weights["treated"], {name: weights[f"treated_{name}"] for name in COVARIATES}
    )

    baseline = F.col("usual_spend")
    return (
        visits.filter("day = 1")
        .select(
            "user_id",
            money.round_to_cents(
                baseline * F.greatest(control_model.value(), F.lit(0.0))
            ).alias("expected_spend"),
            money.round_to_cents(baseline * effect_model.value()).alias("uplift"),
            money.round_to_cents(F.lit(max(cost, 0.0))).alias("discount_cost"),
        )
        .withColumn("worth_discounting", F.col("uplift") > F.col("discount_cost"))
    )


def _build_visit_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Build covariates and outcome per customer order day (offset from ``as_of``), plus a scoring row on day 1."""
    customer_window = Window.partitionBy("user_id").orderBy("day")
    metrics = {
        "spend": money.total("net_order_revenue"),
        "discount": money.total("discount_amount"),
        "treated": F.max("has_discount"),
        "loyal": flag(F.max("order_loyalty_flag") == 1),
    }
    observed_row = {name: F.col(name) for name in ("day", *metrics)}
    scoring_row = {"day": F.when(F.col("is_latest"), 1), **dict.fromkeys(metrics)}
    customer_days = (
        get_customer_orders(orders, as_of)
        .groupBy("user_id", F.date_diff("order_date", F.lit(as_of)).alias("day"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("is_latest", F.lead("day").over(customer_window).isNull())
        .select("user_id", explode_rows(observed_row, scoring_row))
        .filter(F.col("day").isNotNull())
    )

    history_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    lookback_window = customer_window.rangeBetween(-LOOKBACK_DAYS, -1)
    visit_count = F.count("*").over(history_window)
    recency_days = F.least(
        F.col("day") - F.max("day").over(history_window), F.lit(4 * LOOKBACK_DAYS)
    )
    run_rate = F.greatest(money.total("spend", lookback_window), F.lit(0.0)) * (
        FOLLOW_UP_DAYS / LOOKBACK_DAYS
    )
    baseline = run_rate + MIN_BASELINE_SPEND
    follow_up_spend = F.greatest(
        money.total("spend", customer_window.rangeBetween(1, FOLLOW_UP_DAYS)),
        F.lit(0.0),
    )
    return customer_days.select(
        "user_id",
        "day",
        "treated",
        "discount",
        baseline.alias("usual_spend"),
        F.least(follow_up_spend / baseline, F.lit(MAX_SPEND_MULTIPLE)).alias("outcome"),
        F.log1p(visit_count).alias("log_visits"),
        F.log1p(F.count("*").over(lookback_window)).alias("log_recent_visits"),
        F.log1p(recency_days).alias("log_absence"),
        F.log(baseline / MIN_BASELINE_SPEND).alias("log_usual_spend"),
        F.zeroifnull(F.avg("treated").over(history_window)).alias("discount_share"),
        F.zeroifnull(F.avg("loyal").over(history_window)).alias("loyalty_share"),
    )
