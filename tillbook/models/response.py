"""Incremental customer spend from an offer, estimated from campaigns with a randomised holdout group.

Spend during the offer is regressed on the customer's features and their interactions with the treatment residual,
i.e. treatment minus propensity (Nie and Wager, "Quasi-oracle estimation of heterogeneous treatment effects", 2021).
Because treatment is randomised, the interaction weights estimate the treatment effect, even if holdout rates varied
across campaigns and seasons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.models.linear import LinearModel, fit_regression
from tillbook.models.outlook import FEATURES, HORIZON_DAYS
from tillbook.models.uplift import MAX_SPEND_MULTIPLE, MIN_BASELINE_SPEND
from tillbook.operators.trials import OFFER_DAYS


def fit_offer_response(examples: DataFrame) -> Column:
    """Estimate incremental spend during an offer, as an expression over ``outlook.build_customer_features``.

    ``examples`` is the output of ``trials.build_campaign_trials`` joined with customer features as of ``sent_on``.
    Only campaigns with both a treatment and a holdout group inform the effect, which is 0 if there are none.
    """
    treated = flag("NOT held_out")
    baseline = (
        F.expm1("log_pace") * F.expm1("log_order_value") * (OFFER_DAYS / HORIZON_DAYS)
        + MIN_BASELINE_SPEND
    )
    means = examples.groupBy().avg(*FEATURES).fillna(0).first()
    covariates = {
        "level": F.lit(1.0),
        **{name: F.col(name) - mean for name, mean in zip(FEATURES, means)},
    }
    interactions = {
        f"sent_{name}": (treated - F.col("chance")) * col
        for name, col in covariates.items()
    }
    outcome = F.least(
        F.greatest("actual_spend", F.lit(0.0)) / baseline, F.lit(MAX_SPEND_MULTIPLE)
    )

    # Campaigns are keyed by send date, so this table has at most one row per day and is safe to broadcast.
    propensities = F.broadcast(
        examples.groupBy("sent_on").agg(F.avg(treated).alias("chance"))
    )
    train_df = examples.join(propensities, "sent_on").withColumns(
        {**interactions, "outcome": outcome, "weight": F.lit(1)}
    )
    model = fit_regression(
        train_df, [*FEATURES, *interactions], "outcome", "weight", LinearModel(1.0)
    )
    return money.round_to_cents(
        baseline
        * sum(col * model.weights[f"sent_{name}"] for name, col in covariates.items())
    )
