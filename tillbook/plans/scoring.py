"""Jobs that train a model and write its predictions, partitioned by as-of date."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.dates import DateLike, as_date
from tillbook.models import clusters, forecast, outlook, recommend, response, uplift
from tillbook.operators.orders import compute_order_revenue
from tillbook.operators.trials import OFFER_DAYS, build_campaign_trials
from tillbook.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, struct
from tillbook.sources.lake import Dataset, Lake
from tillbook.sources.scratch import Workspace, materialize


def _score_dataset(name: str, **columns: DataType) -> Dataset:
    return Dataset(f"curated/scores/{name}", struct(**columns, as_of_date=DATE))


CHURN_SCORES = _score_dataset("churn", user_id=STRING, churn_probability=DOUBLE)
SPEND_SCORES = _score_dataset("future_spend", user_id=STRING, predicted_spend=DOUBLE)
UPLIFT_SCORES = _score_dataset(
    "uplift",
    user_id=STRING,
    expected_spend=DOUBLE,
    uplift=DOUBLE,
    discount_cost=DOUBLE,
    worth_discounting=BOOLEAN,
)
RESPONSE_SCORES = _score_dataset(
    "offer_response", user_id=STRING, predicted_uplift=DOUBLE
)
CLUSTERS = _score_dataset(
    "clusters", user_id=STRING, segment=STRING, cluster=INT, distance=DOUBLE
)
RECOMMENDATIONS = _score_dataset(
    "suggestions", user_id=STRING, item_rank=INT, item=STRING, score=DOUBLE
)
FORECAST = _score_dataset(
    "revenue_forecast",
    restaurant_id=STRING,
    forecast_date=DATE,
    forecast_revenue=DOUBLE,
)
CUSTOMER_SCORES = (
    CHURN_SCORES,
    SPEND_SCORES,
    UPLIFT_SCORES,
    RESPONSE_SCORES,
    CLUSTERS,
    RECOMMENDATIONS,
)


def score_churn(orders: DataFrame, lake: Lake, as_of: DateLike) -> DataFrame:
    """Write each customer's probability of not ordering for 90 days; return a backtest on the latest 90 days."""
    backtest_df = _score_and_evaluate(
        orders, lake, as_of, CHURN_SCORES, "churn_probability", outlook.learn_churn
    )
    return backtest_df.select("user_id", "recency_days", "churned", "churn_probability")


def score_spend(orders: DataFrame, lake: Lake, as_of: DateLike) -> DataFrame:
    """Write each customer's predicted spend for the next 90 days; return a backtest on the latest 90 days."""
    backtest_df = _score_and_evaluate(
        orders, lake, as_of, SPEND_SCORES, "predicted_spend", outlook.learn_spend
    )
    return backtest_df.select(
        "user_id", "past_spend", "actual_spend", "predicted_spend"
    )


def score_uplift(
    items: DataFrame, options: DataFrame, lake: Lake, as_of: DateLike
) -> DataFrame:
    """Write and return each customer's estimated incremental spend from a discount.

    Takes raw rows because the fact table does not include discount amounts.
    """
    as_of = as_date(as_of)
    return lake.store(
        UPLIFT_SCORES,
        as_of,
        uplift.estimate_discount_uplift(compute_order_revenue(items, options), as_of),
    )


def score_response(
    orders: DataFrame, campaigns: DataFrame, lake: Lake, as_of: DateLike
) -> DataFrame:
    """Write each customer's predicted incremental spend from an offer; return a backtest on the latest campaign.

    The model is trained only on campaigns that had ended when the latest one was sent. Customers with no orders
    by then have no features, so their predicted uplift defaults to 0.
    """
    as_of = as_date(as_of)
    with Workspace() as workspace:
        required_columns = (
            "user_id",
            "order_date",
            "net_order_revenue",
            "order_loyalty_flag",
            "has_discount",
        )
        orders = workspace.store(orders.select(*required_columns))
        trials_df = materialize(build_campaign_trials(campaigns, orders, as_of))
        send_dates = [
            day for (day,) in trials_df.select("sent_on").distinct().collect()
        ]
        features_df = outlook.build_customer_features(
            orders, [*send_dates, as_of]
        ).drop("past_spend", "actual_spend")

    test_date = max(send_dates, default=as_of)
    join_keys = ["user_id", "sent_on"]
    sent_on = F.col("sent_on")
    features_df = features_df.withColumnRenamed("as_of_date", "sent_on")
    train_df = trials_df.filter(sent_on <= test_date - timedelta(OFFER_DAYS)).join(
        features_df, join_keys
    )
    scored_df = features_df.select(
        *join_keys, response.fit_offer_response(train_df).alias("predicted_uplift")
    )
    lake.write(RESPONSE_SCORES, as_of, scored_df.filter(sent_on == as_of))
    return (
        trials_df.filter(sent_on == test_date)
        .join(scored_df, join_keys, "left")
        .fillna({"predicted_uplift": 0.0})
    )


def assign_clusters(rfm: DataFrame, lake: Lake, as_of: DateLike) -> DataFrame:
    """Write and return each customer's cluster assignment for one date of the RFM table."""
    as_of = as_date(as_of)
    return lake.store(
        CLUSTERS,
        as_of,
        clusters.cluster_customers_by_rfm(rfm.filter(F.col("as_of_date") == as_of)),
    )


def suggest_items(items: DataFrame, lake: Lake, as_of: DateLike) -> DataFrame:
    """Write and return five recommended menu items per customer, excluding items they have already ordered."""
    as_of = as_date(as_of)
    interactions_df = materialize(
        recommend.build_interactions(items, as_of, as_of).select("user_id", "item")
    )
    return lake.store(RECOMMENDATIONS, as_of, recommend.suggestions(interactions_df))


def forecast_revenue(
    orders: DataFrame, calendar: DataFrame, lake: Lake, as_of: DateLike
) -> DataFrame:
    """Write and return each restaurant's daily revenue forecast for the next four weeks."""
    as_of = as_date(as_of)
    daily_revenue_df = materialize(
        forecast.aggregate_daily_revenue(
            orders, as_of - timedelta(forecast.HOLIDAY_LOOKBACK_DAYS), as_of
        )
    )
    return lake.store(
        FORECAST, as_of, forecast.forecast(daily_revenue_df, calendar, as_of)
    )


def _score_and_evaluate(
    orders: DataFrame,
    lake: Lake,
    as_of: DateLike,
    dataset: Dataset,
    prediction_col: str,
    fit_model: Callable[[DataFrame], Column],
) -> DataFrame:
    """Write scores and return backtest predictions from the same model, trained with the latest 90 days held out."""
    as_of = as_date(as_of)
    test_date = as_of - timedelta(outlook.HORIZON_DAYS)
    train_date = outlook.training_date(test_date)
    feature_date = F.col("as_of_date")
    features_df = outlook.build_customer_features(
        orders, [train_date, test_date, as_of]
    )
    scored_df = features_df.withColumn(
        prediction_col, fit_model(features_df.filter(feature_date == train_date))
    )
    lake.write(dataset, as_of, scored_df.filter(feature_date == as_of))
    return scored_df.filter(feature_date == test_date)
