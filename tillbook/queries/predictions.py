"""Queries that train a model. Predictive queries return a backtest on the most recent data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.dates import month_ends
from tillbook.models import clusters, forecast, recommend, segment_value, uplift
from tillbook.operators import rfm
from tillbook.plans import scoring
from tillbook.plans.history import build_scoring_snapshots
from tillbook.queries.inputs import (
    AS_OF,
    TRADE_START,
    open_lake,
    load_orders,
    load_customer_snapshot,
)
from tillbook.sources.folder import CAMPAIGNS, FolderSource


def churn_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write each customer's churn probability (no orders for 90 days), and backtest on the last 90 days.

    One row per customer in the test set. Returns the backtest: each customer's state 90 days before ``as_of``,
    the probability predicted at that date and whether they ``churned``. Current scores are written to
    ``curated/scores/churn``.
    """
    return scoring.score_churn(
        load_orders(spark, folder), open_lake(spark, root), as_of
    )


def future_spend_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write each customer's predicted spend for the next 90 days, and backtest on the last 90 days.

    One row per customer in the test set. Returns the backtest: the prediction made 90 days before ``as_of``, with
    the spend before and after that date. Current predictions are written to ``curated/scores/future_spend``.
    """
    return scoring.score_spend(
        load_orders(spark, folder), open_lake(spark, root), as_of
    )


def discount_uplift_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each customer's incremental spend from a discount, and whether it would cover the cost.

    One row per customer. ``uplift`` covers the 30 days after an order. The model is trained on observational data
    rather than an experiment, so validate a campaign with a holdout group.
    """
    return uplift.estimate_discount_uplift(load_orders(spark, folder), as_of)


def campaign_response_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write each customer's predicted spend uplift from an offer, and backtest on the latest campaign.

    One row per customer in the test set. The model is trained on earlier campaigns with randomized holdout groups.
    Among rows with similar ``predicted_uplift``, those not ``held_out`` should have that much more ``actual_spend``.
    Current predictions are written to ``curated/scores/offer_response``.
    """
    campaigns = FolderSource(spark, folder).read(CAMPAIGNS)
    return scoring.score_response(
        load_orders(spark, folder), campaigns, open_lake(spark, root), as_of
    )


def segment_future_value(
    spark: SparkSession, folder: str, as_of: date = AS_OF, since: date = TRADE_START
) -> DataFrame:
    """Forecast revenue per customer for each segment over the next one to twelve months.

    One row per segment and forecast horizon. Assumes that historical monthly transition rates and spend per segment
    stay constant. The difference between two segments is the value of moving a customer from one to the other.
    """
    snapshots = build_scoring_snapshots(
        load_orders(spark, folder), month_ends(since, as_of)
    )
    return segment_value.forecast_segment_value(rfm.with_rfm(snapshots))


def rfm_clusters(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster customers into four groups by recency, frequency and spend, alongside the rule-based segments.

    One row per customer. The ``z_*`` columns are the log-transformed, standardized features. Clusters are numbered
    by ascending spend, and ``distance`` is the customer's distance from their cluster's centroid.
    """
    return clusters.cluster_customers_by_rfm(
        rfm.with_rfm(load_customer_snapshot(spark, folder, as_of))
    )


def location_revenue_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    level_days: int = forecast.LEVEL_LOOKBACK_DAYS,
    holiday_days: int = forecast.HOLIDAY_LOOKBACK_DAYS,
) -> DataFrame:
    """Backtest a four-week forecast of each restaurant's daily revenue on the last four weeks.

    One row per restaurant and day. The forecast uses no data from the test period except its calendar.
    ``naive_revenue`` is the baseline, which repeats the week before the test period.
    """
    calendar = FolderSource(spark, folder).calendar
    return forecast.backtest(
        load_orders(spark, folder), calendar, as_of, level_days, holiday_days
    )


def item_recommendations(
    spark: SparkSession, folder: str, as_of: date = AS_OF, test_days: int = 90
) -> DataFrame:
    """Recommend five menu items that each customer has not ordered, backtested on the last ``test_days`` days.

    One row per customer and rank. The model is trained on purchases before the test period. A ``hit`` is a
    recommended item that the customer then bought without being prompted.
    """
    return recommend.backtest(
        FolderSource(spark, folder).items, as_of - timedelta(test_days), as_of
    )
