"""RFM segment profiles, transitions and history. The guest row (null ``user_id``) is treated as one customer."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import explode_rows
from tillbook.functions.joins import join_null_safe

UNSCORED = "Unscored"


def profile_rfm_cells(scored_snapshot: DataFrame) -> DataFrame:
    """Summarize size, value and loyalty per score combination, given ``rfm.with_rfm`` output for a single date."""
    return scored_snapshot.groupBy("r_score", "f_score", "m_score", "segment").agg(
        F.count("*").alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.sum("frequency_90d").alias("orders_90d"),
        money.total("monetary_90d").alias("spend_90d"),
        money.total("ltv_to_date").alias("ltv"),
        F.avg("loyalty_flag").alias("loyalty_share"),
    )


def compute_transitions(rfm: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the customer count and change in 90-day spend for each segment transition between two dates."""
    is_end_date = F.col("as_of_date") == end_date
    transitions = (
        rfm.filter(F.col("as_of_date").isin(start_date, end_date))
        .groupBy("user_id")
        .agg(
            F.coalesce(
                F.max(F.when(~is_end_date, F.col("segment"))), F.lit(UNSCORED)
            ).alias("from_segment"),
            F.max(F.when(is_end_date, F.col("segment"))).alias("to_segment"),
            money.total(
                F.when(is_end_date, 1).otherwise(-1) * F.col("monetary_90d")
            ).alias("change"),
        )
    )
    totals = transitions.groupBy(
        "from_segment", F.coalesce("to_segment", F.lit(UNSCORED)).alias("to_segment")
    ).agg(
        F.count("*").alias("customers"), money.total("change").alias("monetary_change")
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return totals.select(
        "from_segment",
        "to_segment",
        "customers",
        (F.col("customers") / from_segment_size).alias("share_of_from"),
        "monetary_change",
    )


def compute_outcomes(
    scored_snapshots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each segment's return rate and revenue between two dates of ``rfm.with_rfm`` output, excluding guests.

    This backtests the segment rules: the return rate should be low for churn-risk customers and high for VIPs.
    """
    is_end_date = F.col("as_of_date") == end_date
    customer_outcomes = (
        scored_snapshots.filter(
            F.col("user_id").isNotNull()
            & F.col("as_of_date").isin(start_date, end_date)
        )
        .groupBy("user_id")
        .agg(
            F.max(F.when(~is_end_date, F.col("segment"))).alias("segment"),
            F.bool_or(
                is_end_date & (F.col("recency_days") < (end_date - start_date).days)
            ).alias("returned"),
            money.total(
                F.when(is_end_date, 1).otherwise(-1) * F.col("ltv_to_date")
            ).alias("revenue"),
        )
        .filter(F.col("segment").isNotNull())
    )
    customer_count = F.count("*")
    returned_count = F.count_if("returned")
    revenue = money.total("revenue")
    return customer_outcomes.groupBy("segment").agg(
        customer_count.alias("customers"),
        returned_count.alias("returned"),
        (returned_count / customer_count).alias("return_rate"),
        revenue.alias("revenue"),
        (revenue / customer_count).alias("revenue_per_customer"),
    )


def build_validity_intervals(daily_rfm: DataFrame) -> DataFrame:
    """Build SCD Type 2 segment history from the RFM rows of consecutive dates.

    Returns one row per customer and continuous period in a segment. ``valid_to`` is inclusive, and null for the
    customer's current interval.
    """
    user_window = Window.partitionBy("user_id").orderBy("as_of_date")
    interval_starts = daily_rfm.withColumn(
        "previous_segment", F.lag("segment").over(user_window)
    ).filter(~F.col("segment").eqNullSafe(F.col("previous_segment")))
    return interval_starts.select(
        "user_id",
        F.col("as_of_date").alias("valid_from"),
        F.date_sub(F.lead("as_of_date").over(user_window), 1).alias("valid_to"),
        "segment",
        "previous_segment",
    )


def compute_interval_changes(
    intervals: DataFrame, rfm: DataFrame, as_of: date
) -> DataFrame:
    """Return the intervals closed and opened on ``as_of``. Customers whose segment is unchanged produce no rows."""
    new_segments = rfm.filter(F.col("as_of_date") == as_of).select(
        "user_id", F.col("segment").alias("new_segment")
    )
    changes = join_null_safe(
        new_segments, intervals.filter(F.col("valid_to").isNull()), ["user_id"], "left"
    ).filter(~F.col("new_segment").eqNullSafe(F.col("segment")))
    closed_interval = {
        "valid_from": F.col("valid_from"),
        "valid_to": as_of - timedelta(1),
        "segment": F.col("segment"),
        "previous_segment": F.col("previous_segment"),
    }
    new_interval = {
        "valid_from": as_of,
        "valid_to": None,
        "segment": F.col("new_segment"),
        "previous_segment": F.col("segment"),
    }
    return changes.select(
        "user_id", explode_rows(closed_interval, new_interval)
    ).filter(F.col("segment").isNotNull())
