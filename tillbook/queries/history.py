"""Historical backfills of the curated tables and queries on segment changes over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.dates import each_day, month_ends
from tillbook.operators import rfm, segments
from tillbook.plans import history
from tillbook.queries.inputs import AS_OF, TRADE_START, open_lake, load_orders
from tillbook.sources.folder import FolderSource
from tillbook.sources.scratch import materialize


def backfill_customer_snapshot(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = 30,
    root: str | None = None,
) -> DataFrame:
    """Backfill and return the customer snapshot for each of the last ``days`` days.

    One row per customer and day. Orders are read once for all days. Every snapshot uses the current orders,
    including late-arriving ones, and a rerun overwrites only these dates.
    """
    return history.backfill_snapshots(
        load_orders(spark, folder), open_lake(spark, root), _trailing_dates(as_of, days)
    )


def backfill_customer_rfm(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    since: date = TRADE_START,
    root: str | None = None,
) -> DataFrame:
    """Backfill and return exact RFM scores and segments for every month-end.

    One row per customer and month-end. Each month-end from ``since`` on is scored against the customers known as of
    that date, matching a daily run. A rerun overwrites only these dates.
    """
    return history.backfill_rfm(
        load_orders(spark, folder), open_lake(spark, root), month_ends(since, as_of)
    )


def rfm_cutoff_history(
    spark: SparkSession, folder: str, as_of: date = AS_OF, since: date = TRADE_START
) -> DataFrame:
    """Return the RFM cut-offs at each month-end, showing where ties leave a score unused.

    One row per month-end, metric and quintile. Scores are relative, so a VIP today may spend less than a regular
    customer did last year. This drift is visible in the cut-offs but not in the segments.
    """
    return rfm.compute_cutoff_history(
        history.build_scoring_snapshots(
            load_orders(spark, folder), month_ends(since, as_of)
        )
    )


def backfill_location_perf(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Backfill and return cumulative restaurant performance for every calendar day.

    One row per restaurant and day. Rows start at a restaurant's first order, and metrics are forward-filled on days
    without orders. The history is written unpartitioned, since daily partitions would create many small files.
    """
    calendar = FolderSource(spark, folder).calendar
    return history.backfill_locations(
        load_orders(spark, folder), calendar, open_lake(spark, root), as_of
    )


def customer_segment_history(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = 30,
    root: str | None = None,
) -> DataFrame:
    """Write and return the SCD Type 2 segment history of the last ``days`` days, merging in the final day.

    One row per customer and validity interval. Few customers change segment on a given day, so this is far smaller
    than daily snapshots. ``valid_to`` is inclusive, and null for the current segment.
    """
    scored = rfm.with_rfm(
        history.build_scoring_snapshots(
            load_orders(spark, folder), _trailing_dates(as_of, days)
        )
    )
    daily_segments = materialize(scored.select("user_id", "as_of_date", "segment"))
    segment_history = history.SegmentHistory(open_lake(spark, root))
    segment_history.start(daily_segments, through=as_of - timedelta(1))
    segment_history.merge_day(daily_segments, as_of)
    return segment_history.read()


def segment_transitions(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Summarize how customers and their spend moved between segments over the last ``days`` days.

    One row per pair of segments. Exact cut-offs are computed separately for each date. New customers transition
    from ``Unscored``, and customers whose segment is unchanged are included too.
    """
    start_date = as_of - timedelta(days)
    scored = rfm.with_rfm(
        history.build_scoring_snapshots(load_orders(spark, folder), [start_date, as_of])
    )
    return segments.compute_transitions(scored, start_date, as_of)


def segment_outcomes(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Compute retention and subsequent spend by the segment that customers were in ``days`` days ago.

    One row per segment. This validates the segmentation rules against actual outcomes: most VIPs should have
    ordered again, but few at-risk customers.
    """
    start_date = as_of - timedelta(days)
    scored = rfm.with_rfm(
        history.build_scoring_snapshots(load_orders(spark, folder), [start_date, as_of])
    )
    return segments.compute_outcomes(scored, start_date, as_of)


def _trailing_dates(as_of: date, days: int) -> list[date]:
    return each_day(as_of - timedelta(days - 1), as_of)
