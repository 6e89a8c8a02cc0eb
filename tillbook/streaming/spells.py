"""Streaming sessionization of customer activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.dates import utc_today
from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.functions.times import SECONDS_PER_HOUR, epoch_period, parse_utc_timestamp
from tillbook.operators.cleaning import clean_items
from tillbook.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.job import StreamingJob

SESSION_GAP_SECONDS = 720 * SECONDS_PER_HOUR
ACTIVITY_SESSION = struct(
    user_id=STRING,
    spell_start=TIMESTAMP,
    spell_end=TIMESTAMP,
    row_count=BIGINT,
    item_revenue=DOUBLE,
)


class LiveActivitySessions(StreamingJob):
    """Sessionizes each customer's line items with a 30-day inactivity gap; late data can merge two sessions.

    Spark's session windows need a watermark to emit changes, and sort all of a customer's items in one task.
    Instead, this job keeps one partial session in state per customer and 30-day period, within which the gap
    cannot be exceeded. Each micro-batch upserts only the partial sessions it changed, regardless of history
    length, and :meth:`read` merges adjacent ones.
    """

    @property
    def table(self) -> KeyedTable:
        return self._table(
            "spells", struct(ACTIVITY_SESSION, period=BIGINT), ["user_id", "period"]
        )

    def start(self, items: DataFrame, through: date = date.max) -> StreamingQuery:
        """Start the streaming query, excluding line items ordered after the UTC date ``through``."""
        item_sessions = (
            clean_items(items)
            .filter(F.col("user_id").isNotNull() & (F.col("order_date") <= through))
            .select(
                "user_id",
                F.col("creation_ts").alias("spell_start"),
                F.col("creation_ts").alias("spell_end"),
                F.lit(1).alias("row_count"),
                "item_revenue",
            )
        )
        period = epoch_period("spell_start", SESSION_GAP_SECONDS).alias("period")
        return self._for_each_batch(
            _aggregate_sessions(item_sessions, period), self.table.upsert
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return all sessions, marking as ``lapsed`` those timed out by the end of ``as_of`` (default: today, UTC)."""
        day_end = parse_utc_timestamp(
            F.lit(((as_of or utc_today()) + timedelta(1)).isoformat())
        )
        return merge_sessions(self.table.read()).withColumn(
            "lapsed", _exceeds_session_gap(F.col("spell_end"), day_end)
        )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are separated by at most the session gap."""
    user_window = Window.partitionBy("user_id").orderBy("spell_start", "spell_end")
    max_prior_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "starts_anew", flag(_exceeds_session_gap(max_prior_end, F.col("spell_start")))
    )
    return _aggregate_sessions(
        flagged_df.withColumn("spell", F.sum("starts_anew").over(user_window)),
        F.col("spell"),
    ).drop("spell")


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return partial_sessions.groupBy("user_id", group_key).agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("row_count").alias("row_count"),
        money.total("item_revenue").alias("item_revenue"),
    )


def _exceeds_session_gap(gap_start: Column, gap_end: Column) -> Column:
    return (
        F.unix_micros(gap_end) - F.unix_micros(gap_start)
        > SESSION_GAP_SECONDS * 1_000_000
    )
