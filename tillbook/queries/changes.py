"""Queries over the daily changes that follow a full load."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.dates import each_day
from tillbook.operators.changes import (
    arrived,
    day_corrections,
    effect_of_changes,
    horizon_coverage,
)
from tillbook.plans.curate import read_raw_orders
from tillbook.plans.extract import ChangedSource, extract
from tillbook.plans.incremental import CurrentOrders, roll_snapshots_forward
from tillbook.queries.inputs import (
    AS_OF,
    CHANGES_THROUGH,
    union_items_and_options,
    open_lake,
)
from tillbook.sources.folder import ITEMS, OPTIONS, ORDER_TABLES, FolderSource
from tillbook.sources.lake import CUSTOMER_SNAPSHOT, Lake


def raw_extract_merge(
    spark: SparkSession,
    folder: str,
    copied_on: date = AS_OF,
    day: date = CHANGES_THROUGH,
    root: str | None = None,
) -> DataFrame:
    """Write a later day's raw extract by merging the changes into the full load, and return its rows.

    One row per item or option row. This avoids another full load from the database. An order's latest version replaces
    its earlier rows, separately for lines and options, and ``version_date`` is each row's arrival date.
    """
    lake = open_lake(spark, root)
    extract(
        ChangedSource(FolderSource(spark, folder), copied_on, day),
        lake,
        day,
        ORDER_TABLES,
    )
    return union_items_and_options(*read_raw_orders(lake, day), "version_date")


def fact_order_upsert(
    spark: SparkSession,
    folder: str,
    copied_on: date = AS_OF,
    day: date = CHANGES_THROUGH,
    root: str | None = None,
) -> DataFrame:
    """Apply daily upserts to the current order table through ``day``, and return it.

    One row per order. Each upsert writes only the affected orders, and an interrupted run resumes after the last applied
    date. Cancelled orders are excluded. ``changed_on`` is the date the order was last received, even if unchanged.
    """
    return _upsert_orders_through(
        FolderSource(spark, folder), open_lake(spark, root), copied_on, day
    ).read(day)


def customer_snapshot_roll_forward(
    spark: SparkSession,
    folder: str,
    copied_on: date = AS_OF,
    days: int = 3,
    root: str | None = None,
) -> DataFrame:
    """Incrementally advance the stored customer snapshot by ``days`` days, and return those snapshots.

    One row per customer and day. Each snapshot applies the day's order changes to the previous one and expires old
    orders from the rolling windows. The result matches a full rebuild from the data available on that day.
    """
    lake = open_lake(spark, root)
    end_date = copied_on + timedelta(days)
    roll_snapshots_forward(
        _upsert_orders_through(FolderSource(spark, folder), lake, copied_on, end_date),
        lake,
    )
    return lake.read(CUSTOMER_SNAPSHOT, *each_day(copied_on + timedelta(1), end_date))


def extract_order_diff(
    spark: SparkSession, folder: str, day: date = CHANGES_THROUGH
) -> DataFrame:
    """Return the orders added, removed or changed between the full load and ``day``.

    One row per differing order. Use it to explain a change in yesterday's total: ``net_change`` sums to the difference,
    and ``changed_columns`` lists the corrected columns. Orders that were resent unchanged are excluded.
    """
    source = FolderSource(spark, folder)
    changes = (arrived(source.changes(table), day) for table in ORDER_TABLES)
    return effect_of_changes(source.items, source.options, *changes)


def restatement_horizon(
    spark: SparkSession, folder: str, day: date = CHANGES_THROUGH
) -> DataFrame:
    """Measure the lookback a daily restatement needs to capture late-arriving and corrected orders.

    One row per horizon. Longer lookbacks cost more, so choose the shortest horizon with an acceptable
    ``revenue_missed``. An order whose date changed counts twice: on its old date and on its new date.
    """
    source = FolderSource(spark, folder)
    changes = [arrived(source.changes(table), day) for table in ORDER_TABLES]
    return horizon_coverage(day_corrections(source.items, source.options, *changes))


def _upsert_orders_through(
    source: FolderSource, lake: Lake, copied_on: date, day: date
) -> CurrentOrders:
    orders = CurrentOrders(lake, copied_on)
    orders.start(source.items, source.options)
    orders.catch_up(source.changes(ITEMS), source.changes(OPTIONS), day)
    return orders
