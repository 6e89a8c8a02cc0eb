"""Incremental jobs that update tables from daily changes instead of rebuilding them from a full load."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dates import DateLike, as_date, each_day
from tillbook.functions.times import month_index
from tillbook.operators import changes
from tillbook.operators.locations import compute_location_performance
from tillbook.operators.rfm import DAILY_RANK_ERROR, build_customer_rfm
from tillbook.operators.snapshots import (
    CUSTOMER_DAY,
    advance_snapshot,
    aggregate_customer_days,
    build_customer_snapshot,
)
from tillbook.plans.curate import write_curate_log
from tillbook.session import run_concurrently
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.lake import (
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Dataset,
    Lake,
)
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize

ROLL_FORWARD_LOG = Dataset(
    "logs/roll_forward",
    schemas.struct(from_previous_day=schemas.BOOLEAN, as_of_date=schemas.DATE),
)
# Ledger of totals per customer and order date: full totals on days the snapshot is rebuilt, daily deltas afterwards.
CUSTOMER_DAYS = Dataset(
    "curated/current/customer_days",
    schemas.struct(CUSTOMER_DAY, as_of_date=schemas.DATE, order_month=schemas.INT),
)
# Full totals are rewritten after this many days of deltas, which limits the partitions a daily run has to list.
MAX_LEDGER_DAYS = 90


class CurrentOrders:
    """An order revenue table initialized from the full load of ``copied_on`` and updated with one upsert per day.

    Each upsert uses its date's ordinal as the table version, so the rows and the last applied date are
    committed atomically.
    """

    def __init__(self, lake: Lake, copied_on: DateLike):
        self.copied_on = as_date(copied_on)
        table_path = lake.path("curated/current/order_revenue")
        self.table = KeyedTable(
            lake.spark, table_path, changes.ORDER_STATE, ["order_id"]
        )

    def last_applied(self) -> date:
        """Return the latest extract date applied to the table."""
        version = self.table.version()
        if version is None:
            raise RuntimeError("the order table must be started from a full copy first")
        return date.fromordinal(version)

    def start(self, items: DataFrame, options: DataFrame) -> None:
        """Create the table from the full load if it does not exist."""
        if self.table.version() is None:
            self.table.create(
                self.copied_on.toordinal(), changes.initial_states(items, options)
            )

    def catch_up(
        self, item_changes: DataFrame, option_changes: DataFrame, through: DateLike
    ) -> None:
        """Upsert each pending day's changes in date order. A day's data must be complete before it is applied."""
        through, last_applied_date = as_date(through), self.last_applied()
        if through <= last_applied_date:
            return
        # The first day's batch also includes any changes dated on or before the full load.
        lower_bound = None if last_applied_date == self.copied_on else last_applied_date
        pending_changes = (
            changes.arrived(df, through, lower_bound)
            for df in (item_changes, option_changes)
        )
        days = each_day(last_applied_date + timedelta(1), through)
        batch_date = F.greatest(*changes.VERSIONS, F.lit(days[0]))
        backlog_df = materialize(
            changes.sent_versions(*pending_changes).withColumn("due_on", batch_date)
        )
        batch_filters = {day.toordinal(): F.col("due_on") == day for day in days}
        self.table.merge_backlog(backlog_df, batch_filters, changes.merge_versions)

    def read(self, day: DateLike | None = None) -> DataFrame:
        """Return the orders as of ``day`` (default: last applied), with the date each was last received."""
        states_df = self.table.read(None if day is None else as_date(day).toordinal())
        changed_on = F.coalesce(
            F.greatest("lines_version", "options_version"), F.lit(self.copied_on)
        )
        return changes.standing_orders(states_df).select(
            *schemas.ORDER_REVENUE.names, changed_on.alias("changed_on")
        )

    def movements(self, day: date) -> DataFrame:
        """Return a day's change feed: retracted order rows (``sign`` -1) and upserted rows (+1)."""
        return changes.standing_orders(self.table.movements(day.toordinal()))


def roll_snapshots_forward(orders: CurrentOrders, lake: Lake) -> None:
    """Incrementally write daily customer snapshots through the order table's last applied date.

    The job resumes after the latest completed snapshot. Each snapshot uses the orders as of its own date, so later
    changes never alter it. A snapshot written by another job may be restated and already include such changes,
    so the next day's snapshot, like the initial one, is built in full from the order table.
    """
    days = each_day(orders.copied_on, orders.last_applied())
    last_completed = next(
        (day for day in reversed(days) if lake.finished_at(CUSTOMER_SNAPSHOT, day)),
        None,
    )
    if pending_days := [
        day for day in days if last_completed is None or day > last_completed
    ]:
        _write_snapshots(orders, lake, pending_days)


def curate_current(
    orders: CurrentOrders, lake: Lake, rank_error: float = DAILY_RANK_ERROR
) -> DataFrame:
    """Write all four curated tables and the run log for the last applied date, and return the log.

    This refreshes the dashboard without a new full load: no raw rows are read, parsed or shuffled again. A
    rolled-forward snapshot is reused. Any other is overwritten, since it may be based on different orders.
    """
    day = orders.last_applied()

    def write_customer_tables() -> None:
        if _get_ledger_start_date(lake, day) is None:
            _write_snapshots(orders, lake, [day])
        lake.write(
            CUSTOMER_RFM,
            day,
            build_customer_rfm(lake.read(CUSTOMER_SNAPSHOT, day), rank_error),
        )

    def write_order_and_location_tables() -> None:
        fact_df = lake.store(ORDER_FACT, day, orders.read(day))
        lake.write(
            LOCATION_PERFORMANCE, day, compute_location_performance(fact_df, day)
        )

    run_concurrently(lake.spark, write_customer_tables, write_order_and_location_tables)
    return write_curate_log(lake, day, day)


def _write_snapshots(orders: CurrentOrders, lake: Lake, days: list[date]) -> None:
    """Write snapshots for consecutive days. Only snapshots must run sequentially, so all totals are written first."""
    since = (
        _get_ledger_start_date(lake, days[0] - timedelta(1))
        if days[0] > orders.copied_on
        else None
    )
    ledger_starts = {}
    for day in days:
        ledger_starts[day] = since = (
            since if since and (day - since).days <= MAX_LEDGER_DAYS else day
        )
    run_concurrently(
        lake.spark,
        *(
            partial(_write_customer_days, orders, lake, *entry)
            for entry in ledger_starts.items()
        ),
    )

    for day, since in ledger_starts.items():
        if since < day:
            deltas_df = lake.read(CUSTOMER_DAYS, day)
            ledger_df = lake.read(CUSTOMER_DAYS, *each_day(since, day))
            snapshot_df = advance_snapshot(
                lake.read(CUSTOMER_SNAPSHOT, day - timedelta(1)),
                deltas_df,
                ledger_df,
                day,
            )
        else:
            snapshot_df = build_customer_snapshot(orders.read(day), day)
        lake.write(CUSTOMER_SNAPSHOT, day, snapshot_df)
        lake.write(
            ROLL_FORWARD_LOG,
            day,
            create_dataframe(lake.spark, [(since < day, day)], ROLL_FORWARD_LOG.schema),
        )
        lake.record_origin(CUSTOMER_SNAPSHOT, day, {"ledger_since": since.isoformat()})


def _write_customer_days(
    orders: CurrentOrders, lake: Lake, day: date, since: date
) -> None:
    totals_df = (
        aggregate_customer_days(orders.movements(day), F.col("sign"))
        if since < day
        else aggregate_customer_days(orders.read(day))
    )
    rebalanced_df = totals_df.withColumn("order_month", month_index("order_date")).hint(
        "rebalance", "order_month"
    )
    lake.write(
        CUSTOMER_DAYS,
        day,
        rebalanced_df.sortWithinPartitions("order_month", "order_date"),
        ["order_month"],
    )


def _get_ledger_start_date(lake: Lake, day: date) -> date | None:
    """Return the first ``CUSTOMER_DAYS`` date a snapshot depends on, or None if this job was not its last writer."""
    since = lake.origin(CUSTOMER_SNAPSHOT, day).get("ledger_since")
    return since and as_date(since)
