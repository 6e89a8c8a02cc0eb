"""Customer snapshots: lifetime value, loyalty and rolling spend per customer as of a date.

Every metric except the last order date is a weighted sum over orders. Single-date, multi-date and incremental
builds differ only in their weights, and none of them needs a join per rolling window.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.dates import DateLike, distinct_dates, each_day
from tillbook.functions import money
from tillbook.functions.columns import flag
from tillbook.functions.times import month_index
from tillbook.operators.orders import filter_orders_through
from tillbook.operators.sparse import sparse_join
from tillbook.schemas import BIGINT, DATE, DOUBLE, STRING, struct
from tillbook.sources.scratch import materialize

# Lookback periods of the rolling windows, in days. Both window bounds are inclusive.
ROLLING_DAYS = (30, 60, 90)
CUSTOMER_DAY = struct(
    user_id=STRING, order_date=DATE, revenue=DOUBLE, orders=BIGINT, loyal_orders=BIGINT
)


def build_customer_snapshot(
    orders: DataFrame, as_of: date, windows: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Build one row per customer with an order on or before ``as_of``, in a single aggregation.

    Guests (null ``user_id``) are grouped into one row. It has lifetime metrics, but its rolling metrics are zero
    because it does not represent an individual customer whose recent activity can be scored.
    """
    contributions = _metric_contributions(
        F.lit(1), lambda days: _in_window(as_of, days), windows
    )
    totals = (
        filter_orders_through(orders, as_of)
        .select(*contributions)
        .groupBy("user_id")
        .agg(*_sum_contributions(windows))
    )
    return _finalize_snapshot(totals, F.lit(as_of), windows)


def build_customer_snapshots(
    orders: DataFrame, dates: Iterable[DateLike], windows: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Build snapshots for multiple dates in a single pass over the orders.

    An order changes a customer's metrics on only a few snapshot dates: the first that includes it, and the first
    after it expires from each window. Only these deltas are shuffled. They are accumulated into running totals per
    customer (at most one row per date) and forward-filled to the next change, so the cost scales with input plus
    output size rather than input size times the number of dates.
    """
    dates = distinct_dates(dates)
    expiry_indices = {
        f"leaves_{days}": _date_index(dates, F.date_add("order_date", days + 1))
        for days in windows
    }
    events = (
        filter_orders_through(orders, dates[-1])
        .withColumns(
            {"enters": _date_index(dates, F.col("order_date")), **expiry_indices}
        )
        .withColumn(
            "slot", F.explode(F.array_distinct(F.array("enters", *expiry_indices)))
        )
        .filter(F.col("slot") < len(dates))
    )
    is_new = flag(F.col("slot") == F.col("enters"))
    contributions = _metric_contributions(
        is_new,
        lambda days: is_new - flag(F.col("slot") == F.col(f"leaves_{days}")),
        windows,
    )
    deltas = (
        events.select("slot", *contributions)
        .groupBy("user_id", "slot")
        .agg(*_sum_contributions(windows))
    )

    user_window = Window.partitionBy("user_id").orderBy("slot")
    totals = deltas.select(
        "user_id",
        "slot",
        F.lead("slot", 1, len(dates)).over(user_window).alias("next_slot"),
        *_sum_contributions(
            windows,
            user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        ),
    )
    date_array = _constant_array(f"DATE '{day}'" for day in dates)
    fill_dates = F.slice(
        date_array, F.col("slot") + 1, F.col("next_slot") - F.col("slot")
    )
    return _finalize_snapshot(
        totals.withColumn("as_of_date", F.explode(fill_dates)),
        F.col("as_of_date"),
        windows,
    )


def aggregate_customer_days(orders: DataFrame, sign: Column | None = None) -> DataFrame:
    """Aggregate orders into one ``CUSTOMER_DAY`` row per customer and date. Orders with ``sign`` -1 are subtracted."""
    weight = F.lit(1) if sign is None else sign
    amounts = {
        name: weight * amount for name, amount in _single_order_amounts().items()
    }
    return add_up_days(
        orders.filter(F.col("order_date").isNotNull()).withColumns(amounts)
    )


def add_up_days(days: DataFrame) -> DataFrame:
    """Sum ``CUSTOMER_DAY`` rows by customer and order date."""
    return days.groupBy("user_id", "order_date").agg(
        money.total("revenue").alias("revenue"),
        *(F.sum(name).alias(name) for name in ("orders", "loyal_orders")),
    )


def advance_snapshot(
    prev_snapshot: DataFrame,
    deltas: DataFrame,
    ledger: DataFrame,
    as_of: date,
    windows: Sequence[int] = ROLLING_DAYS,
) -> DataFrame:
    """Incrementally build the snapshot for ``as_of`` from the previous day's snapshot.

    ``deltas`` holds the order changes since that snapshot as :func:`aggregate_customer_days` rows. ``ledger`` holds
    rows of the same form that sum to all orders after those changes, and is partitioned by ``order_month``. It is
    read only for the few dates that enter or leave a window on ``as_of``, and for customers who had an order removed
    from their last order date.
    """
    prev_date = as_of - timedelta(1)
    amounts = {name: F.col(name) for name in _single_order_amounts()}
    deltas = filter_orders_through(deltas, prev_date)
    corrections = deltas.select(
        *_metric_contributions(
            F.lit(1), lambda days: _in_window(prev_date, days), windows, amounts
        )
    )

    # Net the ledger rows first; otherwise a retracted future-dated order would still set the last order date.
    boundary_dates = [as_of, *(prev_date - timedelta(days) for days in windows)]
    partition_filter = F.col("order_month").isin(
        [month_index(F.lit(day)) for day in boundary_dates]
    )
    boundary_totals = add_up_days(
        ledger.filter(partition_filter & F.col("order_date").isin(boundary_dates))
    )
    is_new = flag(F.col("order_date") == as_of)
    window_deltas = _metric_contributions(
        is_new,
        lambda days: _in_window(as_of, days) - _in_window(prev_date, days),
        windows,
        amounts,
    )

    totals = (
        prev_snapshot.select(corrections.columns)
        .unionByName(corrections)
        .unionByName(boundary_totals.select(*window_deltas))
        .unionByName(
            _recompute_last_order_dates(
                prev_snapshot, deltas, filter_orders_through(ledger, as_of)
            ),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            *_sum_contributions(windows),
            F.max("confirmed_last").alias("confirmed_last"),
        )
        .filter(F.col("orders_to_date") > 0)
        .withColumn("last_order_date", F.coalesce("confirmed_last", "last_order_date"))
    )
    return _finalize_snapshot(totals, F.lit(as_of), windows)


def _recompute_last_order_dates(
    prev_snapshot: DataFrame, deltas: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Recompute the last order date from the ledger for customers who had an order removed from that date."""
    last_dates = prev_snapshot.select(
        "user_id", F.col("last_order_date").alias("order_date")
    )
    affected_users = materialize(
        sparse_join(
            last_dates,
            deltas.filter("orders < 0"),
            last_dates.columns,
            "semi",
            null_safe=True,
        )
    )
    affected_rows = (
        ledger.limit(0)
        if affected_users.isEmpty()
        else sparse_join(ledger, affected_users, ["user_id"], "semi", True)
    )
    last_order_date = F.max(F.when(F.col("orders") > 0, F.col("order_date")))
    return (
        add_up_days(affected_rows)
        .groupBy("user_id")
        .agg(last_order_date.alias("confirmed_last"))
    )


def _in_window(as_of: date, days: int) -> Column:
    return flag(F.col("order_date").between(as_of - timedelta(days), as_of))


def _single_order_amounts() -> dict[str, Column]:
    return {
        "revenue": F.col("net_order_revenue"),
        "orders": F.lit(1),
        "loyal_orders": flag("order_loyalty_flag = 1"),
    }


def _metric_contributions(
    lifetime_weight: Column,
    rolling_weight: Callable[[int], Column],
    windows: Sequence[int],
    amounts: dict[str, Column] | None = None,
) -> list[Column]:
    """Return a row's contribution to each metric, given its lifetime and rolling window weights.

    Each row is treated as a single order unless ``amounts`` is provided.
    """
    revenue, orders, loyal_orders = (amounts or _single_order_amounts()).values()
    is_customer = flag(F.col("user_id").isNotNull())
    columns = [
        F.col("user_id"),
        (lifetime_weight * revenue).alias("ltv_to_date"),
        (lifetime_weight * orders).alias("orders_to_date"),
        F.when(lifetime_weight * orders > 0, F.col("order_date")).alias(
            "last_order_date"
        ),
        (lifetime_weight * loyal_orders).alias("loyal_orders_to_date"),
    ]
    for days in windows:
        weight = is_customer * rolling_weight(days)
        columns += [
            (weight * revenue).alias(f"spend_last_{days}d"),
            (weight * orders).alias(f"orders_last_{days}d"),
        ]
    return columns


def _sum_contributions(
    windows: Sequence[int], window_spec: WindowSpec | None = None
) -> list[Column]:
    """Return expressions that aggregate contributions or their partial sums, per group or over ``window_spec``."""
    amount_cols = ["ltv_to_date", *(f"spend_last_{days}d" for days in windows)]
    count_cols = [
        "orders_to_date",
        "loyal_orders_to_date",
        *(f"orders_last_{days}d" for days in windows),
    ]
    agg_exprs = {
        "last_order_date": F.max("last_order_date"),
        **{name: F.sum(name) for name in count_cols},
    }
    return [
        *(money.total(name, window_spec).alias(name) for name in amount_cols),
        *(
            (expr if window_spec is None else expr.over(window_spec)).alias(name)
            for name, expr in agg_exprs.items()
        ),
    ]


def _finalize_snapshot(
    totals: DataFrame, as_of: Column, windows: Sequence[int]
) -> DataFrame:
    return totals.select(
        "user_id",
        "ltv_to_date",
        "orders_to_date",
        "last_order_date",
        "loyal_orders_to_date",
        F.date_diff(as_of, "last_order_date").alias("days_since_last_order"),
        *(
            f"{metric}_last_{days}d"
            for days in windows
            for metric in ("spend", "orders")
        ),
        flag(F.col("loyal_orders_to_date") > 0).alias("loyalty_flag"),
        as_of.alias("as_of_date"),
    )


def _date_index(dates: list[date], date_col: Column) -> Column:
    """Return the index of the first date in ``dates`` on or after ``date_col``, or ``len(dates)`` if there is none."""
    indices = [
        bisect_left(dates, day) for day in each_day(dates[0], dates[-1] + timedelta(1))
    ]
    offset = F.least(
        F.greatest(F.date_diff(date_col, F.lit(dates[0])), F.lit(0)),
        F.lit(len(indices) - 1),
    )
    return F.get(_constant_array(map(str, indices)), offset)


def _constant_array(literals: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(literals)})")
