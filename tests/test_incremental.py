"""Tests for incremental processing of daily change records."""

import pytest

from tests.support import (
    AS_OF_DATE,
    days_ago,
    create_df,
    item,
    collect_as_dict,
    option,
    create_orders_df,
    as_change_records,
    collect_as_multiset,
)
from tillbook import schemas
from tillbook.operators.rfm import EXACT
from tillbook.operators.snapshots import build_customer_snapshot
from tillbook.plans.audit import audit_curated, require_checks_passed
from tillbook.plans.curate import curate
from tillbook.plans.history import SegmentHistory
from tillbook.plans.incremental import (
    ROLL_FORWARD_LOG,
    CurrentOrders,
    curate_current,
    roll_snapshots_forward,
)
from tillbook.sources.lake import CURATE_LOG, CUSTOMER_SNAPSHOT


def build_current_orders(lake, items, item_changes, through):
    """Build a current orders table with no options and apply item changes through the given date."""
    spark = lake.spark
    orders = CurrentOrders(lake, AS_OF_DATE)
    orders.start(create_df(spark, items), create_df(spark, [], schemas.ORDER_OPTIONS))
    empty_option_changes_df = create_df(spark, [], schemas.ORDER_OPTION_CHANGES)
    orders.catch_up(
        create_df(spark, item_changes, schemas.ORDER_ITEM_CHANGES),
        empty_option_changes_df,
        through,
    )
    return orders


def test_upserts_insert_update_cancel_and_reinsert_orders(spark, lake):
    item_changes = [
        *as_change_records(
            1, item(1, price="11"), item(2, None, price=None), item(3, None, price=None)
        ),
        *as_change_records(2, item(3, price="30"), item(6), item(7)),
    ]
    option_changes = [
        *as_change_records(1, option(4, price="-4"), option(6, price="6")),
        *as_change_records(2, option(1, None, price=None)),
    ]
    change_dfs = (
        create_df(spark, item_changes, schemas.ORDER_ITEM_CHANGES),
        create_df(spark, option_changes, schemas.ORDER_OPTION_CHANGES),
    )
    full_load_dfs = create_df(spark, map(item, range(1, 6))), create_df(
        spark, map(option, [1, 3, 4, 7]), schemas.ORDER_OPTIONS
    )

    for through in (days_ago(-1), days_ago(-1), days_ago(-2)):
        orders = CurrentOrders(lake, AS_OF_DATE)
        orders.start(*full_load_dfs)
        orders.catch_up(*change_dfs, through)
        assert orders.last_applied() == through

    assert collect_as_dict(
        orders.read(days_ago(-1)), "order_id", "net_order_revenue"
    ) == {1: 12, 4: 6, 5: 10}
    assert collect_as_dict(
        orders.read(), "order_id", "net_order_revenue", "changed_on"
    ) == {
        1: (11, days_ago(-2)),
        3: (31, days_ago(-2)),
        4: (6, days_ago(-1)),
        5: (10, AS_OF_DATE),
        6: (16, days_ago(-2)),
        7: (11, days_ago(-2)),
    }


def test_last_order_date_excludes_cancelled_orders(lake):
    last_order_dates = {
        "ahead": days_ago(-2),
        "late": AS_OF_DATE,
        None: AS_OF_DATE,
        "twice": AS_OF_DATE,
    }
    items = [
        item(n, user=user, at=day)
        for n, (user, day) in enumerate(last_order_dates.items())
    ]
    cancellations = as_change_records(
        1, *(item(row["order_id"], None) for row in items)
    )
    items += [
        item(10 + n, user=user, at=days_ago(200))
        for n, user in enumerate(last_order_dates)
    ] + [item(20, user="twice")]

    roll_snapshots_forward(
        build_current_orders(lake, items, cancellations, through=days_ago(-2)), lake
    )

    expected = dict.fromkeys(last_order_dates, days_ago(200)) | {"twice": AS_OF_DATE}
    assert (
        collect_as_dict(
            lake.read(CUSTOMER_SNAPSHOT, days_ago(-2)), "user_id", "last_order_date"
        )
        == expected
    )


def test_restated_snapshot_is_preserved_but_not_rolled_forward(spark, lake):
    late_item = item(2, at=days_ago(5))
    lake.write(
        CUSTOMER_SNAPSHOT,
        AS_OF_DATE,
        build_customer_snapshot(
            create_orders_df(spark, [item(1), late_item]), AS_OF_DATE
        ),
    )

    roll_snapshots_forward(
        build_current_orders(
            lake, [item(1)], as_change_records(1, late_item), through=days_ago(-2)
        ),
        lake,
    )

    assert collect_as_dict(
        lake.read(CUSTOMER_SNAPSHOT), "as_of_date", "orders_to_date"
    ) == {AS_OF_DATE: 2, days_ago(-1): 2, days_ago(-2): 2}
    assert collect_as_dict(
        lake.read(ROLL_FORWARD_LOG), "as_of_date", "from_previous_day"
    ) == {days_ago(-1): False, days_ago(-2): True}


def test_incremental_curate_overwrites_stale_snapshot(spark, lake):
    lake.write(
        CUSTOMER_SNAPSHOT,
        days_ago(-1),
        build_customer_snapshot(
            create_orders_df(spark, [item(9, user="other")]), days_ago(-1)
        ),
    )
    curate_current(
        build_current_orders(
            lake, [item(1)], as_change_records(1, item(2)), through=days_ago(-1)
        ),
        lake,
    )
    assert collect_as_dict(
        lake.read(CUSTOMER_SNAPSHOT, days_ago(-1)), "user_id", "orders_to_date"
    ) == {"u": 2}
    require_checks_passed(audit_curated(lake, days_ago(-1)))


def test_segment_history_merges_intervals_idempotently_and_rejects_date_gaps(
    spark, lake
):
    segments_by_user = {"steady": "AAA", None: "ABA", "newcomer": "  B"}
    rows = [
        {"user_id": user, "segment": segment, "as_of_date": days_ago(2 - index)}
        for user, segments in segments_by_user.items()
        for index, segment in enumerate(segments)
        if segment != " "
    ]
    daily_rfm_df = create_df(spark, rows, schemas.CUSTOMER_RFM)
    history = SegmentHistory(lake)
    history.start(daily_rfm_df, through=days_ago(2))
    with pytest.raises(ValueError, match="needs 2026-03-12"):
        history.merge_day(daily_rfm_df, AS_OF_DATE)
    for day in (days_ago(1), AS_OF_DATE, AS_OF_DATE):
        history.merge_day(daily_rfm_df, day)

    assert sorted(collect_as_multiset(history.read()).elements(), key=str) == [
        ("newcomer", AS_OF_DATE, None, "B", None),
        ("steady", days_ago(2), None, "A", None),
        (None, days_ago(2), days_ago(2), "A", None),
        (None, days_ago(1), days_ago(1), "B", "A"),
        (None, AS_OF_DATE, None, "A", "B"),
    ]
