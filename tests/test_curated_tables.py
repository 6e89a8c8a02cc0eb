"""Test the business rules of the snapshot, RFM and restaurant tables and their reports."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    CALENDAR_SCHEMA,
    AS_OF_DATE,
    days_ago,
    assert_rows_equal,
    calendar,
    create_df,
    item,
    collect_as_dict,
    option,
    create_orders_df,
    collect_as_multiset,
)
from tillbook.operators import reports, rfm
from tillbook.operators.locations import (
    compute_location_history,
    compute_location_performance,
)
from tillbook.operators.snapshots import (
    build_customer_snapshot,
    build_customer_snapshots,
)
from tillbook.queries.inputs import load_orders
from tillbook.schemas import CUSTOMER_RFM
from tillbook.session import session_settings
from tillbook.sources.scratch import materialize


def test_rolling_window_bounds_are_inclusive(spark):
    ages = [-1, 0, 30, 31, 60, 61, 90, 91]
    row = build_customer_snapshot(
        create_orders_df(spark, [item(age, at=days_ago(age)) for age in ages]),
        AS_OF_DATE,
    ).first()
    assert (
        row.orders_last_30d,
        row.orders_last_60d,
        row.orders_last_90d,
        row.orders_to_date,
    ) == (2, 4, 6, 7)
    assert (
        row.spend_last_30d,
        row.spend_last_60d,
        row.spend_last_90d,
        row.ltv_to_date,
    ) == (20, 40, 60, 70)


def test_guests_have_ltv_but_zero_rolling_metrics(spark):
    snapshot_df = build_customer_snapshot(
        create_orders_df(spark, [item(1, user=None, at=days_ago(2), loyal=True)]),
        AS_OF_DATE,
    )
    assert collect_as_multiset(snapshot_df) == {
        (None, 10, 1, days_ago(2), 1, 2, 0, 0, 0, 0, 0, 0, 1, AS_OF_DATE): 1
    }


def test_rolling_windows_are_configurable(spark):
    snapshot_df = build_customer_snapshot(
        create_orders_df(spark, [item(1, at=days_ago(7)), item(2, at=days_ago(8))]),
        AS_OF_DATE,
        windows=[7],
    )
    assert collect_as_multiset(snapshot_df, "spend_last_7d", "orders_last_7d") == {
        (10, 1): 1
    }


def test_undated_and_future_orders_count_only_in_kpi_summary(spark):
    orders_df = create_orders_df(
        spark,
        [
            item(1),
            item(2, user="ahead", at=days_ago(-1)),
            item(3, user="undated", at="n/a"),
        ],
    )
    assert collect_as_multiset(
        reports.kpi_summary(
            orders_df.withColumn("as_of_date", F.lit(AS_OF_DATE)), AS_OF_DATE
        )
    ) == {(3, 30, 10): 1}
    assert collect_as_dict(
        build_customer_snapshot(orders_df, AS_OF_DATE), "user_id", "ltv_to_date"
    ) == {"u": 10}
    assert collect_as_dict(
        compute_location_performance(orders_df, AS_OF_DATE),
        "restaurant_id",
        "revenue_to_date",
    ) == {"r": 10}


def test_loyalty_share_ignores_null_flags(spark):
    items = [
        item(1, loyal=True),
        item(2),
        item(3, loyal=None),
        item(4, restaurant=None, loyal=None),
    ]
    performance_df = compute_location_performance(
        create_orders_df(spark, items, [option(1, price="-3")]), AS_OF_DATE
    )
    assert collect_as_multiset(performance_df) == {
        ("r", 27, 3, 9, 0.5, 1, AS_OF_DATE): 1,
        (None, 10, 1, 10, None, 0, AS_OF_DATE): 1,
    }


def test_multi_date_snapshots_match_single_date_snapshots(spark, messy):
    orders_df = materialize(load_orders(spark, messy))
    dates = [
        days_ago(20_000),
        days_ago(181),
        days_ago(91),
        days_ago(90),
        days_ago(1),
        AS_OF_DATE,
        days_ago(-2),
    ]
    expected_df = reduce(
        DataFrame.union, (build_customer_snapshot(orders_df, day) for day in dates)
    )
    assert_rows_equal(
        build_customer_snapshots(orders_df, dates + dates[:1]), expected_df
    )


def test_location_history_forward_fills_days_without_orders(spark):
    orders_df = create_orders_df(
        spark,
        [item(1, at="2000-01-01", loyal=None), item(2, at=days_ago(1), loyal=True)],
    )
    history_df = compute_location_history(
        orders_df,
        create_df(spark, calendar(days_ago(2), days_ago(-5)), CALENDAR_SCHEMA),
        AS_OF_DATE,
    )
    assert collect_as_dict(
        history_df, "as_of_date", "orders_to_date", "loyalty_order_share"
    ) == {
        days_ago(2): (1, None),
        days_ago(1): (2, 1),
        AS_OF_DATE: (2, 1),
    }


@pytest.mark.parametrize("rank_error", [rfm.EXACT, rfm.DAILY_RANK_ERROR])
def test_five_distinct_customers_fall_in_separate_quintiles(spark, rank_error):
    items = [
        item(10 * n + k, user=f"u{n}", at=days_ago(10 - n))
        for n in range(1, 6)
        for k in range(n)
    ]
    rfm_df = rfm.build_customer_rfm(
        build_customer_snapshot(create_orders_df(spark, items), AS_OF_DATE), rank_error
    )
    assert collect_as_dict(rfm_df, "user_id", "r_score", "f_score", "m_score") == {
        f"u{n}": (n, n, n) for n in range(1, 6)
    }


def test_tied_customers_get_same_score(spark):
    items = [item(n, user=f"u{n}", at=days_ago(200)) for n in range(9)] + [
        item(9, user="active")
    ]
    rfm_df = rfm.build_customer_rfm(
        build_customer_snapshot(create_orders_df(spark, items), AS_OF_DATE)
    )
    assert collect_as_multiset(rfm_df, "r_score", "f_score", "m_score") == {
        (5, 1, 1): 9,
        (5, 5, 5): 1,
    }


def test_assigns_first_matching_segment(spark):
    expected = [
        (5, 5, 5, "VIP"),
        (4, 4, 4, "VIP"),
        (4, 4, 3, "Regular"),
        (2, 2, 5, "Churn_Risk"),
        (2, 3, 1, "Regular"),
        (4, 2, 1, "New_or_Returning"),
        (3, 1, 1, "Regular"),
    ]
    scores_df = spark.createDataFrame(
        [row[:3] for row in expected], "r_score int, f_score int, m_score int"
    )
    assert set(
        collect_as_multiset(scores_df.withColumn("segment", rfm.segment()))
    ) == set(expected)


def test_rejects_out_of_range_rank_error(spark):
    with pytest.raises(ValueError, match="rank_error"):
        rfm.compute_cutoffs(spark.range(1), rank_error=-0.1)


def test_exact_scores_do_not_depend_on_partitioning(spark, messy):
    results = []
    for num_partitions in ("1", "37"):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, shuffle_conf):
            results.append(
                collect_as_multiset(
                    rfm.build_customer_rfm(
                        build_customer_snapshot(load_orders(spark, messy), AS_OF_DATE)
                    )
                )
            )
    assert results[0] == results[1]


def test_churn_risk_list_breaks_ties_by_id_and_ignores_other_dates(spark):
    users = [None, *(f"u{number:02}" for number in reversed(range(60)))]
    rows = [
        {
            "user_id": user,
            "recency_days": 99,
            "segment": "Churn_Risk",
            "as_of_date": AS_OF_DATE,
        }
        for user in users
    ]
    rows += [
        {
            "user_id": "earlier",
            "recency_days": 500,
            "segment": "Churn_Risk",
            "as_of_date": days_ago(1),
        },
        {
            "user_id": "regular",
            "recency_days": 500,
            "segment": "Regular",
            "as_of_date": AS_OF_DATE,
        },
    ]
    rfm_df = create_df(spark, rows, CUSTOMER_RFM)
    assert [
        row.user_id for row in reports.churn_risk_list(rfm_df, AS_OF_DATE).collect()
    ] == sorted(users[1:])[:50]
    assert (
        reports.churn_risk_list(rfm_df, AS_OF_DATE, length=61).collect()[-1].user_id
        is None
    )
    assert reports.segment_distribution(rfm_df, AS_OF_DATE).collect() == [
        ("Churn_Risk", 61),
        ("Regular", 1),
    ]
    assert reports.count_rows_by_partition(rfm_df).collect() == [
        (AS_OF_DATE, 62),
        (days_ago(1), 1),
    ]
