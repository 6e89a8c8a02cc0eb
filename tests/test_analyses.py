"""Test growth, pricing and data quality analyses on small cases with hand-computed results."""

from datetime import date
from itertools import count

import pytest

from tests.support import (
    CALENDAR_SCHEMA,
    AS_OF_DATE,
    days_ago,
    calendar,
    create_df,
    item,
    collect_as_dict,
    option,
    create_orders_df,
    as_change_records,
    collect_as_multiset,
    write_source,
)
from tillbook import schemas
from tillbook.dates import each_day
from tillbook.operators import (
    campaigns,
    discounts,
    locations,
    menu,
    retention,
    rfm,
    sales,
    tills,
)
from tillbook.queries.changes import restatement_horizon


def test_revenue_bridge_attributes_every_change(spark):
    monthly_spend = {
        "grows": {1: 10, 2: 15},
        "shrinks": {1: 10, 2: 8},
        "leaves": {1: 7},
        "arrives": {2: 3},
        "returns": {0: 1, 2: 4},
        None: {1: 20, 2: 9},
    }
    months = [date(2025, 12, 31), date(2026, 1, 1), date(2026, 2, 28)]
    ids = count()
    items = [
        item(next(ids), user=user, at=months[n], price=amount)
        for user in monthly_spend
        for n, amount in monthly_spend[user].items()
    ]
    february_row = (
        retention.compute_revenue_bridge(create_orders_df(spark, items), AS_OF_DATE)
        .filter("month_start = '2026-02-01'")
        .first()
    )
    assert february_row.asDict() == {
        "month_start": date(2026, 2, 1),
        "previous_revenue": 47,
        "from_guests": -11,
        "from_new": 3,
        "from_reactivated": 4,
        "from_lapsed": -7,
        "from_expansion": 5,
        "from_contraction": -2,
        "revenue": 39,
    }


def test_same_store_growth_excludes_new_restaurants_and_unmatched_days(spark):
    daily_revenue = {
        "old": {"2025-02-01": 1, "2025-03-13": 10, "2025-03-14": 500, "2026-03-13": 12},
        "young": {"2025-03-13": 1, "2026-03-13": 500},
    }
    ids = count()
    items = [
        item(next(ids), restaurant=name, at=day, price=amount)
        for name in daily_revenue
        for day, amount in daily_revenue[name].items()
    ]
    growth_df = sales.compute_same_store_growth(
        create_orders_df(spark, items), AS_OF_DATE
    )
    assert collect_as_dict(
        growth_df, "month_start", "restaurants", "revenue_growth"
    ) == {date(2026, 3, 1): (1, 0.2)}


def test_peak_hours_use_local_time_across_dst_transition(spark):
    times = ["2026-03-03T01:30:00Z", "2026-03-10T00:30:00Z"]
    items = [item(n, at=time) for n, time in enumerate(times)] + [
        item(0, "b", at="2026-03-03T05:00:00Z")
    ]
    peak_hours_df = sales.compute_peak_hours(
        create_df(spark, items), AS_OF_DATE, "America/New_York"
    )
    assert collect_as_multiset(
        peak_hours_df, "weekday", "hour", "orders", "gross_item_revenue"
    ) == {(1, 20, 2, 30): 1}


def test_doubled_or_halved_volume_triggers_alert_except_on_holidays(spark):
    volume_overrides = {0: 200, 1: 50, 2: 300}
    ids = count()
    items = [
        item(next(ids), at=days_ago(age))
        for age in range(35)
        for _ in range(volume_overrides.get(age, 100))
    ]
    calendar_df = create_df(
        spark,
        calendar(days_ago(40), AS_OF_DATE, {days_ago(2): "Feast"}),
        CALENDAR_SCHEMA,
    )
    scored_df = locations.detect_volume_anomalies(
        create_df(spark, items), calendar_df, AS_OF_DATE
    )
    alerts = collect_as_dict(scored_df.filter("NOT whole_chain"), "order_date", "alert")
    assert alerts == {
        AS_OF_DATE: "spike",
        days_ago(1): "slump",
        **{days_ago(age): None for age in range(3, 7)},
    }


def test_detects_duplicated_and_partial_feeds_at_low_volume(spark):
    ids, items = count(), []
    for age in range(35):
        feed = [
            item(next(ids), restaurant=f"r{n}", at=days_ago(age))
            for n in range(40)
            for _ in range(6)
        ]
        items += {0: feed * 2, 1: feed[::2], 2: feed + feed[:1]}.get(age, feed)
    scored_df = locations.detect_volume_anomalies(
        create_df(spark, items),
        create_df(spark, calendar(days_ago(40), AS_OF_DATE), CALENDAR_SCHEMA),
        AS_OF_DATE,
    )
    assert collect_as_multiset(
        scored_df.dropna(subset="alert"),
        "order_date",
        "whole_chain",
        "orders",
        "repeated_rows",
        "alert",
    ) == {
        (AS_OF_DATE, False, 6, 6, "resent"): 40,
        (AS_OF_DATE, True, 240, 240, "resent"): 1,
        (days_ago(1), True, 120, 0, "slump"): 1,
    }


def test_closure_during_month_does_not_reduce_same_store_growth(spark):
    last_open_dates = {"open": date(2026, 2, 28), "closing": date(2026, 2, 1)}
    ids = count()
    restaurant_days = [
        (name, day)
        for name in last_open_dates
        for day in each_day(date(2025, 1, 31), last_open_dates[name])
    ]
    growth_df = sales.compute_same_store_growth(
        create_orders_df(
            spark,
            [item(next(ids), restaurant=name, at=day) for name, day in restaurant_days],
        ),
        AS_OF_DATE,
    )
    assert collect_as_dict(
        growth_df, "month_start", "orders", "prior_orders", "revenue_growth"
    ) == {date(2026, 2, 1): (29, 29, 0)}


def test_price_history_ignores_outlier_in_single_sale_month(spark):
    prices = [
        ("2026-01-05", 5),
        ("2026-01-06", 5),
        ("2026-02-05", 500),
        ("2026-03-05", 5),
    ]
    items_df = create_df(
        spark,
        [
            item(n, at=day, price=price, item_name="Soup")
            for n, (day, price) in enumerate(prices)
        ],
    )
    assert collect_as_dict(
        menu.build_price_history(items_df, AS_OF_DATE),
        "price",
        "valid_from",
        "valid_to",
    ) == {5: (date(2026, 1, 1), None)}


def test_restatement_horizon_counts_original_date_of_redated_order_and_ignores_resends(
    spark, tmp_path
):
    repriced_item = item(2, at=AS_OF_DATE, price="17")
    folder = write_source(
        tmp_path,
        order_items=[
            item(1, at=days_ago(199), price="100"),
            item(2, at=AS_OF_DATE),
            item(3, at=days_ago(50)),
        ],
        order_items_delta=as_change_records(
            1, item(1, at=days_ago(-1), price="100"), repriced_item
        )
        + as_change_records(7, repriced_item, item(3, at=days_ago(50))),
    )
    missed_by_horizon = collect_as_dict(
        restatement_horizon(spark, folder),
        "horizon_days",
        "orders_missed",
        "revenue_missed",
    )
    assert missed_by_horizon == {
        0: (2, 107),
        **dict.fromkeys([1, 3, 7, 14, 30, 60, 90, 180], (1, 100)),
        365: (0, 0),
    }


def test_mistyped_price_is_flagged_as_outlier_not_price_change(spark):
    prices = {
        "2026-01-05": [5, 5],
        "2026-02-05": [5, 5, 500, 0, 0, 0],
        "2026-03-05": [6],
    }
    ids = count()
    items_df = create_df(
        spark,
        [
            item(next(ids), at=day, price=price, item_name="Soup")
            for day in prices
            for price in prices[day]
        ],
    )
    assert collect_as_dict(
        menu.build_price_history(items_df, AS_OF_DATE),
        "price",
        "valid_from",
        "valid_to",
    ) == {
        5: (date(2026, 1, 1), date(2026, 2, 28)),
        6: (date(2026, 3, 1), None),
    }
    assert collect_as_dict(
        menu.find_price_outliers(items_df), "item_price", "excess_revenue"
    ) == {500: 495}


def test_order_is_counted_under_each_applied_offer(spark):
    options = [
        option(1, price="-4", option_name="Four Off"),
        option(1, price="-6", option_name="voucher"),
        option(2, price="-4", option_name=" four off"),
        option(2, price="3", option_name="large"),
    ]
    orders_df = create_orders_df(spark, [item(1), item(2)], options)
    offers_df = discounts.compute_offer_performance(
        create_df(spark, options, schemas.ORDER_OPTIONS), orders_df
    )
    assert collect_as_dict(
        offers_df,
        "offer",
        "orders",
        "stacked_orders",
        "free_orders",
        "discount_amount",
        "net_revenue",
    ) == {
        "four off": (2, 1, 1, 8, 9),
        "voucher": (1, 1, 1, 6, 0),
    }


def test_duplicate_submissions_are_grouped_across_time_buckets_within_max_gap(spark):
    times = ["23:45:00", "23:49:00", "23:59:00", "23:59:00"]
    items = [item(n, at=f"2026-03-01T{time}Z") for n, time in enumerate(times)]
    items += [
        item(4, at="2026-03-02T00:09:00Z"),
        item(5, at="2026-03-02T00:19:00.000001Z"),
    ]
    non_duplicates = [
        {"user": "other"},
        {"restaurant": "other"},
        {"price": "10.01"},
        {"user": None},
        {"user": None},
    ]
    items += [
        item(10 + n, at="2026-03-01T23:45:00Z", **overrides)
        for n, overrides in enumerate(non_duplicates)
    ]
    items += [item(20, at="n/a"), item(21, at="n/a"), item(22), item(22)]
    duplicates_df = tills.find_duplicate_submissions(create_df(spark, items))
    assert collect_as_dict(
        duplicates_df, "lowest_order_id", "orders", "excess_revenue"
    ) == {0: (5, 40)}


def test_restaurant_with_high_adjustment_rate_scores_as_outlier(spark):
    adjustments = [
        {"quantity": 0},
        {"price": "0", "quantity": 0},
        {"price": "0"},
        {"price": "-4"},
        {"quantity": -1},
    ]
    items = [item(1, restaurant="lax", **overrides) for overrides in adjustments]
    items += [item(2, price=None), item(2, price="-1", quantity=-1), *[item(3)] * 18]
    rates_df = tills.summarize_voids_and_refunds(create_df(spark, items), AS_OF_DATE)
    counts = collect_as_dict(
        rates_df,
        "restaurant_id",
        "voided_lines",
        "free_lines",
        "refunded_lines",
        "refunded_amount",
    )
    assert counts == {"lax": (2, 1, 2, 14), "r": (0, 0, 0, 0)}
    assert collect_as_dict(rates_df, "restaurant_id", "surprise") == pytest.approx(
        {"lax": 20**0.5, "r": -(5**0.5)}
    )


def test_duplicate_extras_increase_revenue_but_not_attach_rate(spark):
    items = [
        item(1, item_name="Soup"),
        item(1, item_name="soup "),
        item(2, item_name="Soup"),
        item(3),
    ]
    options = [
        option(order_id, line_id, option_name="Bread")
        for order_id, line_id in [(1, "a"), (1, "a"), (2, "gone"), (3, "a")]
    ]
    options += [option(2, price="-1", option_name="Voucher"), option(2)]
    extras_df = menu.aggregate_extras_by_item(
        create_df(spark, items), create_df(spark, options, schemas.ORDER_OPTIONS)
    )
    assert collect_as_multiset(
        extras_df, "item", "extra", "revenue", "attach_rate"
    ) == {("soup", "bread", 2, 0.5): 1}


def test_win_back_list_includes_at_risk_repeat_customers_even_with_null_preferences(
    spark,
):
    visits = [
        ("gone", "b", "Tea"),
        ("gone", "b", "Soup"),
        ("gone", "a", "tea"),
        ("once", "a", "Tea"),
    ]
    visits += [("vague", None, None), ("active", "a", "Tea"), (None, "a", "Tea")] * 2
    items = [
        item(n, user=user, restaurant=restaurant, item_name=item_name)
        for n, (user, restaurant, item_name) in enumerate(visits)
    ]
    segments = dict.fromkeys(["gone", "once", "vague", None], "Churn_Risk") | {
        "active": "VIP"
    }
    rfm_rows = [
        {"user_id": user, "segment": segment, "as_of_date": AS_OF_DATE}
        for user, segment in segments.items()
    ]
    win_back_df = campaigns.build_win_back_list(
        create_df(spark, items),
        create_orders_df(spark, items),
        create_df(spark, rfm_rows, schemas.CUSTOMER_RFM),
        AS_OF_DATE,
    )
    assert collect_as_dict(
        win_back_df, "user_id", "ltv", "home_restaurant_id", "favourite_item"
    ) == {
        "gone": (30, "b", "tea"),
        "vague": (20, None, None),
    }


def test_cutoff_history_reports_changes_and_ties(spark):
    spend_by_date = {days_ago(30): [0, 0, 0, 1, 2], AS_OF_DATE: [0, 1, 2, 3, 4]}
    rows = [
        {
            "as_of_date": day,
            "spend_last_90d": float(amount),
            "orders_last_90d": 1,
            "days_since_last_order": 1,
        }
        for day in spend_by_date
        for amount in spend_by_date[day]
    ]
    history_df = rfm.compute_cutoff_history(
        create_df(spark, rows, schemas.CUSTOMER_SNAPSHOT)
    ).filter("measure = 'monetary_90d'")
    assert set(
        collect_as_multiset(history_df.filter("tied"), "as_of_date", "quintile")
    ) == {(days_ago(30), 2), (days_ago(30), 3)}
    assert collect_as_dict(history_df.dropna(), "quintile", "change") == {
        1: 0,
        2: 1,
        3: 2,
        4: 2,
    }
