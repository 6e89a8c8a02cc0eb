"""Tests for reports on small sets of orders, with expected values calculated by hand from each report's rules."""

from datetime import date

import pytest

from tests.support import (
    AS_OF_DATE,
    days_ago,
    calendar,
    item,
    option,
    as_change_records,
    write_source,
)
from tillbook.queries.listing import QUERIES

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
NEW, RISK = "New_or_Returning", "Churn_Risk"


def make_order(user_id, at, price=10, off=0, **item_fields):
    """Build a single-line order with a discount of ``off``."""
    return {"user": user_id, "at": at, "price": str(price), **item_fields}, off


# Five customers scoring 5 down to 1 on every RFM dimension: two VIPs, one regular and two churn risks.
FIVE_CUSTOMER_ORDERS = [
    *(
        make_order(
            "best",
            days_ago(n),
            25,
            restaurant="ab"[n % 2],
            loyal=n == 1,
            item_category="Bowls",
        )
        for n in (1, 2, 3, 4)
    ),
    *(
        make_order("often", days_ago(n), 20, restaurant="b", item_category="Sides")
        for n in (10, 11, 12)
    ),
    *(
        make_order("some", days_ago(n), 15, restaurant=None, item_category="Bowls")
        for n in (20, 21)
    ),
    make_order("once", days_ago(40), 10, restaurant="a", item_category="Sides"),
    make_order("away", days_ago(100), 50, restaurant="a", item_category="Sides"),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on orders or full tables and compares selected columns to expected rows."""

    def normalize_rows(rows):
        rounded = (
            [round(v + 0.0, 9) if type(v) in (int, float) else v for v in row]
            for row in rows
        )
        return sorted(rounded, key=str)

    def assert_query_result(query_name, orders, columns, expected, **tables):
        tables.setdefault(
            "order_items",
            [item(n, **item_fields) for n, (item_fields, _) in enumerate(orders)],
        )
        discounts = [
            option(n, price=f"-{off}") for n, (_, off) in enumerate(orders) if off
        ]
        tables.setdefault("order_item_options", discounts)
        result_df = QUERIES[query_name](spark, write_source(tmp_path, **tables)).select(
            columns.split()
        )
        assert normalize_rows(result_df.collect()) == normalize_rows(expected)

    return assert_query_result


def test_discount_effectiveness_includes_undated_and_future_orders(check):
    orders = [
        make_order("u", AS_OF_DATE, 10, 12),
        make_order(None, None, 20, 5),
        make_order("u", days_ago(-5), 7),
        make_order("u", AS_OF_DATE, 0),
    ]
    check(
        "discount_effectiveness",
        orders,
        "has_discount orders revenue aov",
        [(1, 2, 13, 6.5), (0, 2, 7, 3.5)],
    )


def test_discount_on_band_boundary_falls_in_deeper_band(check):
    orders = [
        make_order("u", AS_OF_DATE, 10, off) for off in (0, 0.99, 1, 2.5, 5, 12)
    ] + [make_order("u", AS_OF_DATE, 0, 1, restaurant=None)]
    expected = [
        ("r", "none", 1, 0, 10),
        ("r", "under_10", 1, 0.99, 9.01),
        ("r", "under_25", 1, 1, 9),
        ("r", "under_50", 1, 2.5, 7.5),
        ("r", "50_or_more", 2, 17, 1.5),
        (None, "no_base", 1, 1, -1),
    ]
    check(
        "discount_depth_by_location",
        orders,
        "restaurant_id depth_band orders discount_amount aov",
        expected,
    )


def test_repeat_rate_counts_orders_one_to_thirty_days_later(check):
    orders = [
        make_order("back", days_ago(30), off=1),
        make_order("back", AS_OF_DATE, 8),
        make_order("late", days_ago(31), off=1),
        make_order("late", AS_OF_DATE),
    ]
    orders += [
        make_order("same day", days_ago(30)),
        make_order("same day", days_ago(30)),
        make_order(None, days_ago(30)),
    ]
    columns = "month_start has_discount orders followed_orders repeat_rate mean_days_to_next mean_follow_up_spend"
    check(
        "discount_repeat_rate",
        orders,
        columns,
        [(FEBRUARY, 1, 2, 1, 0.5, 30, 4), (FEBRUARY, 0, 2, 0, 0, None, 0)],
    )


def test_month_end_order_does_not_leak_into_its_prior_segment(check):
    orders = [
        make_order("u", "2026-01-31"),
        make_order("u", FEBRUARY, off=2),
        make_order(None, "2026-02-10", 5),
        make_order("u", None),
    ]
    expected = [("Unscored", 0, 1, 1, 10), (NEW, 1, 1, 1, 8), ("Guest", 0, 1, 0, 5)]
    check(
        "discount_by_prior_segment",
        orders,
        "prior_segment has_discount orders customers revenue",
        expected,
    )


def test_options_are_counted_once_for_duplicate_line_items(check):
    items = [
        item(1, item_name=" Soup"),
        item(1, item_name="tea"),
        item(2, item_name="SOUP"),
        item(3, quantity=None),
    ]
    options = [
        option(1, price="2"),
        option(2, price="-3"),
        option(2, "no such line", price="50"),
    ]
    columns = (
        "item line_count quantity item_revenue option_revenue net_revenue attach_rate"
    )
    expected = [("soup", 2, 3, 30, -1, 29, 0.5), (None, 1, 0, 0, 0, 0, 0)]
    check(
        "menu_item_revenue",
        [],
        columns,
        expected,
        order_items=items,
        order_item_options=options,
    )


def test_menu_mix_compares_segment_with_all_customers(check):
    bowls_share, sides_share = 130 / 250, 120 / 250
    expected = [
        ("VIP", "Bowls", 1, 100, 0.625, 0.625 / bowls_share),
        ("VIP", "Sides", 1, 60, 0.375, 0.375 / sides_share),
        ("Regular", "Bowls", 1, 30, 1, 1 / bowls_share),
        (RISK, "Sides", 2, 60, 1, 1 / sides_share),
    ]
    check(
        "segment_menu_mix",
        FIVE_CUSTOMER_ORDERS,
        "segment item_category customers item_revenue revenue_share affinity",
        expected,
    )


def test_segment_transitions_score_each_date_against_its_own_population(check):
    expected = [
        ("Unscored", "VIP", 2, 2 / 3, 160),
        ("Unscored", "Regular", 1, 1 / 3, 30),
        (NEW, RISK, 1, 1, 0),
        ("Regular", RISK, 1, 1, -50),
    ]
    check(
        "segment_transitions",
        FIVE_CUSTOMER_ORDERS,
        "from_segment to_segment customers share_of_from monetary_change",
        expected,
    )


def test_segment_outcomes_cover_ninety_days_after_scoring(check):
    orders = [
        make_order(user_id, days_ago(90)) for user_id in ("back", "not back", None)
    ] + [make_order("long gone", days_ago(200))]
    orders += [
        make_order("back", days_ago(89), 7),
        make_order("back", AS_OF_DATE, 5),
        make_order("not back", days_ago(-1), 99),
    ]
    columns = "segment customers returned return_rate revenue revenue_per_customer"
    # Guests count toward the RFM cutoffs with zero recent orders, so a single order gets a frequency score of 3.
    check(
        "segment_outcomes",
        orders,
        columns,
        [("Regular", 2, 1, 0.5, 12, 6), (RISK, 1, 0, 0, 0, 0)],
    )


def test_future_value_includes_inactive_month_and_excludes_partial_month(check):
    orders = [
        make_order("u", "2025-12-05"),
        make_order("u", "2026-01-31", 30),
        make_order("u", MARCH, 99),
    ]
    expected = [(NEW, months, 2, 15 * months) for months in range(1, 13)]
    check(
        "segment_future_value",
        orders,
        "segment months_ahead observations expected_revenue",
        expected,
    )


def test_rfm_cell_profile_separates_ltv_from_recent_spend(check):
    columns = "r_score f_score m_score segment customers mean_recency_days orders_90d spend_90d ltv loyalty_share"
    expected = [
        (5, 5, 5, "VIP", 1, 1, 4, 100, 100, 1),
        (4, 4, 4, "VIP", 1, 10, 3, 60, 60, 0),
        (3, 3, 3, "Regular", 1, 20, 2, 30, 30, 0),
        (2, 2, 2, RISK, 1, 40, 1, 10, 10, 0),
        (1, 1, 1, RISK, 1, 100, 0, 0, 50, 0),
    ]
    check("rfm_cell_profile", FIVE_CUSTOMER_ORDERS, columns, expected)


def test_same_day_orders_sort_by_id_and_share_trailing_spend(check):
    orders = [
        make_order("u", AS_OF_DATE, 4),
        make_order("u", days_ago(91), 1),
        make_order("u", days_ago(90), 2),
        make_order("u", AS_OF_DATE, 8),
        make_order(None, AS_OF_DATE),
    ]
    expected = [
        (1, 1, 1, None, 1),
        (2, 2, 3, 1, 3),
        (0, 3, 7, 90, 14),
        (3, 4, 15, 0, 14),
    ]
    columns = "order_id order_number ltv_after_order days_since_previous spend_last_90d"
    check("customer_ltv_history", orders, columns, expected)


def test_cohort_retention_skips_months_without_orders(check):
    orders = [
        make_order("a", "2025-12-31"),
        make_order("b", DECEMBER, 20),
        make_order("a", FEBRUARY, 6),
        make_order(None, JANUARY),
    ]
    columns = "cohort_month months_since cohort_size active_customers retention revenue ltv_per_customer"
    check(
        "cohort_retention_ltv",
        orders,
        columns,
        [(DECEMBER, 0, 2, 2, 1, 30, 15), (DECEMBER, 2, 2, 1, 0.5, 6, 18)],
    )


def test_customers_count_as_lapsed_for_one_month_and_can_reactivate(check):
    orders = [
        make_order("a", DECEMBER),
        make_order("a", "2026-01-31"),
        make_order("b", DECEMBER),
        make_order("b", MARCH),
        make_order(None, MARCH),
    ]
    columns = "month_start new_customers retained_customers reactivated_customers lapsed_customers active_customers"
    expected = [
        (DECEMBER, 2, 0, 0, 0, 2),
        (JANUARY, 0, 1, 0, 1, 1),
        (FEBRUARY, 0, 0, 0, 1, 0),
        (MARCH, 0, 0, 1, 0, 1),
    ]
    check("customer_lifecycle_monthly", orders, columns, expected)


def test_censored_customers_leave_risk_set_without_lowering_survival(check):
    order_ages = {"a": (9, 9, 7), "b": (2, -1), "c": (6, 1), "d": (8,)}
    orders = [
        make_order(user_id, days_ago(age))
        for user_id in order_ages
        for age in order_ages[user_id]
    ] + [make_order("e", AS_OF_DATE, off=1), make_order("e", AS_OF_DATE)]
    expected = [
        (0, 2, 4, 1, 1, 0.75),
        (0, 5, 2, 1, 0, 0.375),
        (0, 8, 1, 0, 1, 0.375),
        (1, 0, 1, 0, 1, 1),
    ]
    columns = "first_day_discount duration_days at_risk returned censored survival"
    check("second_order_survival", orders, columns, expected)


def test_loyalty_comparison_includes_negative_ltv_and_excludes_guests(check):
    orders = [
        make_order("a", days_ago(90), loyal=True),
        make_order("a", days_ago(200), 20),
        make_order("b", days_ago(91), -4, loyal=True),
    ]
    orders += [
        make_order("c", AS_OF_DATE, 5, loyal=None),
        make_order(None, AS_OF_DATE, loyal=True),
    ]
    columns = "loyalty_flag customers orders revenue mean_ltv median_ltv aov repeat_share active_share"
    check(
        "loyalty_comparison",
        orders,
        columns,
        [(1, 2, 3, 26, 13, 13, 26 / 3, 0.5, 0.5), (0, 1, 1, 5, 5, 5, 5, 0, 1)],
    )


def test_loyalty_before_after_excludes_enrollment_date(check):
    spend_by_age = {181: 1, 180: 2, 90: 4, 89: 8, 0: 16}
    orders = [
        make_order("u", days_ago(age), price, loyal=age <= 90)
        for age, price in spend_by_age.items()
    ]
    orders += [
        make_order("born member", days_ago(100), loyal=True),
        make_order("late", days_ago(95)),
        make_order("late", days_ago(89), loyal=True),
    ]
    columns = "join_month customers orders_before spend_before orders_after spend_after"
    check("loyalty_before_after", orders, columns, [(DECEMBER, 1, 1, 2, 2, 24)])


def test_stale_id_variant_of_active_customer_is_false_churn_risk(check):
    orders = [*FIVE_CUSTOMER_ORDERS[:-1], make_order("BEST ", days_ago(100), 50)]
    columns = (
        "account spellings main_user_id orders ltv ltv_elsewhere false_churn_risks"
    )
    check("split_account_audit", orders, columns, [("best", 2, "best", 5, 150, 50, 1)])


def test_rollup_week_spans_year_boundary_and_chain_total_counts_distinct_customers(
    check,
):
    year_end = date(2025, 12, 31)
    week_start = date(2025, 12, 29)
    single_order_periods = {
        ("r", 9): (year_end, DECEMBER, date(2025, 1, 1)),
        (None, 4): (JANUARY,) * 3,
    }
    expected = [
        ("week", week_start, False, "r", 1, 1, 9),
        ("week", week_start, False, None, 1, 1, 4),
    ]
    expected += [("week", week_start, True, None, 2, 1, 13)]
    for (restaurant_id, net_revenue), period_starts in single_order_periods.items():
        for grain, start in zip(("day", "month", "year"), period_starts):
            expected += [
                (grain, start, False, restaurant_id, 1, 1, net_revenue),
                (grain, start, True, None, 1, 1, net_revenue),
            ]
    orders = [
        make_order("u", year_end, off=1),
        make_order("u", JANUARY, 4, restaurant=None),
        make_order("u", None),
    ]
    columns = (
        "grain period_start whole_chain restaurant_id orders customers net_revenue"
    )
    check("sales_period_rollup", orders, columns, expected)


def test_holiday_baseline_excludes_other_holidays_and_includes_zero_sales_days(check):
    orders = [
        make_order("u", AS_OF_DATE, 30),
        make_order("u", days_ago(7), 12),
        make_order("u", days_ago(21), 18),
        make_order("u", days_ago(28), 500),
    ]
    orders += [make_order("u", AS_OF_DATE, 5, restaurant=None)]
    date_dim = calendar(
        days_ago(28), AS_OF_DATE, {AS_OF_DATE: "Feast", days_ago(28): "Fair"}
    )
    columns = (
        "holiday_name restaurant_id orders revenue baseline_days baseline_revenue lift"
    )
    expected = [("Feast", "r", 1, 30, 3, 10, 3), ("Feast", None, 1, 5, 3, 0, None)]
    expected += [("Fair", "r", 1, 500, 0, None, None)]
    check("holiday_sales_lift", orders, columns, expected, date_dim=date_dim)


def test_tied_restaurants_share_rank_and_previous_rank_is_null_after_gap(check):
    sales = [
        ("a", JANUARY, 20),
        ("b", JANUARY, 20),
        ("c", JANUARY, 10),
        ("c", FEBRUARY, 0),
        ("a", MARCH, 5),
    ]
    expected = [
        ("a", JANUARY, 1, 0.4, None, None),
        ("b", JANUARY, 1, 0.4, None, None),
        ("c", JANUARY, 3, 0.2, None, None),
        ("c", FEBRUARY, 1, None, 3, -10),
        ("a", MARCH, 1, 1, None, None),
    ]
    columns = "restaurant_id month_start revenue_rank revenue_share previous_rank revenue_change"
    check(
        "location_monthly_rank",
        [
            make_order("u", day, price, restaurant=restaurant_id)
            for restaurant_id, day, price in sales
        ],
        columns,
        expected,
    )


def test_top_customers_break_ties_by_id_and_keep_chain_wide_segment(check):
    expected = [
        ("a", 1, "away", 50, 1, days_ago(100), RISK),
        ("a", 2, "best", 50, 2, days_ago(2), "VIP"),
        ("a", 3, "once", 10, 1, days_ago(40), RISK),
        ("b", 1, "often", 60, 3, days_ago(10), "VIP"),
        ("b", 2, "best", 50, 2, days_ago(1), "VIP"),
    ]
    columns = (
        "restaurant_id customer_rank user_id revenue orders last_order_date segment"
    )
    check("location_top_customers", FIVE_CUSTOMER_ORDERS, columns, expected)


def test_ltv_is_attributed_to_home_restaurant_with_ties_broken_by_lowest_id(check):
    columns = "restaurant_id customers vip churn_risk new_or_returning regular ltv ltv_at_risk"
    check(
        "location_segment_mix",
        FIVE_CUSTOMER_ORDERS,
        columns,
        [("a", 3, 1, 2, 0, 0, 160, 60), ("b", 1, 1, 0, 0, 0, 60, 0)],
    )


def test_cross_visits_count_each_order_at_known_restaurant_once(check):
    columns = "home_restaurant_id visited_restaurant_id customers orders revenue customer_share"
    expected = [
        ("a", "a", 3, 4, 110, 1),
        ("a", "b", 1, 2, 50, 1 / 3),
        ("b", "b", 1, 3, 60, 1),
    ]
    check("location_cross_visits", FIVE_CUSTOMER_ORDERS, columns, expected)


def test_feed_gap_requires_three_days_and_zero_revenue_order_ends_it(check):
    orders = [
        make_order("u", days_ago(900)),
        make_order("u", days_ago(10)),
        make_order("u", days_ago(7)),
        make_order("u", days_ago(3), 0),
        make_order("u", days_ago(-1)),
    ]
    expected = [
        (days_ago(6), days_ago(4), 3, False),
        (days_ago(2), AS_OF_DATE, 3, True),
    ]
    date_dim = calendar(days_ago(20), days_ago(-5))
    check(
        "location_feed_gaps",
        orders,
        "gap_start gap_end gap_days ongoing",
        expected,
        date_dim=date_dim,
    )


def test_column_profile_compares_strings_exactly_and_counts_code_points(
    spark, tmp_path
):
    items = [
        item(None, user=user_id)
        for user_id in (None, "", "  ", "\t", "a", "a", "A", "🍔🍔🍔")
    ]
    profile_df = QUERIES["raw_column_profile"](
        spark, write_source(tmp_path, order_items=items)
    )
    metric_columns = (
        "row_count",
        "null_count",
        "distinct_count",
        "blank_count",
        "max_length",
    )
    actual = {
        (row.table_name, row.column_name): [row[name] for name in metric_columns]
        for row in profile_df.collect()
    }
    assert actual["order_items", "user_id"] == [8, 1, 6, 2, 3]
    assert actual["order_items", "order_id"] == [8, 8, 0, 0, None]
    assert actual["order_item_options", "option_name"] == [0, 0, 0, 0, None]


def test_reconciliation_classifies_each_row_once_using_order_date(check):
    items = [
        item(1),
        item(1, "b", at=days_ago(-9)),
        item(1, None),
        item(2, at="n/a", price=None),
        item(3, at=days_ago(-1)),
    ]
    expected = [
        ("order_items", "reported", 2, 20),
        ("order_items", "missing_key", 1, 10),
        ("order_items", "undated", 1, 0),
        ("order_items", "after_as_of", 1, 10),
        ("order_item_options", "reported", 1, -2),
        ("order_item_options", "no_order", 1, 1),
    ]
    options = [option(1, "no such line", price="-2"), option(9)]
    columns = "source_table fate row_count amount"
    check(
        "revenue_reconciliation",
        [],
        columns,
        expected,
        order_items=items,
        order_item_options=options,
    )


def test_attribute_conflicts_ignore_nulls_but_count_empty_strings(check):
    items = [
        item(1),
        item(1, user=None, at=None, loyal=None),
        item(2),
        item(2),
        item(2, user="", price=None),
    ]
    items += [item(3), item(3, at=days_ago(1), loyal=True)]
    columns = "order_id user_values restaurant_values date_values loyalty_values row_count item_revenue"
    check(
        "order_attribute_conflicts",
        [],
        columns,
        [(2, 2, 1, 1, 1, 3, 20), (3, 1, 1, 2, 2, 2, 20)],
        order_items=items,
    )


def test_duplicate_excess_revenue_excludes_max_row_and_null_counts_as_version(check):
    items = [
        item(1),
        item(1),
        item(1, quantity=3),
        item(1, "A"),
        item(2, price="-5"),
        item(2, price=None),
    ]
    columns = "order_id lineitem_id row_count versions counted_revenue excess_revenue"
    expected = [(1, "a", 3, 2, 50, 20), (2, "a", 2, 2, -5, -5)]
    check(
        "repeated_line_audit",
        [],
        columns,
        expected,
        order_items=items + [item(None)] * 2,
    )


def test_order_value_on_threshold_is_not_an_outlier(check):
    orders = [
        make_order("u", None, price, restaurant=None)
        for price in (3.99, 4, 10, 11, 11, 11, 12, 18, 18.01)
    ]
    expected = [(0, None, 3.99, 10, 12, "low"), (8, None, 18.01, 10, 12, "high")]
    columns = (
        "order_id restaurant_id net_order_revenue lower_quartile upper_quartile side"
    )
    check("order_value_outliers", orders, columns, expected)


def test_order_diff_lists_changed_columns_and_omits_orders_resent_unchanged(check):
    changes = as_change_records(
        1, item(0), item(1, None), item(2, price="99")
    ) + as_change_records(8, item(0, price="99"))
    changes += as_change_records(
        7, item(2, user=None, at=days_ago(2)), item(3, price="4")
    )
    expected = [
        (1, "removed", None, AS_OF_DATE, 10, None, -10),
        (2, "changed", "order_date,user_id", days_ago(2), 10, 10, 0),
        (3, "added", None, AS_OF_DATE, None, 4, 4),
    ]
    columns = (
        "order_id change_type changed_columns order_date old_net new_net net_change"
    )
    check(
        "extract_order_diff",
        [make_order("u", AS_OF_DATE)] * 3,
        columns,
        expected,
        order_items_delta=changes,
    )


def test_campaign_lift_includes_non_purchasers_and_contaminated_holdouts(check):
    assignments = [
        ("a", False),
        ("a", False),
        ("b", True),
        ("b", False),
        ("c", True),
        ("d", True),
    ]
    campaigns = [
        {"user_id": user_id, "sent_on": days_ago(28), "held_out": held_out}
        for user_id, held_out in assignments
    ]
    campaigns += [
        {"user_id": "a", "sent_on": days_ago(age), "held_out": False}
        for age in (27, 300)
    ]
    orders = [
        make_order("a", days_ago(56), 99),
        make_order("a", days_ago(55), 2),
        make_order("a", days_ago(28), 4),
        make_order("a", AS_OF_DATE, 8),
        make_order("c", days_ago(27), 6),
    ]
    columns = "sent_on sent_customers held_out_customers lift standard_error extra_revenue prior_gap"
    expected = [
        (days_ago(28), 2, 2, 1, 5, 2, 3),
        (days_ago(300), 1, 0, None, None, None, None),
    ]
    check("campaign_lift", orders, columns, expected, discount_campaigns=campaigns)


def test_business_dates_use_local_time_and_closure_takes_precedence_over_orders(check):
    lifecycle_dates = {
        "opened_on": days_ago(4),
        "paused_from": days_ago(2),
        "paused_to": days_ago(2),
        "closed_on": days_ago(1),
    }
    restaurants = [
        {"restaurant_id": "r", "time_zone": "America/Chicago", **lifecycle_dates}
    ]
    # Daylight saving time is in effect, so midnight in Chicago is 05:00 UTC.
    orders = [
        make_order("u", "2026-03-10T04:59:59Z"),
        make_order("u", "2026-03-11T05:00:00Z", 7),
        make_order("u", None, restaurant="x"),
    ]
    daily_results = [
        ("not_yet_open", 0),
        ("trading", 10),
        ("silent", 0),
        ("paused", 7),
        ("silent", 0),
        ("closed", 0),
    ]
    expected = [
        ("r", days_ago(5 - n), *result) for n, result in enumerate(daily_results)
    ]
    expected += [("x", days_ago(n), "unlisted", 0) for n in range(6)]
    tables = {
        "restaurants": restaurants,
        "date_dim": calendar(days_ago(5), days_ago(-1)),
    }
    check(
        "location_trading_calendar",
        orders,
        "restaurant_id business_date status revenue",
        expected,
        **tables,
    )
