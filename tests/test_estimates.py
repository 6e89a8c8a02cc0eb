"""Tests that approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_as_dict, run_duckdb_query
from tillbook.queries import customers, locations

RANK_ERROR = 0.01


@pytest.fixture(params=["messy", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, "the value must occur"
    assert min_rank <= math.ceil((quantile + RANK_ERROR) * len(sorted_values))
    assert max_rank >= math.floor((quantile - RANK_ERROR) * len(sorted_values))


def assert_near_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


def test_order_value_percentiles(spark, folder):
    groups = run_duckdb_query(
        folder,
        "SELECT restaurant_id, has_discount, list(net::DOUBLE) FROM $due_orders GROUP BY ALL",
    )
    values_by_group = {
        (restaurant, has_discount): sorted(net_values)
        for restaurant, has_discount, net_values in zip(*groups.to_pydict().values())
    }
    rows = locations.order_value_percentiles_approx(spark, folder).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        sorted_values = values_by_group[row.restaurant_id, row.has_discount]
        assert (row.orders, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for percentile in (25, 50, 75, 95):
            assert_near_rank(row[f"p{percentile}"], sorted_values, percentile / 100)


def test_active_customers(spark, folder):
    exact_sql = """
        SELECT date_key, count(*) FILTER (order_date = date_key) AS orders,
            count(DISTINCT user_id) FILTER (date_key - order_date <= 30) AS in_30,
            count(DISTINCT user_id) FILTER (date_key - order_date <= 60) AS in_60,
            count(DISTINCT user_id) AS in_90
        FROM date_dim LEFT JOIN $customer_orders ON order_date BETWEEN date_key - 90 AND date_key
        WHERE date_key <= DATE '2026-03-13' GROUP BY date_key
    """
    result_df = customers.active_customers_approx(spark, folder)
    estimates = collect_as_dict(result_df, *result_df.columns)
    for day, expected_order_count, *exact_counts in zip(
        *run_duckdb_query(folder, exact_sql).to_pydict().values()
    ):
        order_count, *approx_counts = estimates.pop(day)
        assert order_count == expected_order_count
        for estimate, exact_count in zip(approx_counts, exact_counts, strict=True):
            assert_near_count(estimate, exact_count)
    assert not estimates


def test_location_reach_at_every_grouping_level(spark, folder):
    exact_sql = """
        SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, count(*), count(DISTINCT user_id)
        FROM $customer_orders WHERE restaurant_id IS NOT NULL GROUP BY CUBE (restaurant_id, month_start)
    """
    estimates = {
        row[:2]: row for row in locations.location_reach_approx(spark, folder).collect()
    }
    for restaurant, month, expected_order_count, exact_count in zip(
        *run_duckdb_query(folder, exact_sql).to_pydict().values()
    ):
        row = estimates.pop((restaurant, month))
        assert row.orders == expected_order_count
        assert_near_count(row.customers, exact_count)
    assert not estimates
