"""Tests for cleaning items and options and aggregating them into orders."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    days_ago,
    create_df,
    item,
    collect_as_dict,
    option,
    create_orders_df,
)
from tillbook import schemas
from tillbook.functions import money
from tillbook.operators.cleaning import clean_items, clean_options
from tillbook.operators.orders import order_fact
from tillbook.session import session_settings

VALID_TIMESTAMPS = {
    "2025-03-29T11:24:50.813Z": "2025-03-29 11:24:50.813",
    "  2025-03-29T11:24:50Z ": "2025-03-29 11:24:50",
    "2025-03-29 23:30:00": "2025-03-29 23:30:00",
    "2025-03-09 02:30:00": "2025-03-09 02:30:00",
    "2025-03-29 23:59:59.9999999": "2025-03-29 23:59:59.999999",
    "2025-03-29T21:00:00.5-05:00": "2025-03-30 02:00:00.500",
    "2025-03-29T01:00:00+05:30": "2025-03-28 19:30:00",
    "2024-02-29": "2024-02-29 00:00:00",
    "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59.500",
}
# Synthetic examples of malformed timestamps.
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "today",
    "2025",
    "11:24:50",
    "0000-00-00 00:00:00",
    "0000-01-01",
    "2025-02-30T10:00:00Z",
    "2025-03-29T25:00:00Z",
    "2025-03-29 lunch",
    "03/29/2025 11:24",
    "2025/03/29",
]


def create_order_fact_df(spark, items, options=()):
    return order_fact(
        create_df(spark, items),
        create_df(spark, options, schemas.ORDER_OPTIONS),
        AS_OF_DATE,
    )


@pytest.mark.parametrize(
    "zone, ansi",
    [("UTC", "true"), ("America/New_York", "true"), ("Asia/Tokyo", "false")],
)
def test_timestamps_are_parsed_as_utc_regardless_of_session_config(spark, zone, ansi):
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        cleaned_table = clean_items(
            create_df(
                spark,
                [item(1, at=text) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
            )
        ).toArrow()
    actual = {
        row["creation_time_utc"]: (row["creation_ts"], row["order_date"])
        for row in cleaned_table.to_pylist()
    }
    expected_timestamps = {
        text: datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)
        for text, ts in VALID_TIMESTAMPS.items()
    }
    assert actual == {
        text: (ts, ts.date()) for text, ts in expected_timestamps.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS, (None, None))


@pytest.mark.parametrize(
    "time", ["TIMESTAMP '2025-03-29 00:30:00Z'", "TIMESTAMP_NTZ '2025-03-29 23:30:00'"]
)
def test_clean_items_accepts_timestamp_types(spark, time):
    items_df = create_df(spark, [item(1)]).withColumn("creation_time_utc", F.expr(time))
    assert clean_items(items_df).first().order_date == date(2025, 3, 29)


def test_rows_with_null_order_id_or_lineitem_id_are_dropped(spark):
    items = [item(1), item(1, None), item(None), item(2, None), item(3, "")]
    options = [option(1, None, price="-5"), option(None)]
    assert collect_as_dict(
        create_order_fact_df(spark, items, options),
        "order_id",
        "net_order_revenue",
        "has_discount",
    ) == {
        1: (10.0, 0),
        3: (10.0, 0),
    }


def test_duplicate_rows_add_to_revenue_but_not_line_item_count(spark):
    items = [item(1), item(1), item(2, price=None), item(2, "b", quantity=None)]
    assert collect_as_dict(
        create_order_fact_df(spark, items),
        "order_id",
        "gross_item_revenue",
        "lineitems_count",
    ) == {1: (20, 1), 2: (0, 2)}


def test_conflicting_line_items_resolve_independently_of_row_order(spark):
    line_items = [
        item(1, "a", user=None, restaurant="b", at="n/a", loyal=None),
        item(1, "b", user="b", restaurant="", at=days_ago(1), loyal=True),
        item(1, "c", user="B", restaurant=None, at=days_ago(2), loyal=False),
        item(2, user=None, restaurant=None, at=None, loyal=None),
    ]
    columns = ("user_id", "restaurant_id", "order_date", "order_loyalty_flag")
    for items in (line_items, line_items[::-1]):
        assert collect_as_dict(
            create_order_fact_df(spark, items), "order_id", *columns
        ) == {1: ("B", "", days_ago(2), 1), 2: (None,) * 4}


def test_negative_option_price_is_a_discount_regardless_of_quantity(spark):
    options = [
        option(1, price="-1", quantity=0),
        option(2, price="-1", quantity=None),
        option(3, price=None),
        option(4, price="1", quantity=-1),
    ]
    cleaned_df = clean_options(create_df(spark, options, schemas.ORDER_OPTIONS))
    string_revenue_df = cleaned_df.withColumn(
        "revenue", F.col("option_revenue").cast("string")
    )
    assert collect_as_dict(
        string_revenue_df, "order_id", "is_discount_option", "revenue"
    ) == {
        1: (1, "0.0"),
        2: (1, None),
        3: (0, None),
        4: (0, "-1.0"),
    }


def test_options_join_on_order_id_and_can_make_net_revenue_negative(spark):
    options = [
        option(1, "unknown", price="2.50"),
        option(2, price="-7", quantity=2),
        option(9),
    ]
    orders_df = create_orders_df(spark, [item(1), item(2), item(3)], options)
    assert collect_as_dict(
        orders_df, "order_id", "option_revenue", "discount_amount", "net_order_revenue"
    ) == {
        1: (2.5, 0, 12.5),
        2: (-14, 14, -4),
        3: (0, 0, 10),
    }


def test_max_price_times_max_quantity_does_not_overflow(spark):
    orders_df = create_orders_df(
        spark, [item(1, price="99999999.99", quantity=2**31 - 1)]
    )
    assert orders_df.first().net_order_revenue == pytest.approx(
        99999999.99 * (2**31 - 1), rel=1e-15
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_totals_match_decimal_arithmetic_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    price_quantity_pairs = [
        (Decimal(rng.randrange(-(10**9), 10**10)) / 100, rng.randrange(-3, 50))
        for _ in range(3000)
    ]
    items_df = create_df(
        spark,
        [
            item(1, price=price, quantity=quantity)
            for price, quantity in price_quantity_pairs
        ],
    )
    total = (
        clean_items(items_df.repartition(partitions))
        .agg(money.total("item_revenue"))
        .first()[0]
    )
    assert total == float(
        sum(price * quantity for price, quantity in price_quantity_pairs)
    )


def test_large_outlier_and_refund_cancel_without_precision_loss(spark):
    outlier = {"price": "99999999.99", "quantity": 2_000_000}
    refund = {**outlier, "quantity": -2_000_000}
    items = [
        item(1, **outlier),
        item(1, price="10.01"),
        item(1, **refund),
        item(2, **outlier),
        item(2, price="10.01"),
    ]
    orders_df = create_orders_df(spark, items, [option(2, **refund)])
    assert collect_as_dict(orders_df, "order_id", "net_order_revenue") == {
        1: 10.01,
        2: 10.01,
    }
