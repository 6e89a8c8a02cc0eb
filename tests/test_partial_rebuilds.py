"""Tests that partial rebuilds recompute only changed orders and match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    days_ago,
    assert_rows_equal,
    get_file_metadata,
    create_df,
    item,
    collect_as_dict,
    option,
    get_scanned_paths,
    as_change_records,
    write_source,
)
from tillbook import schemas
from tillbook.operators import buckets, sparse
from tillbook.operators.orders import order_fact
from tillbook.plans.curate import curate, read_raw_orders
from tillbook.plans.erasure import PII_COLUMNS, erase_inactive_customers
from tillbook.queries.runs import restate_curated_date
from tillbook.sources.folder import ITEMS, OPTIONS, ORDER_TABLES, FolderSource
from tillbook.sources.lake import (
    CURATE_LOG,
    CUSTOMER_SNAPSHOT,
    ORDER_FACT,
    Lake,
    raw_dataset,
)


@pytest.fixture
def export(spark, tmp_path):
    """Return a source with a price update, a cancellation, new options and late-arriving items. Orders 1 and 2 never change."""
    unchanged_items = [
        item(1),
        item(1),
        item(2, user=None, at=None, price=None),
        item(None),
    ]
    folder = write_source(
        tmp_path / "source",
        order_items=[*unchanged_items, item(3), item(4, restaurant="closed"), item(5)],
        order_item_options=[option(1), option(3), option(5), option(6), option(None)],
        order_items_delta=as_change_records(0, item(3, price="99"))
        + as_change_records(1, item(4, None), item(None))
        + as_change_records(2, item(6), item(6)),
        order_item_options_delta=as_change_records(1, option(5, price="-2")),
    )
    return FolderSource(spark, folder)


@pytest.fixture
def built(monkeypatch):
    """Record the IDs of orders built from raw rows, one set per `order_fact` call."""
    order_id_sets = []

    def order_fact_spy(*args):
        orders_df = order_fact(*args)
        order_id_sets.append({row.order_id for row in orders_df.collect()})
        return orders_df

    monkeypatch.setattr("tillbook.plans.curate.order_fact", order_fact_spy)
    return order_id_sets


def read_order_changes(source):
    return {table: source.changes(table) for table in ORDER_TABLES}


def assert_matches_full_rebuild(lake, as_of, extract_date):
    expected_df = order_fact(*read_raw_orders(lake, extract_date), as_of)
    assert_rows_equal(
        lake.read(ORDER_FACT, as_of),
        schemas.conform_to_schema(expected_df, ORDER_FACT.schema, ORDER_FACT.name),
    )


def test_filter_false_positives_do_not_drop_or_duplicate_orders(
    spark, lake, tmp_path, monkeypatch, built
):
    monkeypatch.setattr(sparse, "SLOTS", 1)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)
    rows_by_table = {
        "order_items": map(item, range(200)),
        "order_item_options": map(option, range(200)),
    }
    source = FolderSource(spark, write_source(tmp_path / "source", **rows_by_table))
    lake.write(
        ORDER_FACT,
        AS_OF_DATE,
        order_fact(source.items, source.options.filter("order_id >= 20"), AS_OF_DATE),
    )
    lake.write(
        raw_dataset(ITEMS),
        AS_OF_DATE,
        source.items.withColumn("order_id", F.col("order_id").cast("decimal(20, 0)")),
    )
    lake.write(raw_dataset(OPTIONS), AS_OF_DATE, source.options)

    curate(lake, AS_OF_DATE, changed_orders=spark.range(20).toDF("order_id"))

    assert set(range(20)) < built[0] < set(range(200))
    assert_matches_full_rebuild(lake, AS_OF_DATE, AS_OF_DATE)


def test_erasure_redacts_extract_in_one_join_and_preserves_other_data(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sparse, "SLOTS", 1)
    # The loyalty card and item note are synthetic test data.
    pii_fields = {"loyalty_card": "007", "item_note": "no onions"}
    inactive_rows = [
        item(order_id, user=f"gone{order_id}", at=days_ago(400), **pii_fields)
        for order_id in range(20)
    ]
    inactive_rows += [
        inactive_rows[0],
        inactive_rows[1] | {"order_id": None},
        inactive_rows[2] | {"lineitem_id": None},
    ]
    active_users = [None, "", "GONE1", "gone1 ", *map(str, range(50))]
    active_rows = [
        item(order_id, user=user, **pii_fields)
        for order_id, user in enumerate(active_users, 100)
    ] * 2
    lake.write(
        raw_dataset(ITEMS), AS_OF_DATE, create_df(spark, inactive_rows + active_rows)
    )
    lake.write(raw_dataset(ITEMS), days_ago(1), create_df(spark, inactive_rows[-2:]))
    lake.write(raw_dataset(ITEMS), days_ago(2), create_df(spark, active_rows))
    lake.write(
        raw_dataset(OPTIONS),
        AS_OF_DATE,
        create_df(spark, [option(0), option(100)], schemas.ORDER_OPTIONS),
    )
    curate(lake, AS_OF_DATE)
    snapshot_df = lake.read(CUSTOMER_SNAPSHOT, AS_OF_DATE)
    lake.write(CUSTOMER_SNAPSHOT, AS_OF_DATE, snapshot_df.union(snapshot_df))
    unaffected_files = get_file_metadata(
        lake, raw_dataset(ITEMS).partition(days_ago(2))
    )
    scanned_paths = []

    def track_scans(cls, method_name):
        def spy(*args, original_method=getattr(cls, method_name)):
            scanned_paths.extend(get_scanned_paths(args[-1]))
            return original_method(*args)

        monkeypatch.setattr(cls, method_name, spy)

    track_scans(Lake, "write")
    track_scans(type(snapshot_df), "isEmpty")
    erased_count = erase_inactive_customers(lake, 365)

    # Expect one scan for each branch of the Bloom filter and one to rebuild the changed orders.
    assert (
        scanned_paths.count(
            lake.path(raw_dataset(ITEMS).partition(AS_OF_DATE)).rstrip("/")
        )
        == 3
    )
    assert erased_count == 20
    redacted_rows = [row | dict.fromkeys(PII_COLUMNS) for row in inactive_rows]
    assert_rows_equal(
        lake.read(raw_dataset(ITEMS), AS_OF_DATE),
        create_df(spark, redacted_rows + active_rows),
    )
    assert_rows_equal(
        lake.read(raw_dataset(ITEMS), days_ago(1)), create_df(spark, redacted_rows[-2:])
    )
    assert (
        get_file_metadata(lake, raw_dataset(ITEMS).partition(days_ago(2)))
        == unaffected_files
    )
    assert_matches_full_rebuild(lake, AS_OF_DATE, AS_OF_DATE)


def test_restatement_rebuilds_only_changed_orders_and_drops_cancelled_orders(
    spark, export, lake, built
):
    locations_df = restate_curated_date(spark, export.folder, root=lake.root)

    assert built == [{1, 2, 3, 4, 5}, {3, 5, 6}]
    assert_matches_full_rebuild(lake, AS_OF_DATE, days_ago(-7))
    assert_matches_full_rebuild(lake, days_ago(1), AS_OF_DATE)
    assert collect_as_dict(
        locations_df, "restaurant_id", "as_of_date", "revenue_to_date"
    ) == {"r": (AS_OF_DATE, 150)}
    assert lake.read(CURATE_LOG, AS_OF_DATE).first().extract_date == days_ago(-7)
