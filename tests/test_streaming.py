"""Tests for streaming jobs with out-of-order rows, a restart after each file delivery, and one replayed batch."""

import random
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    AS_OF_DATE,
    TABLE_SCHEMAS,
    days_ago,
    create_arrow_table,
    assert_rows_equal,
    item,
    option,
    as_change_records,
    run_duckdb_query,
    collect_as_multiset,
    write_source,
)
from tillbook.sources.folder import ITEMS, OPTIONS, FolderSource
from tillbook.sources.streams import read_file_stream
from tillbook.streaming.customer_ltv import LiveCustomerValue
from tillbook.streaming.hourly_sales import LiveHourlySales
from tillbook.streaming.job import await_queries
from tillbook.streaming.landing import QUARANTINE, RAW, RawLanding
from tillbook.streaming.orders import LiveOrderRevenue
from tillbook.streaming.restatements import LiveRestatements
from tillbook.streaming.spells import LiveActivitySessions


class FileStreamHarness:
    """Writes rows to Parquet files and runs a streaming job over them."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.home = base_dir
        self.job_folder = base_dir / "job"
        self.deliveries = 0

    def deliver(self, start, **tables):
        self.deliveries += 1
        for name, rows in tables.items():
            (self.home / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    create_arrow_table(rows, TABLE_SCHEMAS[name]),
                    self.home / name / f"{self.deliveries}.parquet",
                )
        await_queries(
            start(
                *(
                    read_file_stream(self.spark, self.home / name, TABLE_SCHEMAS[name])
                    for name in tables
                )
            )
        )

    def crash(self):
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        for commits_dir in self.job_folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def scramble(self, start, *table_names):
        tables = generate_messy_tables(seed=7)
        shuffled = {
            name: random.Random(1).sample(tables[name], len(tables[name]))
            for name in table_names
        }
        for batch_index in range(3):
            self.deliver(
                start, **{name: rows[batch_index::3] for name, rows in shuffled.items()}
            )
            if batch_index == 1:
                self.crash()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def test_streaming_order_revenue_matches_batch_result(spark, feed, messy):
    job = LiveOrderRevenue(spark, feed.job_folder)
    feed.scramble(job.start, ITEMS, OPTIONS)
    assert_rows_equal(job.read(), run_duckdb_query(messy, "FROM $order_table"))


def test_late_line_item_reassigns_order_to_another_customer(spark, feed):
    job = LiveCustomerValue(spark, feed.job_folder)
    first_batch = [
        item(1, user="b"),
        item(2, user="b", at=days_ago(9)),
        item(3, user="c"),
    ]
    feed.deliver(job.start, order_items=first_batch, order_item_options=[option(1)])
    feed.deliver(
        job.start,
        order_items=[item(1, user="a", loyal=True), item(3, user="a")],
        order_item_options=[],
    )
    assert set(collect_as_multiset(job.read())) == {
        ("a", 41, 2, AS_OF_DATE, 1, 1),
        ("b", 10, 1, days_ago(9), 0, 0),
    }


@pytest.mark.parametrize(
    "job_class", [LiveCustomerValue, LiveActivitySessions, LiveRestatements]
)
def test_micro_batch_does_not_read_stored_history(spark, feed, tmp_path, job_class):
    job = job_class(spark, feed.job_folder)
    history = [item(n, user=f"u{n}", at=days_ago(n)) for n in range(500)]
    late_line = item(7, "b", user="u7", at=days_ago(7))
    tables = [ITEMS] if job_class is LiveActivitySessions else [ITEMS, OPTIONS]
    if job_class is LiveRestatements:
        source = FolderSource(
            spark, write_source(tmp_path / "full", order_items=history)
        )
        job.load_full_copy(source.items, source.options)
        tables = [f"{table}_delta" for table in tables]
    feed.deliver(job.start, **dict(zip(tables, [as_change_records(1, *history), []])))

    # Deliberately corrupt the stored files so the batch fails if it reads any of them.
    original_contents = {
        file: file.read_bytes() for file in feed.job_folder.rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    feed.deliver(job.start, **dict(zip(tables, [as_change_records(1, late_line), []])))
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert job.table.movements(2).count() == 1
    assert sum(20 in tuple(row) for row in job.read().collect()) == 1


def test_hourly_sales_include_arbitrarily_late_rows(spark, feed, messy):
    job = LiveHourlySales(spark, feed.job_folder)
    feed.scramble(job.start, ITEMS)
    expected_sql = """
        SELECT restaurant_id, date_trunc('hour', creation_ts) AS hour_start, count(*) AS row_count,
            count(DISTINCT order_id) AS orders, coalesce(sum(item_quantity), 0)::BIGINT AS quantity,
            coalesce(sum(item_revenue), 0)::DOUBLE AS item_revenue
        FROM $lines WHERE creation_ts IS NOT NULL GROUP BY restaurant_id, hour_start
    """
    assert_rows_equal(job.read(), run_duckdb_query(messy, expected_sql))


def test_late_line_item_merges_sessions_and_thirty_day_gap_does_not_split_them(
    spark, feed
):
    job = LiveActivitySessions(spark, feed.job_folder)
    session_gap = timedelta(hours=720)
    microsecond = timedelta(microseconds=1)
    start = partial(job.start, through=AS_OF_DATE)

    def make_item(user_id, before_midnight):
        return item(
            1, user=user_id, at=(datetime(2026, 3, 14) - before_midnight).isoformat()
        )

    def collect_sessions():
        return set(
            collect_as_multiset(
                job.read(AS_OF_DATE), "user_id", "row_count", "item_revenue", "lapsed"
            )
        )

    spaced_items = [
        make_item("a", session_gap),
        make_item("a", 3 * session_gap),
        make_item("b", session_gap + microsecond),
        make_item("b", 2 * session_gap + 2 * microsecond),
    ]
    feed.deliver(
        start,
        order_items=[
            *spaced_items,
            spaced_items[2],
            make_item("later", timedelta()),
            make_item(None, session_gap),
        ],
    )
    assert collect_sessions() == {
        ("a", 1, 10, False),
        ("a", 1, 10, True),
        ("b", 2, 20, True),
        ("b", 1, 10, True),
    }
    feed.deliver(start, order_items=[make_item("a", 2 * session_gap)])
    feed.crash()
    feed.deliver(
        start,
        order_items=[
            make_item("a", 2.9 * session_gap),
            make_item("a", 1.1 * session_gap),
        ],
    )
    assert collect_sessions() == {
        ("a", 5, 50, False),
        ("b", 2, 20, True),
        ("b", 1, 10, True),
    }


def test_restatements_combine_versions_split_across_batches_and_ignore_stale_versions(
    spark, feed, tmp_path
):
    job = LiveRestatements(spark, feed.job_folder)
    full_extract = [
        item(1),
        item(2, restaurant="cancelled"),
        item(3, restaurant="unchanged"),
    ]
    source = FolderSource(
        spark,
        write_source(
            tmp_path / "full", order_items=full_extract, order_item_options=[option(1)]
        ),
    )
    with pytest.raises(ValueError, match="full copy"):
        feed.deliver(job.start, order_items_delta=[], order_item_options_delta=[])
    job.load_full_copy(source.items, source.options)

    make_updated_item = partial(item, 1, restaurant=None, at="n/a")
    first_batch = as_change_records(
        3, make_updated_item("a"), item(2, None), full_extract[2]
    )
    feed.deliver(
        job.start,
        order_items_delta=first_batch,
        order_item_options_delta=as_change_records(1, option(4, price="4")),
    )
    feed.crash()
    second_batch = as_change_records(3, make_updated_item("b")) + as_change_records(
        2, item(1, price="500"), full_extract[1], item(4, restaurant="new")
    )
    feed.deliver(job.start, order_items_delta=second_batch, order_item_options_delta=[])

    assert set(collect_as_multiset(job.read())) == {
        ("r", AS_OF_DATE, 1, 11, 0, 0),
        (None, None, 0, 0, 1, 21),
        ("cancelled", AS_OF_DATE, 1, 10, 0, 0),
        ("new", AS_OF_DATE, 0, 0, 1, 14),
    }


def test_landing_writes_each_row_exactly_once_with_all_columns(spark, feed):
    job = RawLanding(spark, feed.job_folder)
    feed.deliver(
        job.start,
        order_items=[item(1, item_note="no onions"), item(2, at="n/a"), item(None)],
    )
    feed.crash()
    feed.deliver(
        job.start,
        order_items=[item(1, item_note="no onions"), item(3, None, at=days_ago(400))],
    )

    columns = ("order_id", "order_date", "item_note")
    assert collect_as_multiset(job.read(RAW), *columns) == {
        (1, AS_OF_DATE, "no onions"): 2,
        (2, None, None): 1,
    }
    assert collect_as_multiset(job.read(QUARANTINE), *columns) == {
        (None, AS_OF_DATE, None): 1,
        (3, days_ago(400), None): 1,
    }
    assert job.read(RAW).filter("extracted_at_utc IS NULL").isEmpty()
    assert (feed.job_folder / "raw" / "order_date=2026-03-13").is_dir()
