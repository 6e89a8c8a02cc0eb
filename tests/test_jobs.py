"""Tests for the extract and curate jobs: outputs, reruns and failure recovery."""

from pathlib import Path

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
    create_orders_df,
    collect_as_multiset,
    write_source,
)
from tillbook.dates import as_date
from tillbook.operators.audit import reconcile_copy
from tillbook.operators.orders import order_fact
from tillbook.plans import history
from tillbook.plans.audit import AuditError, audit_curated, require_checks_passed
from tillbook.plans.curate import curate
from tillbook.plans.daily import run_daily_pipeline
from tillbook.plans.drill import stopped_after
from tillbook.plans.screening import validate_and_quarantine, validated_dataset
from tillbook.sources.folder import ORDER_TABLES, FolderSource
from tillbook.sources.lake import (
    CURATE_LOG,
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    EXTRACT_LOG,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    MissingPartitionError,
)


@pytest.fixture
def source_of(spark, tmp_path_factory):
    def create_source(*items, options=()):
        folder = write_source(
            tmp_path_factory.mktemp("source"),
            order_items=items,
            order_item_options=options,
        )
        return FolderSource(spark, folder)

    return create_source


@pytest.fixture
def source(source_of):
    return source_of(
        item(1, at=days_ago(5)),
        item(2, user="v", restaurant="s"),
        options=[option(1, price="-1")],
    )


@pytest.mark.parametrize(
    "text", ["2026-02-30", "20260313", "2026-3-13", "2026-03-13/..", "", None]
)
def test_as_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        as_date(text)


@pytest.mark.parametrize(
    "copied, identical",
    [
        ([item(2, user=None), item(1), item(1)], True),
        ([item(1), item(2, user=None), item(2, user=None)], False),
        ([item(1), item(1, price="10.01"), item(2, user=None)], False),
        ([item(1), item(1), item(2, user="r", restaurant=None)], False),
    ],
)
def test_reconcile_copy_compares_content_when_row_counts_match(
    spark, copied, identical
):
    source_df = create_df(spark, [item(1), item(1), item(2, user=None)])
    assert collect_as_multiset(reconcile_copy(source_df, create_df(spark, copied))) == {
        (3, 3, identical): 1
    }


def test_failed_overwrite_preserves_existing_partition(spark, source, lake):
    orders_df = order_fact(source.items, source.options, AS_OF_DATE)
    lake.write(ORDER_FACT, AS_OF_DATE, orders_df)
    original_files = get_file_metadata(lake, ORDER_FACT.partition(AS_OF_DATE))
    first_finished_at = lake.finished_at(ORDER_FACT, AS_OF_DATE)

    with pytest.raises(Exception, match="lost midway"):
        lake.write(
            ORDER_FACT,
            AS_OF_DATE,
            orders_df.withColumn("user_id", F.raise_error("lost midway")),
        )
    assert get_file_metadata(lake, ORDER_FACT.partition(AS_OF_DATE)) == original_files

    assert (
        lake.store(ORDER_FACT, AS_OF_DATE, orders_df.filter("order_id = 1")).count()
        == 1
    )
    assert lake.written_since(ORDER_FACT, AS_OF_DATE, first_finished_at)


def test_externally_written_partitions_are_readable_only_when_complete(
    source, lake, tmp_path
):
    order_fact(source.items, source.options, AS_OF_DATE).write.partitionBy(
        "as_of_date"
    ).parquet(lake.path(ORDER_FACT.folder))
    assert lake.read(ORDER_FACT, AS_OF_DATE).count() == 2
    (tmp_path / "lake" / ORDER_FACT.partition(AS_OF_DATE) / "_temporary").mkdir()
    with pytest.raises(MissingPartitionError):
        lake.read(ORDER_FACT, AS_OF_DATE)


@pytest.mark.parametrize("tables_written", [1, 6])
def test_interrupted_daily_run_writes_no_log_and_resumes_without_rewriting_tables(
    source, lake, tables_written
):
    with stopped_after(lake, tables_written) as failing_lake:
        run_daily_pipeline(source, failing_lake, AS_OF_DATE)
    assert (lake.finished_at(EXTRACT_LOG, AS_OF_DATE) is None) == (tables_written == 1)
    assert lake.finished_at(CURATE_LOG, AS_OF_DATE) is None
    files_before_resume = get_file_metadata(lake, "")

    feed_df = run_daily_pipeline(source, lake, AS_OF_DATE, resume=True)

    assert files_before_resume.items() < get_file_metadata(lake, "").items()
    assert collect_as_multiset(
        feed_df.filter("report = 'kpi_summary'"), "quantity", "amount"
    ) == {(2, 19): 1}
    assert (lake.read(EXTRACT_LOG).count(), lake.read(CURATE_LOG).count()) == (3, 4)
    require_checks_passed(audit_curated(lake, AS_OF_DATE))


@pytest.mark.parametrize(
    "backfill, dataset",
    [
        (history.backfill_snapshots, CUSTOMER_SNAPSHOT),
        (history.backfill_rfm, CUSTOMER_RFM),
    ],
)
def test_backfill_overwrites_only_requested_partitions_even_with_empty_results(
    spark, lake, backfill, dataset
):
    backfill(
        create_orders_df(spark, [item(1, user="old", at=days_ago(9))]),
        lake,
        [days_ago(2), days_ago(1), AS_OF_DATE],
    )
    unaffected_files = get_file_metadata(lake, dataset.partition(days_ago(2)))
    backfill(
        create_orders_df(spark, [item(1, user="new")]), lake, [days_ago(1), AS_OF_DATE]
    )
    assert collect_as_dict(lake.read(dataset), "as_of_date", "user_id") == {
        days_ago(2): "old",
        AS_OF_DATE: "new",
    }
    assert get_file_metadata(lake, dataset.partition(days_ago(2))) == unaffected_files


def test_accepted_and_quarantined_rows_reconcile_with_input(spark, messy, lake):
    source = FolderSource(spark, messy)
    for _ in range(2):
        validate_and_quarantine(source.items, source.options, lake, AS_OF_DATE)
    for table in ORDER_TABLES:
        source_df, validated_df = source.read(table), lake.read(
            validated_dataset(table), AS_OF_DATE
        )
        assert_rows_equal(validated_df.select(source_df.columns), source_df)
        assert set(collect_as_multiset(validated_df, "destination", "dropped")) == {
            ("accepted", False),
            ("quarantine", True),
        }
        partition_dirs = {
            Path(file_path).parent.name for file_path in validated_df.inputFiles()
        }
        assert partition_dirs == {"destination=accepted", "destination=quarantine"}
