"""Tests for query plan shape and for the code paths that handle large or skewed data, forced on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    STATIC_PLAN_CONF,
    days_ago,
    execute_and_get_plan_nodes,
    item,
    as_change_records,
    collect_as_multiset,
    write_source,
)
from tillbook.operators import reports, skew, sparse
from tillbook.operators.orders import order_fact
from tillbook.operators.snapshots import advance_snapshot, build_customer_snapshot
from tillbook.plans.incremental import (
    CUSTOMER_DAYS,
    CurrentOrders,
    roll_snapshots_forward,
)
from tillbook.queries.inputs import load_orders
from tillbook.queries.listing import QUERIES
from tillbook.session import session_settings
from tillbook.sources.folder import FolderSource
from tillbook.sources.lake import CUSTOMER_SNAPSHOT, ORDER_FACT

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(0, 300_000, 1, 64).select(key.alias("key"))
    lookup_df = df.distinct().withColumn("found", F.lit(True))
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        joined_df = skew.skew_aware_join(df, lookup_df, ["key"], null_safe=True)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / 16


def test_detects_clustered_and_scattered_hot_keys(spark):
    key = (
        F.when(F.col("id") < 40_000, -1)
        .when(F.col("id") % 8 == 0, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(0, 300_000, 1, 64).select(key.alias("key"))
    distribution = skew.KeySpread.measure(df, "key")
    assert distribution.rows == 300_000
    assert {
        row.key for row in df.filter(distribution.is_hot()).distinct().collect()
    } == {-1, -2}


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("string", "int")]
)
def test_joins_keep_all_hot_key_rows_when_key_types_differ(spark, types):
    df = spark.range(0, 100_000, 1, 8).select(F.lit("007").cast(types[0]).alias("key"))
    lookup_df = spark.range(10).select(F.col("id").cast(types[1]).alias("key"))
    assert skew.skew_aware_join(df, lookup_df, ["key"]).count() == 100_000
    assert sparse.sparse_join(df, lookup_df, ["key"]).count() == 100_000


@pytest.mark.parametrize("slots", [2, sparse.SLOTS])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, monkeypatch, slots, how
):
    monkeypatch.setattr(sparse, "SLOTS", slots)
    df = spark.range(2_000).selectExpr("nullif(id % 500, 0) AS key", "id")
    lookup_df = spark.range(0, 900, 15).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert collect_as_multiset(
        sparse.sparse_join(df, lookup_df, ["key"], how)
    ) == collect_as_multiset(df.join(lookup_df, "key", how))


def count_shuffled_rows(node):
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_repeated_line_audit_groups_only_candidate_duplicates_by_id(spark, tmp_path):
    source_dir = write_source(
        tmp_path, order_items=[*map(item, range(30_000)), item(7), item(8, quantity=3)]
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        audit_df = QUERIES["repeated_line_audit"](spark, source_dir)
        agg_nodes = [
            node
            for node in execute_and_get_plan_nodes(audit_df)
            if node.nodeName() == "HashAggregate"
        ]
    id_agg_nodes = [
        node
        for node in agg_nodes
        if "lineitem_id" in node.groupingExpressions().toString()
    ]
    assert (
        2
        <= max(node.metrics().apply("numOutputRows").value() for node in id_agg_nodes)
        < 30
    )
    assert set(collect_as_multiset(audit_df)) == {
        (7, "a", 2, 1, 20, 10),
        (8, "a", 2, 2, 40, 10),
    }


def test_advance_snapshot_reads_only_window_boundary_dates(
    spark, lake, plan_of, tmp_path
):
    items = [item(age, at=days_ago(age)) for age in range(400)]
    orders = CurrentOrders(lake, AS_OF_DATE)
    source_dir = write_source(
        tmp_path / "source",
        order_items=items,
        order_items_delta=as_change_records(1, item(-1)),
    )
    source = FolderSource(spark, source_dir)
    orders.start(source.items, source.options)
    orders.catch_up(
        source.changes("order_items"),
        source.changes("order_item_options"),
        days_ago(-1),
    )
    roll_snapshots_forward(orders, lake)

    changes_df = lake.read(CUSTOMER_DAYS, days_ago(-1))
    ledger_df = lake.read(CUSTOMER_DAYS, AS_OF_DATE, days_ago(-1))
    plan = plan_of(
        advance_snapshot(
            lake.read(CUSTOMER_SNAPSHOT, AS_OF_DATE),
            changes_df,
            ledger_df,
            days_ago(-1),
        )
    )

    assert count_nodes(plan, "Scan") == 3
    assert re.search(
        r"PartitionFilters: \[order_month#\d+ IN \(24315,24314,24313,24312\)", plan
    )
    assert "In(order_date, [2025-12-13,2026-01-12,2026-02-11,2026-03-14])" in plan


def test_planning_order_fact_triggers_no_spark_jobs(spark, small):
    source = FolderSource(spark, small)
    tracker = spark.sparkContext.statusTracker()
    items_df = source.items
    options_df = source.options
    spark.sparkContext.setJobGroup("planning", "planning the fact table")
    order_fact(items_df, options_df, AS_OF_DATE)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("planning") == []


def test_orders_use_one_wide_shuffle_per_table_with_pushdown_and_column_pruning(
    spark, small, plan_of
):
    source = FolderSource(spark, small)
    # The distinct line count adds two ID-only shuffles; the first spreads a very large order across partitions.
    for orders_df, line_key_shuffles in (
        (load_orders(spark, small), 0),
        (order_fact(source.items, source.options, AS_OF_DATE), 1),
    ):
        plan = plan_of(orders_df)
        assert count_nodes(plan, "Exchange") == 2 + 2 * line_key_shuffles
        assert (
            len(re.findall(r"\) Exchange\nInput \[2\]", plan)) == 2 * line_key_shuffles
        )
        assert (
            len(re.findall(r"hashpartitioning\(order_id#\d+L, lineitem_id", plan))
            == line_key_shuffles
        )
        assert "IsNotNull(lineitem_id)" in plan
        assert "item_note" not in plan and "option_name" not in plan


def test_snapshot_uses_one_scan_and_one_shuffle_and_reports_prune_partitions(
    spark, small, lake, plan_of
):
    source = FolderSource(spark, small)
    for day in (days_ago(1), AS_OF_DATE):
        lake.write(ORDER_FACT, day, order_fact(source.items, source.options, day))

    plan = plan_of(
        build_customer_snapshot(lake.read(ORDER_FACT, AS_OF_DATE), AS_OF_DATE)
    )
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, 1)
    assert "Join" not in plan and "LessThanOrEqual(order_date" in plan

    plan = plan_of(reports.kpi_summary(lake.read(ORDER_FACT), AS_OF_DATE))
    assert re.search(r"PartitionFilters: .*as_of_date#\d+ = 2026-03-13", plan)
    assert "ReadSchema: struct<net_order_revenue:double>" in plan


def test_top_customers_limit_is_applied_before_shuffle(spark, small, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(QUERIES["location_top_customers"](spark, small)),
    )


@pytest.mark.parametrize(
    "name",
    ["customer_rfm_exact", "ltv_deciles", "loyalty_comparison", "holiday_sales_lift"],
)
def test_global_metrics_avoid_cross_joins_unpartitioned_windows_and_python_udfs(
    spark, small, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )
