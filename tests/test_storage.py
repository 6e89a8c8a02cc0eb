"""Tests for keyed tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_as_dict, collect_as_multiset
from tillbook.schemas import BIGINT, STRING, struct
from tillbook.sources.keyed import KeyedTable, AdditiveTable
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize, get_checkpoint_folder

COUNTER_SCHEMA = struct(name=STRING, total=BIGINT)


def create_counters_df(spark, **totals):
    return create_dataframe(
        spark,
        [(None if name == "null" else name, n) for name, n in totals.items()],
        COUNTER_SCHEMA,
    )


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


def merge(table, version, updates_df):
    table.merge_backlog(updates_df, {version: F.lit(True)}, add_up)


@pytest.mark.parametrize("fold_after", [2, 24])
def test_writes_are_idempotent_and_old_versions_stay_readable(
    spark, tmp_path, fold_after
):
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, ["name"], fold_after)
    assert table.version() is None and table.read().isEmpty()

    table.create(0, create_counters_df(spark, a=1, z=1, null=1))
    table.create(0, create_counters_df(spark, a=100))
    for version, updates in [
        (1, {"a": 1}),
        (1, {"a": 1}),
        (2, {"null": 5}),
        (3, {}),
        (4, {"a": 1, "b": 1}),
    ]:
        merge(table, version, create_counters_df(spark, **updates))
    for _ in range(2):
        table.upsert(5, create_counters_df(spark, z=7))

    assert collect_as_dict(table.read(), "name", "total") == {
        "a": 3,
        "b": 1,
        "z": 7,
        None: 6,
    }
    assert collect_as_dict(table.read(1), "name", "total") == {"a": 2, "z": 1, None: 1}
    assert set(collect_as_multiset(table.movements(4))) == {
        ("a", 2, -1),
        ("a", 3, 1),
        ("b", 1, 1),
    }
    assert len(list(tmp_path.glob("layer=base/version=*"))) == (
        3 if fold_after == 2 else 1
    )


@pytest.mark.parametrize("fold_after", [2, 24])
def test_backlog_is_merged_in_version_order(spark, tmp_path, fold_after):
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, ["name"], fold_after)
    table.create(0, create_counters_df(spark, a=100, z=100))
    backlog_df = create_counters_df(spark, a=1, null=1).union(
        create_counters_df(spark, a=2, null=3)
    )
    for max_version in (1, 3):
        table.merge_backlog(
            backlog_df,
            {n: F.col("total") == n for n in range(1, max_version + 1)},
            add_up,
        )

    for version, expected in {
        1: {"a": 101, "z": 100, None: 1},
        3: {"a": 103, "z": 100, None: 4},
    }.items():
        assert collect_as_dict(table.read(version), "name", "total") == expected


@pytest.mark.parametrize("fold_after", [2, 24])
def test_additive_table_applies_each_version_once(spark, tmp_path, fold_after):
    table = AdditiveTable(spark, tmp_path, COUNTER_SCHEMA, ["name"], add_up)
    table.fold_after = fold_after
    table.create(0, create_counters_df(spark, **dict.fromkeys("abcdef", 100)))
    for version in (1, 2, 2, 3, 4, 4):
        table.upsert(version, create_counters_df(spark, a=-version, null=1))
    assert collect_as_dict(table.read(), "name", "total") == dict.fromkeys(
        "bcdef", 100
    ) | {"a": 90, None: 4}


def test_small_changes_compact_into_digests_until_cost_reaches_full_rewrite(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, ["name"], fold_after=2)
    expected = {None: 1, **{f"n{i}": 1 for i in range(7)}}
    table.create(0, create_dataframe(spark, expected.items(), COUNTER_SCHEMA))

    for version, name in enumerate(["n0", None, "n0", "new", "n1", "new"], start=1):
        merge(table, version, create_dataframe(spark, [(name, 10)], COUNTER_SCHEMA))
        expected[name] = expected.get(name, 0) + 10
        assert collect_as_dict(table.read(), "name", "total") == expected

    def list_versions(layer):
        return sorted(
            int(path.name.removeprefix("version="))
            for path in tmp_path.glob(f"layer={layer}/*")
        )

    assert (list_versions("digest"), list_versions("base")) == ([2, 3, 4], [0, 5])
    assert collect_as_dict(table.read(2), "name", "total")["n0"] == 11
    (tmp_path / "layer=digest/version=3/_SUCCESS").unlink()
    assert collect_as_dict(table.read(3), "name", "total")["n0"] == 21


def test_compaction_preserves_first_version_of_table_without_base_layer(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, ["name"], fold_after=2)
    for version, totals in enumerate(
        [dict.fromkeys("abcdef", 1), {"a": 2}, {"b": 3}, {"a": 4}, {"a": 5}]
    ):
        table.upsert(version, create_counters_df(spark, **totals))
    assert collect_as_dict(table.read(), "name", "total") == dict.fromkeys(
        "cdef", 1
    ) | {"a": 5, "b": 3}


def test_uncommitted_version_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTER_SCHEMA, ["name"])
    table.create(0, create_counters_df(spark, a=1))
    merge(table, 1, create_counters_df(spark, a=1))
    (tmp_path / "layer=changes/version=1/_SUCCESS").unlink()

    assert (table.version(), collect_as_dict(table.read(), "name", "total")) == (
        0,
        {"a": 1},
    )
    merge(table, 1, create_counters_df(spark, a=1))
    assert collect_as_dict(table.read(), "name", "total") == {"a": 2}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
