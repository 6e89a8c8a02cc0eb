"""End-to-end CLI tests, from source folder to reports."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF_DATE,
    TABLE_SCHEMAS,
    days_ago,
    create_arrow_table,
    calendar,
    item,
    collect_as_dict,
    option,
    as_change_records,
    write_source,
)
from tillbook.cli import main
from tillbook.plans.scoring import RECOMMENDATIONS
from tillbook.sources.lake import Lake
from tillbook.streaming.hourly_sales import LiveHourlySales


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).replace(" ", "")

    return invoke_cli


@pytest.fixture
def folder(tmp_path):
    return write_source(
        tmp_path / "source",
        order_items=[
            item(1, at=days_ago(100), item_name="Soup"),
            item(2, user="v", item_name="Tea"),
        ],
        order_item_options=[option(1, price="-1")],
        order_items_delta=as_change_records(1, item(3)),
        date_dim=calendar(days_ago(3), AS_OF_DATE),
    )


def test_daily_pipeline_from_source_to_reports_and_backfill(
    spark, run, folder, tmp_path
):
    common_args = ("--root", tmp_path / "lake", "--date", AS_OF_DATE)
    assert "|kpi_summary|1|NULL|2|19.0|" in run(
        "daily", *common_args, "--folder", folder
    )
    assert "|2|19.0|9.5|" in run("report", "kpi_summary", *common_args)
    assert "false" not in run("audit", *common_args)
    assert "|2026-03-13|2|" in run("register", *common_args[:2])
    assert "reason" in run("screen", *common_args)
    assert "|ltv_deciles|marts/ltv_deciles/run_date=2026-03-13/|2|" in run(
        "publish", "ltv_deciles", *common_args
    )
    assert "|10|1|9.0|9.0|9.0|" in run("report", "ltv_deciles", *common_args)
    assert "|19.0|" in run(
        "sql", "SELECT sum(ltv_to_date) FROM customer_daily_snapshot", *common_args[:2]
    )
    assert "avg(churn_probability)" in run("score", "churn", *common_args)
    for model, metric in {
        "uplift": "uplift",
        "clusters": "distance",
        "forecast": "forecast_revenue",
    }.items():
        assert f"avg({metric})" in run("score", model, *common_args)
    run("score", "suggestions", *common_args)
    assert collect_as_dict(
        Lake(spark, common_args[1]).read(RECOMMENDATIONS, AS_OF_DATE), "user_id", "item"
    ) == {"u": "tea", "v": "soup"}
    for table in ("snapshots", "rfm", "locations"):
        assert "|2026-03-12|1|" in run(
            "backfill", table, *common_args, "--since", days_ago(1)
        )
    assert "|NULL|New_or_Returning|1|" in run(
        "track-segments", *common_args[:3], days_ago(1)
    )
    assert "|New_or_Returning|Regular|1|" in run("track-segments", *common_args)


def test_incremental_run_applies_change_records(run, folder, tmp_path):
    common_args = ("--root", tmp_path / "lake", "--date", days_ago(-1))
    source_args = ("--folder", folder, "--copied-on", AS_OF_DATE)
    assert "|dbo.order_items|3|" in run("extract", *common_args, *source_args)
    assert "|order_items|3|3|true|" in run("verify", *common_args, *source_args)
    assert "source:order_items\n" in run(
        "verify", *common_args, "--folder", folder, status=1
    )
    assert "|2026-03-14|2026-03-13|" in run(
        "curate", *common_args, "--as-of", AS_OF_DATE
    )
    assert "|2026-03-14|1|" in run("catch-up", *common_args, *source_args)
    assert "|2026-03-14|2026-03-14|" in run(
        "catch-up", *common_args, *source_args, "--curate"
    )
    assert "|3|29.0|" in run("report", "kpi_summary", *common_args)


def test_maintenance_commands_after_incremental_curation(run, folder, tmp_path):
    common_args = ("--root", tmp_path / "lake", "--date", days_ago(-1))
    run(
        "catch-up",
        *common_args,
        "--folder",
        folder,
        "--copied-on",
        AS_OF_DATE,
        "--curate",
    )
    assert "=2026-03-14/|3|" in run(
        "publish", "menu_item_revenue", "location_feed_gaps", *common_args
    )
    assert "=2026-03-15/|3|" in run(
        "advance",
        "menu_item_revenue",
        *common_args[:3],
        days_ago(-2),
        "--folder",
        folder,
    )
    assert "|kpi_summary|1|NULL|3|29.0|" in run("dashboard", *common_args)
    assert "|0|" in run("erase", *common_args[:2], "--retention-days", 365)
    assert "|2026-03-14|3|" in run("archive", "order_items", *common_args[:2])
    assert "|3|" in run(
        "restore", "order_items", *common_args, "--output", tmp_path / "restored"
    )


def test_stream_and_query_commands(spark, run, folder, tmp_path):
    inbox = tmp_path / "inbox" / "order_items"
    inbox.mkdir(parents=True)
    pq.write_table(
        create_arrow_table([item(1), item(2)], TABLE_SCHEMAS["order_items"]),
        inbox / "1.parquet",
    )
    path_args = ("--root", tmp_path / "lake", "--inbox", inbox.parent)
    assert "|2|20.0|" in run("stream", "active-spells", *path_args)
    run("stream", "hourly-sales", *path_args)
    hourly_sales_df = LiveHourlySales(
        spark, tmp_path / "lake/streams/hourly-sales"
    ).read()
    assert collect_as_dict(hourly_sales_df, "restaurant_id", "orders") == {"r": 2}

    run("query", "top_locations", "--folder", folder, "--output", tmp_path / "out")
    assert pq.read_table(tmp_path / "out")["revenue_to_date"].to_pylist() == [19.0]
    assert "|r|9.0|1|" in run(
        "query", "top_locations", "--folder", folder, "--set", f"as_of={days_ago(1)}"
    )


def test_invalid_usage_exits_with_error_message(run, tmp_path):
    common_args = ("--root", tmp_path, "--date", AS_OF_DATE)
    assert "order_itemshasnotbeenwritten" in run("curate", *common_args, status=1)
    assert "--folder" in run("extract", *common_args, status=1)
    assert "nomartweather" in run("publish", "weather", *common_args, status=1)
    assert "Pathdoesnotexist" in run(
        "extract", *common_args[:3], "today", "--folder", tmp_path / "absent", status=1
    )
    assert "ithas:as_of" in run(
        "query", "kpi_summary", "--folder", tmp_path, "--set", "colour=red", status=1
    )
    with pytest.raises(SystemExit):
        run("curate", "--root", tmp_path, "--date", "13/03/2026")
