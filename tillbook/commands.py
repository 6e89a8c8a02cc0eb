"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dates import each_day, month_ends
from tillbook.operators import reports
from tillbook.plans import audit, history, marts, scoring
from tillbook.plans.archive import RawArchive
from tillbook.plans.catch_up import catch_up_lake
from tillbook.plans.curate import curate_dates, read_raw_orders
from tillbook.plans.daily import run_daily_pipeline
from tillbook.plans.dashboard import read_dashboard
from tillbook.plans.erasure import erase_inactive_customers
from tillbook.plans.extract import ChangedSource, extract
from tillbook.plans.incremental import (
    CurrentOrders,
    curate_current,
    roll_snapshots_forward,
)
from tillbook.plans.screening import validate_and_quarantine
from tillbook.queries.listing import QUERIES, parse_settings
from tillbook.sources.catalog import CuratedCatalog
from tillbook.sources.folder import (
    CALENDAR,
    ITEMS,
    OPTIONS,
    ORDER_TABLES,
    FolderSource,
    Source,
)
from tillbook.sources.jdbc import JdbcSource
from tillbook.sources.lake import (
    CUSTOMER_RFM,
    EXTRACT_LOG,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Lake,
    raw_dataset,
)
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize
from tillbook.sources.streams import read_file_stream
from tillbook.streaming.customer_ltv import LiveCustomerValue
from tillbook.streaming.hourly_sales import LiveHourlySales
from tillbook.streaming.job import await_queries
from tillbook.streaming.landing import RawLanding
from tillbook.streaming.orders import LiveOrderRevenue
from tillbook.streaming.restatements import LiveRestatements
from tillbook.streaming.spells import LiveActivitySessions

# Reports, models and streaming jobs by name, each with its input tables.
REPORTS = {
    "kpi_summary": (reports.kpi_summary, ORDER_FACT),
    "segment_distribution": (reports.segment_distribution, CUSTOMER_RFM),
    "churn_risk_list": (reports.churn_risk_list, CUSTOMER_RFM),
    "top_locations": (reports.top_locations, LOCATION_PERFORMANCE),
    "discount_effectiveness": (reports.discount_effectiveness, ORDER_FACT),
}
MODELS = {
    "churn": (scoring.score_churn, ORDER_FACT),
    "spend": (scoring.score_spend, ORDER_FACT),
    "uplift": (scoring.score_uplift, raw_dataset(ITEMS), raw_dataset(OPTIONS)),
    "clusters": (scoring.assign_clusters, CUSTOMER_RFM),
    "suggestions": (scoring.suggest_items, raw_dataset(ITEMS)),
    "forecast": (scoring.forecast_revenue, ORDER_FACT, raw_dataset(CALENDAR)),
}
ITEM_STREAM = {ITEMS: schemas.ORDER_ITEMS}
ORDER_STREAMS = {**ITEM_STREAM, OPTIONS: schemas.ORDER_OPTIONS}
CHANGE_STREAMS = {
    f"{ITEMS}_delta": schemas.ORDER_ITEM_CHANGES,
    f"{OPTIONS}_delta": schemas.ORDER_OPTION_CHANGES,
}
STREAMING_JOBS = {
    "landing": (RawLanding, ITEM_STREAM),
    "order-revenue": (LiveOrderRevenue, ORDER_STREAMS),
    "customer-value": (LiveCustomerValue, ORDER_STREAMS),
    "hourly-sales": (LiveHourlySales, ITEM_STREAM),
    "active-spells": (LiveActivitySessions, ITEM_STREAM),
    "restatements": (LiveRestatements, CHANGE_STREAMS),
}


def run_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the source tables into the raw layer."""
    return extract(
        _create_source(spark, args),
        Lake(spark, args.root),
        args.date,
        resume=args.resume,
    )


def run_verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify a raw extract against its source using checksums; fail on any mismatch."""
    checks = materialize(
        audit.verify_extract(
            _create_source(spark, args), Lake(spark, args.root), args.date
        )
    )
    if mismatched_tables := sorted(
        check.source_table for check in checks.filter("NOT identical").collect()
    ):
        raise audit.AuditError(
            f"the raw copy differs from its source: {', '.join(mismatched_tables)}"
        )
    return checks


def run_curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the four curated tables from the raw extract for --date."""
    return curate_dates(
        Lake(spark, args.root),
        args.date,
        args.as_of or [args.date],
        args.rank_error,
        args.resume,
    )


def run_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, curate, register and validate one date, and show its reports."""
    lake = Lake(spark, args.root)
    return run_daily_pipeline(
        _create_source(spark, args),
        lake,
        args.date,
        args.namespace,
        args.rank_error,
        args.resume,
    )


def run_register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the curated tables in the catalog, discover partitions, and show fact row counts per partition."""
    catalog = CuratedCatalog(Lake(spark, args.root), args.namespace)
    catalog.register()
    return reports.count_rows_by_partition(catalog.table(ORDER_FACT))


def run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one dashboard report from the curated tables, or one published mart."""
    lake = Lake(spark, args.root)
    if args.name in marts.MARTS:
        return marts.read_mart(lake, args.name, args.date)
    report, dataset = REPORTS[args.name]
    return report(lake.read(dataset, args.date), args.date)


def run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show all five reports for --date from the curated tables."""
    return read_dashboard(Lake(spark, args.root), args.date)


def run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run analyses over the stored tables for --date, and publish each result as a mart."""
    return marts.publish_marts(
        Lake(spark, args.root), args.date, args.names or marts.MARTS, args.resume
    )


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement that can reference the curated tables by unqualified name."""
    catalog = CuratedCatalog(Lake(spark, args.root), args.namespace)
    catalog.register()
    return catalog.sql(args.statement)


def run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run schema and cross-table consistency checks on the curated tables; fail on any mismatch."""
    return audit.require_checks_passed(
        audit.audit_curated(Lake(spark, args.root), args.date)
    )


def run_screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a raw extract into accepted and quarantined rows, and count the data quality violations."""
    lake = Lake(spark, args.root)
    violations = validate_and_quarantine(
        *read_raw_orders(lake, args.date), lake, args.date
    )
    return (
        violations.groupBy("source_table", "reason", "dropped")
        .count()
        .orderBy("source_table", "reason")
    )


def run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill earlier partitions of a table from the stored fact table for --date."""
    lake = Lake(spark, args.root)
    orders = lake.read(ORDER_FACT, args.date)
    dates = (month_ends if args.month_ends else each_day)(args.since, args.date)
    if args.table == "snapshots":
        backfilled = history.backfill_snapshots(orders, lake, dates)
    elif args.table == "rfm":
        backfilled = history.backfill_rfm(orders, lake, dates)
    else:
        calendar = lake.read(raw_dataset(CALENDAR), args.date)
        backfilled = history.backfill_locations(
            orders, calendar.filter(calendar.date_key.isin(dates)), lake, args.date
        )
    return reports.count_rows_by_partition(backfilled)


def run_track_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the stored RFM table for --date into the segment history, and count that day's segment transitions."""
    lake = Lake(spark, args.root)
    segment_history = history.SegmentHistory(lake)
    segment_history.merge_day(lake.read(CUSTOMER_RFM, args.date), args.date)
    transitions = segment_history.read().filter(F.col("valid_from") == args.date)
    return (
        transitions.groupBy("previous_segment", "segment")
        .count()
        .orderBy("previous_segment", "segment")
    )


def run_catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert each day's changes into the current order table, and roll the customer snapshot forward."""
    lake = Lake(spark, args.root)
    source = FolderSource(spark, args.folder)
    orders = CurrentOrders(lake, args.copied_on)
    orders.start(source.items, source.options)
    orders.catch_up(source.changes(ITEMS), source.changes(OPTIONS), args.date)
    roll_snapshots_forward(orders, lake)
    if args.curate:
        last_applied_date = orders.last_applied()
        if lake.finished_at(EXTRACT_LOG, last_applied_date) is None:
            extract(
                ChangedSource(source, args.copied_on, last_applied_date),
                lake,
                last_applied_date,
                resume=True,
            )
        return curate_current(orders, lake, args.rank_error)
    return orders.read().groupBy("changed_on").count().orderBy("changed_on")


def run_advance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge pending changes into the lake's latest raw extract, then curate and publish --date."""
    changes = {
        table: FolderSource(spark, args.folder).changes(table) for table in ORDER_TABLES
    }
    return catch_up_lake(
        Lake(spark, args.root),
        changes,
        args.date,
        args.names or marts.MARTS,
        args.rank_error,
    )


def run_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a table's new raw extracts into its history, and count the validity intervals by start date."""
    archive = RawArchive(Lake(spark, args.root), args.table)
    archive.add_pending()
    return archive.runs().groupBy("valid_from").count().orderBy("valid_from")


def run_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore a table's raw extract for --date to a new folder, using only its archived history."""
    RawArchive(Lake(spark, args.root), args.table).restore(args.date).write.mode(
        "errorifexists"
    ).parquet(args.output)
    return spark.read.parquet(args.output).groupBy().count()


def run_erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase long-inactive customers' personal data from all raw and curated partitions. This cannot be undone."""
    erased_count = erase_inactive_customers(
        Lake(spark, args.root), args.retention_days, args.rank_error
    )
    return create_dataframe(
        spark, [(erased_count,)], schemas.struct(erased_customers=schemas.BIGINT)
    )


def run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on the stored tables for --date, write its predictions, and show their column means."""
    lake = Lake(spark, args.root)
    job, *inputs = MODELS[args.model]
    return (
        job(*(lake.read(dataset, args.date) for dataset in inputs), lake, args.date)
        .groupBy()
        .avg()
    )


def run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over Parquet files arriving in <inbox>/<table>/, and show its output table when it ends."""
    job_class, inputs = STREAMING_JOBS[args.name]
    job = job_class(
        spark, Lake(spark, args.root).path(f"streams/{args.name}"), args.every
    )
    if args.full_copy and isinstance(job, LiveRestatements):
        source = FolderSource(spark, args.full_copy)
        job.load_full_copy(source.items, source.options)
    await_queries(
        job.start(
            *(
                read_file_stream(spark, f"{args.inbox}/{table}", schema)
                for table, schema in inputs.items()
            )
        )
    )
    return job.read()


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of source tables."""
    result = QUERIES[args.name](
        spark, args.folder, **parse_settings(args.name, dict(args.set))
    )
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        return spark.read.parquet(args.output)
    return result


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if bool(args.folder) == bool(args.jdbc_url):
        raise ValueError("give either --folder or --jdbc-url")
    if args.jdbc_url:
        password = (
            args.password_file.read_text(encoding="utf-8").rstrip("\r\n")
            if args.password_file
            else ""
        )
        jdbc_options = {
            "connections": args.connections,
            "properties": dict(args.jdbc_property),
        }
        return JdbcSource(
            spark, args.jdbc_url, args.user, password, args.schema, **jdbc_options
        )
    source = FolderSource(spark, args.folder, args.schema)
    return (
        ChangedSource(source, args.copied_on, args.date) if args.copied_on else source
    )
