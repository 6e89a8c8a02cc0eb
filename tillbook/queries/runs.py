"""End-to-end job runs, each reporting on the output that it wrote to the lake."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.dates import each_day
from tillbook.operators import changes, reports
from tillbook.operators.rfm import EXACT
from tillbook.plans.audit import audit_curated, compute_control_totals, verify_extract
from tillbook.plans.curate import curate, curate_dates
from tillbook.plans.daily import run_daily_pipeline
from tillbook.plans.drill import stopped_after
from tillbook.plans.extract import ChangedSource, extract
from tillbook.queries.inputs import AS_OF, CHANGES_THROUGH, open_lake
from tillbook.session import run_concurrently
from tillbook.sources.catalog import CuratedCatalog
from tillbook.sources.folder import ORDER_TABLES, FolderSource
from tillbook.sources.lake import CURATED, LOCATION_PERFORMANCE, ORDER_FACT
from tillbook.sources.scratch import materialize


def extract_raw_tables(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Copy the three source tables into the raw layer, and return the run log.

    One row per table. Downstream jobs read only this copy, so they put no load on the database and can be rerun on
    the same rows. Nothing is cleaned or dropped. ``target_path`` is relative to the lake's root.
    """
    return extract(FolderSource(spark, folder), open_lake(spark, root), day)


def verify_raw_extract(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Extract one date, and verify with checksums that each raw table exactly matches its source.

    One row per table. ``identical`` detects values that changed during the copy, which a row count check would
    miss.
    """
    source = FolderSource(spark, folder)
    lake = open_lake(spark, root)
    extract(source, lake, day)
    return verify_extract(source, lake, day)


def build_curated_layer(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Extract and curate one date, and return the run log with each table's row count and total amount.

    One row per curated table. The control totals are read back from the written tables. ``amount`` sums net revenue,
    lifetime value, 90-day spend or revenue to date, depending on the table; the amounts of the snapshot and the
    restaurant table must match.
    """
    lake = open_lake(spark, root)
    extract(FolderSource(spark, folder), lake, day, ORDER_TABLES)
    run_log = curate(lake, day)
    totals = compute_control_totals(lake, [day], CURATED)
    return run_log.join(totals, "dataset").select(
        "dataset", "path", "as_of_date", "row_count", "amount"
    )


def curated_table_audit(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Extract and curate one date, and return the results of the cross-table consistency checks.

    One row per check. ``expected`` is measured on the upstream table and ``actual`` on the table derived from it,
    which exposes a partially overwritten date. A stored schema that differs from the declared one raises
    ``SchemaError``.
    """
    lake = open_lake(spark, root)
    extract(FolderSource(spark, folder), lake, day, ORDER_TABLES)
    curate(lake, day)
    return audit_curated(lake, day)


def register_curated_tables(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Register the previous day's tables in the catalog, add ``day``, and return row counts per visible partition.

    One row per table and as-of date. The second date is written directly to storage after the tables are
    registered, as in every run after the first. It becomes visible in the catalog only through partition discovery.
    """
    lake = open_lake(spark, root)
    catalog = CuratedCatalog(lake)
    previous_day = day - timedelta(1)
    extract(FolderSource(spark, folder), lake, day, ORDER_TABLES)
    curate(lake, day, as_of=previous_day)
    catalog.declare()
    curate(lake, day, facts_from=previous_day)
    catalog.discover_partitions()
    tables = {dataset.name: catalog.table(dataset) for dataset in CURATED}
    partition_counts = (
        reports.count_rows_by_partition(table).select(
            F.lit(name).alias("dataset"),
            "as_of_date",
            "row_count",
            F.lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, partition_counts)


def daily_run_to_dashboard(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Run the daily pipeline with exact RFM cut-offs, and return all five reports as one feed.

    One row per report and position. This is what a scheduler runs each morning. Each report maps its key to
    ``label``, its count to ``quantity`` and its monetary value to ``amount``, so one feed serves the whole dashboard.
    """
    return run_daily_pipeline(
        FolderSource(spark, folder), open_lake(spark, root), day, rank_error=EXACT
    )


def daily_run_restart(
    spark: SparkSession, folder: str, day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Test failure recovery: run ``day``, fail and resume both jobs of the next day, and return all control totals.

    One row per run date and dataset. A failure is injected after one table in the extract job and after two in the
    curate job. The totals must match an uninterrupted run, which shows that resuming is safe on this storage.
    """
    lake = open_lake(spark, root)
    base_source = FolderSource(spark, folder)
    next_day = day + timedelta(1)
    extract(base_source, lake, day)
    curate(lake, day)

    updated_source = ChangedSource(base_source, day, next_day)
    with stopped_after(lake, tables=1) as failing_lake:
        extract(updated_source, failing_lake, next_day)
    extract(updated_source, lake, next_day, resume=True)
    with stopped_after(lake, tables=2) as failing_lake:
        curate(failing_lake, next_day)
    curate(lake, next_day, resume=True)
    return compute_control_totals(lake, [day, next_day])


def validate_partition_counts(
    spark: SparkSession, folder: str, first_day: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write three daily fact table partitions, rewrite the second, and return the row count of each.

    One row per as-of date, latest first. Each partition holds all orders known as of that date. A doubled count
    would mean that the rerun appended instead of overwriting.
    """
    lake = open_lake(spark, root)
    source = FolderSource(spark, folder)
    days = each_day(first_day, first_day + timedelta(2))
    change_feeds = [
        changes.arrived(source.changes(table), days[-1]) for table in ORDER_TABLES
    ]
    initial_states, versions = run_concurrently(
        spark,
        lambda: materialize(changes.initial_states(source.items, source.options)),
        lambda: materialize(changes.sent_versions(*change_feeds)),
    )

    def write_fact_partition(day: date) -> None:
        lake.write(ORDER_FACT, day, changes.orders_after(initial_states, versions, day))

    run_concurrently(spark, *(partial(write_fact_partition, day) for day in days))
    write_fact_partition(days[1])
    return reports.count_rows_by_partition(lake.read(ORDER_FACT))


def restate_curated_date(
    spark: SparkSession,
    folder: str,
    day: date = AS_OF,
    newer: date = CHANGES_THROUGH,
    root: str | None = None,
) -> DataFrame:
    """Curate ``day`` and the previous day, restate ``day`` from a newer extract, and return the restaurant table.

    One row per restaurant and as-of date. This applies late-arriving and corrected orders to a past date. The previous
    day keeps its original values. Orders without change records are identical in both extracts and are built once.
    """
    lake = open_lake(spark, root)
    source = FolderSource(spark, folder)
    extract(source, lake, day, ORDER_TABLES)
    run_concurrently(
        spark,
        partial(curate_dates, lake, day, [day - timedelta(1), day]),
        partial(extract, ChangedSource(source, day, newer), lake, newer, ORDER_TABLES),
    )
    changed_ids = changes.changed_order_ids(
        changes.arrived(source.changes(table), newer) for table in ORDER_TABLES
    )
    curate(lake, newer, as_of=day, changed_orders=changed_ids)
    return lake.read(LOCATION_PERFORMANCE)
