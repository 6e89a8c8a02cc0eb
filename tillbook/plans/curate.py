"""The curate job: build four curated tables and a run log from one raw extract.

Each table is built from its stored upstream table, so the raw rows are parsed and grouped once and all four
tables derive from the same set of orders.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dates import DateLike, as_date, distinct_dates
from tillbook.operators.buckets import bucket_tables
from tillbook.operators.cleaning import (
    REQUIRED_ITEM_COLUMNS,
    REQUIRED_OPTION_COLUMNS,
    has_line_key,
)
from tillbook.operators.locations import compute_location_performance
from tillbook.operators.orders import order_fact
from tillbook.operators.rfm import DAILY_RANK_ERROR, build_customer_rfm
from tillbook.operators.snapshots import build_customer_snapshot
from tillbook.operators.sparse import split_by_keys
from tillbook.session import run_concurrently
from tillbook.sources.folder import ITEMS, OPTIONS, ORDER_TABLES
from tillbook.sources.lake import (
    CURATE_LOG,
    CURATED,
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Dataset,
    Lake,
    raw_dataset,
)
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Workspace

logger = logging.getLogger(__name__)


def curate(
    lake: Lake,
    extract_date: DateLike,
    as_of: DateLike | None = None,
    rank_error: float = DAILY_RANK_ERROR,
    resume: bool = False,
    facts_from: DateLike | None = None,
    changed_orders: DataFrame | None = None,
) -> DataFrame:
    """Build the curated tables for one as-of date, write the run log last, and return that log.

    A rerun overwrites only that date's partitions.

    Args:
        as_of: Defaults to the extract date. An earlier date is restated with late-arriving and corrected orders.
        rank_error: Allowed rank error of the RFM cut-offs; 0 makes them exact.
        resume: Reuse tables that an interrupted attempt completed with identical inputs and settings. These are
            recorded as each table's origin, so a different extract date or rank error triggers a rebuild.
        facts_from: Another as-of date whose orders are copied instead of rebuilt. Unless ``changed_orders`` is
            given, it must have been curated from the same extract.
        changed_orders: Materialized rows with the ``order_id`` of every order that now differs from the fact table
            of ``facts_from`` (by default, this date). These are rebuilt from the extract; the rest are copied.
    """
    extract_date = as_date(extract_date)
    day = extract_date if as_of is None else as_date(as_of)
    items, options = read_raw_orders(lake, extract_date)

    def build_table(
        dataset: Dataset,
        build_df: Callable[[], DataFrame],
        *inputs: tuple[Dataset, date],
        **settings,
    ) -> DataFrame:
        # The origin includes the last run log, so resuming never reuses tables from an earlier, completed run.
        origin = {
            upstream.partition(input_date): lake.write_id(upstream, input_date)
            for upstream, input_date in (*inputs, (CURATE_LOG, day))
        } | settings
        if not (resume and lake.origin(dataset, day) == origin):
            lake.write(dataset, day, build_df())
            lake.record_origin(dataset, day, origin)
            logger.info("wrote %s", dataset.partition(day))
        return lake.read(dataset, day)

    def build_facts(workspace: Workspace) -> DataFrame:
        if facts_from is not None and changed_orders is None:
            return _read_order_facts(lake, as_date(facts_from), extract_date)
        raw_tables = [
            items.select(*REQUIRED_ITEM_COLUMNS),
            options.select(*REQUIRED_OPTION_COLUMNS),
        ]
        raw_tables = [df.filter(has_line_key()) for df in raw_tables]
        if changed_orders is None:
            tables = bucket_tables(raw_tables, "order_id", workspace.store)
        else:
            tables = [_split_by_orders(df, changed_orders)[0] for df in raw_tables]
        # A second scan keeps shuffled rows narrow, which is only worthwhile if the whole extract must be shuffled.
        single_scan = tables[0] is not raw_tables[0]
        new_facts = order_fact(*tables, day, single_scan)
        if changed_orders is None:
            return new_facts
        _, unchanged_facts = _split_by_orders(
            lake.read(ORDER_FACT, facts_from or day), changed_orders
        )
        return unchanged_facts.unionByName(
            schemas.conform_to_schema(new_facts, ORDER_FACT.schema, ORDER_FACT.name)
        )

    with Workspace() as workspace:
        orders = build_table(
            ORDER_FACT,
            lambda: build_facts(workspace),
            *((raw_dataset(table), extract_date) for table in ORDER_TABLES),
        )

    def build_customers() -> None:
        snapshot = build_table(
            CUSTOMER_SNAPSHOT,
            lambda: build_customer_snapshot(orders, day),
            (ORDER_FACT, day),
        )
        build_table(
            CUSTOMER_RFM,
            lambda: build_customer_rfm(snapshot, rank_error),
            (CUSTOMER_SNAPSHOT, day),
            rank_error=rank_error,
        )

    def build_locations() -> None:
        build_table(
            LOCATION_PERFORMANCE,
            lambda: compute_location_performance(orders, day),
            (ORDER_FACT, day),
        )

    run_concurrently(lake.spark, build_customers, build_locations)
    return write_curate_log(lake, extract_date, day)


def curate_dates(
    lake: Lake,
    extract_date: DateLike,
    dates: Iterable[DateLike],
    rank_error: float = DAILY_RANK_ERROR,
    resume: bool = False,
) -> DataFrame:
    """Run :func:`curate` for several as-of dates, reading the raw extract only once, and return their logs."""
    first_date, *remaining_dates = distinct_dates(dates)
    curate(lake, extract_date, first_date, rank_error, resume)
    for day in remaining_dates:
        curate(lake, extract_date, day, rank_error, resume, facts_from=first_date)
    return lake.read(CURATE_LOG, first_date, *remaining_dates)


def write_curate_log(lake: Lake, extract_date: date, as_of: date) -> DataFrame:
    """Record that all four tables of an as-of date are complete, and return that run log."""
    entries = [
        (dataset.name, dataset.folder, extract_date, as_of) for dataset in CURATED
    ]
    return lake.store(
        CURATE_LOG,
        as_of,
        create_dataframe(lake.spark, entries, CURATE_LOG.schema).coalesce(1),
    )


def read_raw_orders(lake: Lake, extract_date: DateLike) -> tuple[DataFrame, DataFrame]:
    """Read an extract's raw items and options, failing fast if a partition or required column is missing."""
    return (
        schemas.require_columns(
            lake.read(raw_dataset(ITEMS), extract_date), REQUIRED_ITEM_COLUMNS, ITEMS
        ),
        schemas.require_columns(
            lake.read(raw_dataset(OPTIONS), extract_date),
            REQUIRED_OPTION_COLUMNS,
            OPTIONS,
        ),
    )


def has_current_facts(lake: Lake, as_of: date, extract_date: date) -> bool:
    """Return whether the fact table for an as-of date was built from the extract's current files."""
    write_ids = {
        raw_dataset(table).partition(extract_date): lake.write_id(
            raw_dataset(table), extract_date
        )
        for table in ORDER_TABLES
    }
    return write_ids.items() <= lake.origin(ORDER_FACT, as_of).items()


def _split_by_orders(df: DataFrame, orders: DataFrame) -> list[DataFrame]:
    """Split ``df`` into rows that may belong to one of the ``orders`` and rows that do not.

    IDs are cast to the fact table's type, so an order lands on the same side of the split in every table. An exact
    join is therefore unnecessary: a false positive is simply rebuilt with the same result.
    """
    key = F.col("order_id").cast(ORDER_FACT.schema["order_id"].dataType).alias("_order")
    return [
        part.drop("_order")
        for part in split_by_keys(df.select("*", key), orders.select(key), ["_order"])
    ]


def _read_order_facts(lake: Lake, as_of: date, extract_date: date) -> DataFrame:
    if not has_current_facts(lake, as_of, extract_date):
        raise ValueError(
            f"{as_of} has not been curated from the present extract of {extract_date}"
        )
    return lake.read(ORDER_FACT, as_of)
