"""Reconciliation and schema checks for the tables in the lake."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.dates import DateLike
from tillbook.functions import money
from tillbook.operators.audit import reconcile_copy, reconcile_tables
from tillbook.schemas import SchemaError
from tillbook.sources.folder import ITEMS, OPTIONS, SOURCE_TABLES, Source
from tillbook.sources.lake import (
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

RAW_DATASETS = tuple(raw_dataset(table) for table in SOURCE_TABLES)


class AuditError(RuntimeError):
    """Raised when stored tables are inconsistent with each other or with their source."""


def verify_extract(
    source: Source, lake: Lake, day: DateLike, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Re-read the source and report whether each table's raw copy contains exactly the same rows.

    Comparing row counts alone would miss rows that changed while parallel connections were reading them.
    """
    checks = (
        reconcile_copy(source.read(table), lake.read(raw_dataset(table), day)).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, checks)


def audit_curated(lake: Lake, as_of: DateLike) -> DataFrame:
    """Return the cross-table checks, or raise ``SchemaError`` if a stored table differs from its declared schema."""
    tables = [lake.read(dataset, as_of) for dataset in CURATED]
    for dataset in CURATED:
        stored_schema = lake.spark.read.parquet(
            lake.path(dataset.partition(as_of))
        ).schema.simpleString()
        declared_schema = dataset.file_schema.simpleString()
        if stored_schema != declared_schema:
            raise SchemaError(
                f"{dataset.name} is stored as {stored_schema} but declared as {declared_schema}"
            )
    return reconcile_tables(*tables)


def require_checks_passed(checks: DataFrame) -> DataFrame:
    """Return the eight checks from :func:`audit_curated` if all passed, or raise an error listing the failures."""
    results = checks.orderBy("check_name").collect()
    failures = [
        f"{row.check_name}: expected {row.expected}, found {row.actual}"
        for row in results
        if not row.passed
    ]
    if failures:
        raise AuditError("; ".join(failures))
    return create_dataframe(checks.sparkSession, results, checks.schema)


def compute_control_totals(
    lake: Lake,
    days: Sequence[date],
    datasets: Sequence[Dataset] = (*RAW_DATASETS, *CURATED),
) -> DataFrame:
    """Compute row counts and monetary totals per date for raw and curated tables, for comparing runs."""
    amount_columns = {
        ITEMS: money.line_amount("item_price", "item_quantity"),
        OPTIONS: money.line_amount("option_price", "option_quantity"),
        ORDER_FACT.name: "net_order_revenue",
        CUSTOMER_SNAPSHOT.name: "ltv_to_date",
        CUSTOMER_RFM.name: "monetary_90d",
        LOCATION_PERFORMANCE.name: "revenue_to_date",
    }
    totals = (
        lake.read(dataset, day).agg(
            F.lit(day).alias("run_date"),
            F.lit(dataset.name).alias("dataset"),
            F.count("*").alias("row_count"),
            money.total_or_null(amount_columns.get(dataset.name, F.lit(None))).alias(
                "amount"
            ),
        )
        for day in days
        for dataset in datasets
    )
    return reduce(DataFrame.unionByName, totals)
