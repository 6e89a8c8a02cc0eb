"""Queries for the individual curated tables and their intermediate steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, rfm
from tillbook.operators.locations import compute_location_performance
from tillbook.operators.orders import order_fact
from tillbook.operators.snapshots import build_customer_snapshot
from tillbook.queries.inputs import (
    AS_OF,
    open_lake,
    load_orders,
    load_customer_snapshot,
)
from tillbook.sources.folder import FolderSource
from tillbook.sources.lake import (
    CUSTOMER_RFM,
    CUSTOMER_SNAPSHOT,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines that have both ids, with parsed creation timestamps and computed revenue.

    One row per valid item row. Duplicates are kept. ``creation_ts`` and its UTC date ``order_date`` are null if the
    POS timestamp cannot be parsed, and ``item_revenue`` is null if the price or quantity is missing.
    """
    return cleaning.clean_items(FolderSource(spark, folder).items).select(
        *cleaning.LINE_KEY,
        "user_id",
        "restaurant_id",
        "is_loyalty",
        "creation_ts",
        "order_date",
        "item_revenue"
    )


def clean_order_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return options that have both ids, with their revenue and a discount flag.

    One row per valid option row. Duplicates and options with no matching order line are kept. The discount flag
    is based on price alone.
    """
    return cleaning.clean_options(FolderSource(spark, folder).options).select(
        *cleaning.REQUIRED_OPTION_COLUMNS, "option_revenue", "is_discount_option"
    )


def fact_order_revenue(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write and return net revenue per order, aggregated from its lines and options.

    One row per order. All source orders are kept, including undated ones; ``as_of`` only sets the partition. Conflicts
    between lines resolve to the smallest ids and the earliest date. See ``docs/tables.md`` for the full rules.
    """
    source = FolderSource(spark, folder)
    return open_lake(spark, root).store(
        ORDER_FACT, as_of, order_fact(source.items, source.options, as_of)
    )


def customer_daily_snapshot(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write and return lifetime value, loyalty and rolling 30, 60 and 90 day spend per customer.

    One row per customer. Only orders dated on or before ``as_of`` count, and window bounds are inclusive. Guests
    are grouped under a null customer id, with lifetime metrics but no rolling metrics.
    """
    return open_lake(spark, root).store(
        CUSTOMER_SNAPSHOT,
        as_of,
        build_customer_snapshot(load_orders(spark, folder), as_of),
    )


def customer_rfm_daily(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    root: str | None = None,
    rank_error: float = rfm.DAILY_RANK_ERROR,
) -> DataFrame:
    """Write and return each customer's RFM scores and segment, using approximate quintiles by default.

    One row per customer. Scores range from 1 to 5, with 5 for the most recent, frequent or valuable quintile. Cut-offs
    have a relative rank error of up to ``rank_error``, which allows computing all twelve in a single pass.
    """
    rfm_df = rfm.build_customer_rfm(
        load_customer_snapshot(spark, folder, as_of), rank_error
    )
    return open_lake(spark, root).store(CUSTOMER_RFM, as_of, rfm_df)


def customer_rfm_exact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return deterministic RFM scores and segments based on exact quintiles.

    One row per customer. Use this to compare dates: with approximate cut-offs, a customer near a boundary can change
    segment without any change in behaviour.
    """
    return rfm.build_customer_rfm(load_customer_snapshot(spark, folder, as_of))


def rfm_cutoffs_exact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the exact quintile cut-offs for recency, frequency and spend across all customers.

    One row per measure and quintile. Cut-offs are observed values and are never interpolated.
    Customers above the nth cut-off rank above the lowest n quintiles.
    """
    return rfm.list_cutoffs(load_customer_snapshot(spark, folder, as_of)).select(
        "measure", "quintile", "cutoff"
    )


def rfm_cutoffs_approx(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the approximate quintile cut-offs used for daily scoring, with the customer count.

    One row per measure and quintile. Compare with ``rfm_cutoffs_exact`` to measure the approximation error. Each
    cut-off is an observed value with a relative rank error of at most 0.1%.
    """
    cutoffs_df = rfm.list_cutoffs(
        build_customer_snapshot(load_orders(spark, folder), as_of), rfm.DAILY_RANK_ERROR
    )
    return cutoffs_df.select("measure", "quintile", "customers", "cutoff")


def location_daily_perf(
    spark: SparkSession, folder: str, as_of: date = AS_OF, root: str | None = None
) -> DataFrame:
    """Write and return revenue, orders, order value, loyalty share and discounted orders per restaurant.

    One row per restaurant. All metrics cover the full history through ``as_of``. Orders without a restaurant
    are grouped under a null id, so the totals reconcile with the customer snapshot.
    """
    performance_df = compute_location_performance(load_orders(spark, folder), as_of)
    return open_lake(spark, root).store(LOCATION_PERFORMANCE, as_of, performance_df)
