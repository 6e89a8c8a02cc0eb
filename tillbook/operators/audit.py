"""Reconciliation checks between a copy and its source, and across the four curated tables for one date."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.columns import by_name, explode_rows


def reconcile_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts and whether the tables match on the source's columns.

    Each side is reduced to a checksum (the sum of its row hashes), so no rows are shuffled and order is irrelevant.
    """
    columns = [by_name(name) for name in source.columns]
    # xxhash64 skips nulls, so include null flags to detect a value that has shifted into an adjacent null column.
    row_hash = (
        F.xxhash64(*columns, *(column.isNull() for column in columns))
        .cast("decimal(20)")
        .alias("hash")
    )
    hashes = source.select(F.lit(1).alias("side"), row_hash).union(
        target.select(F.lit(-1), row_hash)
    )
    source_rows, copied_rows = (F.count_if(F.col("side") == side) for side in (1, -1))
    checksums_match = F.zeroifnull(F.sum(F.col("side") * F.col("hash"))) == 0
    return hashes.agg(
        source_rows.alias("source_rows"),
        copied_rows.alias("copied_rows"),
        ((source_rows == copied_rows) & checksums_match).alias("identical"),
    )


def reconcile_tables(
    fact: DataFrame, snapshot: DataFrame, rfm: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per check with the expected value from upstream, the actual value, and whether they match.

    Each table is read once. Expected order totals include only fact rows dated on or before the as-of date.
    """
    in_scope = F.col("order_date") <= F.col("as_of_date")
    orders_to_date = F.count_if(in_scope)
    revenue_to_date = money.total_where(in_scope, "net_order_revenue")
    row_count = F.count("*")
    table_metrics = [
        _compute_check_metrics(
            fact,
            expected={
                "order_keys": row_count,
                "customer_orders": orders_to_date,
                "customer_revenue": revenue_to_date,
                "location_orders": orders_to_date,
                "location_revenue": revenue_to_date,
                "location_discounts": F.count_if(
                    in_scope & (F.col("has_discount") == 1)
                ),
            },
            actual={"order_keys": F.count_distinct("order_id")},
        ),
        _compute_check_metrics(
            snapshot,
            expected={
                "rfm_customers": row_count,
                "rfm_spend": money.total("spend_last_90d"),
            },
            actual={
                "customer_orders": F.sum("orders_to_date"),
                "customer_revenue": money.total("ltv_to_date"),
            },
        ),
        _compute_check_metrics(
            rfm,
            expected={},
            actual={
                "rfm_customers": row_count,
                "rfm_spend": money.total("monetary_90d"),
            },
        ),
        _compute_check_metrics(
            locations,
            expected={},
            actual={
                "location_orders": F.sum("orders_to_date"),
                "location_revenue": money.total("revenue_to_date"),
                "location_discounts": F.sum("discounted_orders_to_date"),
            },
        ),
    ]
    return (
        reduce(DataFrame.unionByName, table_metrics)
        .groupBy("check_name")
        .agg(
            *(
                money.total_where(F.col("side") == side, "figure").alias(side)
                for side in ("expected", "actual")
            )
        )
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def _compute_check_metrics(table: DataFrame, **sides: dict[str, Column]) -> DataFrame:
    metrics = {
        (side, check): metric
        for side, checks in sides.items()
        for check, metric in checks.items()
    }
    totals = table.agg(
        *(metric.cast("double").alias("_".join(key)) for key, metric in metrics.items())
    )
    return totals.select(
        explode_rows(
            *(
                {"side": side, "check_name": check, "figure": F.col(f"{side}_{check}")}
                for side, check in metrics
            )
        )
    )
