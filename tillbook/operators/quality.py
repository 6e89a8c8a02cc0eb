"""Data quality checks for the source tables: profiling, validation and reconciliation."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.columns import by_name, flag, explode_rows
from tillbook.operators import ranks
from tillbook.operators.cleaning import (
    LINE_KEY,
    clean_items,
    has_line_key,
    parse_items,
    parse_options,
)
from tillbook.operators.skew import skew_aware_join
from tillbook.operators.sparse import sparse_join, split_by_keys
from tillbook.sources.folder import ITEMS, OPTIONS
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize

# Validation failures that exclude a row from the order table. Rows with any other failure are retained.
DROP_REASONS = ("null_order_id", "null_lineitem_id", "no_order")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and blank counts and max string length per column, in one scan per table."""
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        fields = df.schema.fields
        values = F.posexplode(
            F.array(*(_to_lossless_string(field) for field in fields))
        ).alias("position", "value")
        unpivoted_dfs.append(
            df.select(values).select(
                (F.col("position") + len(columns)).alias("number"), "value"
            )
        )
        columns += [
            (table_name, field.name, isinstance(field.dataType, StringType))
            for field in fields
        ]

    value = F.col("value")
    occurrences = F.col("count")
    column_stats = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(flag(value.isNull()) * occurrences).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(flag(F.trim(value) == "") * occurrences).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_metadata = create_dataframe(
        column_stats.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        schemas.struct(
            number=schemas.INT,
            table_name=schemas.STRING,
            column_name=schemas.STRING,
            is_text=schemas.BOOLEAN,
        ),
    )
    count_cols = ["row_count", "null_count", "distinct_count", "blank_count"]
    return (
        column_metadata.join(column_stats, "number", "left")
        .withColumns(
            {
                name: F.when(F.col("is_text"), F.col(name))
                for name in ("blank_count", "max_length")
            }
        )
        .fillna(0, count_cols)
        .select("table_name", "column_name", *count_cols, "max_length")
    )


def validate_items(items: DataFrame) -> DataFrame:
    """Annotate each item row with its first failed check as ``reason`` (null if valid) and a ``dropped`` flag."""
    reason = (
        _null_key_reason()
        .when(F.col("creation_ts").isNull(), "unreadable_time")
        .when(F.col("item_revenue").isNull(), "null_amount")
    )
    return _with_validation_result(parse_items(items), items.columns, reason)


def validate_options(options: DataFrame, items: DataFrame) -> DataFrame:
    """Annotate options like :func:`validate_items`, also flagging orphans whose order or line is not in ``items``."""
    item_keys, option_keys = (
        df.filter(has_line_key()).select(*LINE_KEY).distinct()
        for df in (items, options)
    )
    orphan_keys = materialize(option_keys.join(item_keys, list(LINE_KEY), "anti"))
    matched_order_ids, _ = split_by_keys(
        items.filter(has_line_key()).select("order_id"), orphan_keys, ["order_id"]
    )
    known_orders = matched_order_ids.distinct().withColumn(
        "_lack", F.lit("unknown_line")
    )
    # Only keys are shuffled to find the few missing lines; option rows with a matching line are not shuffled.
    orphan_reasons = materialize(
        skew_aware_join(orphan_keys, known_orders, ["order_id"], "left").fillna(
            {"_lack": "no_order"}
        )
    )
    annotated_options = sparse_join(
        parse_options(options), orphan_reasons, LINE_KEY, "left"
    )
    reason = F.coalesce(
        _null_key_reason(),
        "_lack",
        F.when(F.col("option_revenue").isNull(), "null_amount"),
    )
    return _with_validation_result(annotated_options, options.columns, reason)


def revenue_reconciliation(
    items: DataFrame, options: DataFrame, as_of: date
) -> DataFrame:
    """Break down both tables' row counts and revenue by reporting status (``fate``) to reconcile report totals.

    ``reported`` revenue appears in the restaurant table, ``undated`` and ``after_as_of`` revenue only in the
    dashboard's headline KPIs, and ``missing_key`` and ``no_order`` revenue in neither.
    """
    order_key = F.when(has_line_key(), F.col("order_id")).alias("order")
    item_rows = parse_items(items).select(
        order_key, "order_date", F.lit(1).alias("is_item"), "item_revenue"
    )
    option_rows = parse_options(options).select(
        order_key, F.lit(1).alias("is_option"), "option_revenue"
    )
    order_totals = (
        item_rows.unionByName(option_rows, allowMissingColumns=True)
        .groupBy("order")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("is_item").alias("item_rows"),
            F.count("is_option").alias("option_rows"),
            money.total("item_revenue").alias("item_revenue"),
            money.total("option_revenue").alias("option_revenue"),
        )
    )
    status = (
        F.when(F.col("order").isNull(), "missing_key")
        .when(F.col("item_rows") == 0, "no_order")
        .when(F.col("order_date").isNull(), "undated")
        .when(F.col("order_date") > as_of, "after_as_of")
        .otherwise("reported")
    )
    source_metrics = (
        {
            "source_table": table,
            "row_count": F.col(f"{prefix}_rows"),
            "amount": F.col(f"{prefix}_revenue"),
        }
        for table, prefix in ((ITEMS, "item"), (OPTIONS, "option"))
    )
    return (
        order_totals.select(status.alias("fate"), explode_rows(*source_metrics))
        .filter("row_count > 0")
        .groupBy("source_table", "fate")
        .agg(
            F.sum("row_count").alias("row_count"), money.total("amount").alias("amount")
        )
    )


def find_attribute_conflicts(items: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting non-null customer, restaurant, date or loyalty values.

    Four distinct counts would shuffle every line five times, so they are computed only for the few orders with
    more than one combination of these attributes.
    """
    attribute_cols = {
        "user_values": "user_id",
        "restaurant_values": "restaurant_id",
        "date_values": "order_date",
        "loyalty_values": "is_loyalty",
    }
    variants = materialize(
        clean_items(items)
        .groupBy("order_id", *attribute_cols.values())
        .agg(
            F.count("*").alias("row_count"),
            money.total("item_revenue").alias("item_revenue"),
        )
    )
    candidate_orders = (
        variants.groupBy("order_id").count().filter("count > 1").select("order_id")
    )
    return (
        skew_aware_join(variants, candidate_orders, ["order_id"], "semi")
        .groupBy("order_id")
        .agg(
            *(
                F.count_distinct(source_col).alias(name)
                for name, source_col in attribute_cols.items()
            ),
            F.sum("row_count").alias("row_count"),
            money.total("item_revenue").alias("item_revenue"),
        )
        .filter(F.greatest(*attribute_cols) > 1)
    )


def find_duplicate_lines(items: DataFrame) -> DataFrame:
    """Find duplicate line keys and the revenue each adds beyond its highest-revenue row.

    Duplicates are rare, so candidates are found by counting line key hashes, and only those rows are grouped by
    the full key. That step also removes false positives from hash collisions.
    """
    lines = items.filter(has_line_key()).withColumn("_hash", F.xxhash64(*LINE_KEY))
    duplicate_hashes = lines.groupBy("_hash").count().filter("count > 1")
    candidates, _ = split_by_keys(lines, duplicate_hashes, ["_hash"])
    versions = candidates.groupBy(*LINE_KEY, "item_price", "item_quantity").count()
    revenue = F.coalesce(money.line_amount("item_price", "item_quantity"), F.lit(0.0))
    total_revenue = money.total(revenue * F.col("count"))
    return (
        versions.groupBy(*LINE_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            total_revenue.alias("counted_revenue"),
            money.round_to_cents(total_revenue - F.max(revenue)).alias(
                "excess_revenue"
            ),
        )
        .filter("row_count > 1")
    )


def find_order_value_outliers(orders: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find orders more than ``iqr_multiplier`` interquartile ranges outside their restaurant's exact quartiles."""
    order_values = materialize(
        orders.select("order_id", "restaurant_id", "net_order_revenue")
    )
    value_col = "net_order_revenue"
    quartiles = materialize(
        ranks.compute_cumulative_counts(order_values, ["restaurant_id"], value_col)
        .groupBy("restaurant_id")
        .agg(
            ranks.quantile(value_col, 1, 4).alias("lower_quartile"),
            ranks.quantile(value_col, 3, 4).alias("upper_quartile"),
        )
    )
    q1 = money.to_cents("lower_quartile")
    q3 = money.to_cents("upper_quartile")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(money.to_cents(value_col) > q3 + margin, "high").when(
        money.to_cents(value_col) < q1 - margin, "low"
    )
    return (
        skew_aware_join(order_values, quartiles, ["restaurant_id"], null_safe=True)
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def _to_lossless_string(field: StructField) -> Column:
    """Cast a column to string without collapsing distinct values."""
    value = by_name(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def _null_key_reason() -> Column:
    order_id_reason = F.when(F.col("order_id").isNull(), "null_order_id")
    return order_id_reason.when(F.col("lineitem_id").isNull(), "null_lineitem_id")


def _with_validation_result(
    df: DataFrame, columns: list[str], reason: Column
) -> DataFrame:
    is_dropped = F.coalesce(F.col("reason").isin(*DROP_REASONS), F.lit(False))
    return df.select(*columns, reason.alias("reason")).withColumn("dropped", is_dropped)
