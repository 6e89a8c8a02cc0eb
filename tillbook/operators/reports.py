"""Dashboard reports. Each takes a curated table and reads only the partition for its as-of date."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.rfm import CHURN_RISK, MEASURES

CHURN_LIST_LENGTH = 50
TOP_LOCATIONS_LENGTH = 25


def kpi_summary(fact: DataFrame, as_of: date) -> DataFrame:
    """Return order count, revenue and average order value (0, null and null if there are no orders).

    Unlike the restaurant table, this includes undated and future-dated orders.
    """
    return _filter_as_of(fact, as_of).agg(*_order_metrics())


def discount_effectiveness(fact: DataFrame, as_of: date) -> DataFrame:
    """Return the :func:`kpi_summary` metrics for discounted and non-discounted orders, discounted first."""
    return (
        _filter_as_of(fact, as_of)
        .groupBy("has_discount")
        .agg(*_order_metrics())
        .orderBy(F.desc("has_discount"))
    )


def segment_distribution(rfm: DataFrame, as_of: date) -> DataFrame:
    """Count customers per segment, largest segment first."""
    segment_counts = (
        _filter_as_of(rfm, as_of)
        .groupBy("segment")
        .agg(F.count("*").alias("customers"))
    )
    return segment_counts.orderBy(*_descending_order("customers", "segment"))


def churn_risk_list(
    rfm: DataFrame, as_of: date, length: int = CHURN_LIST_LENGTH
) -> DataFrame:
    """Return the churn-risk customers who have been inactive the longest."""
    at_risk = (
        _filter_as_of(rfm, as_of)
        .filter(F.col("segment") == CHURN_RISK)
        .select("user_id", *MEASURES)
    )
    return at_risk.orderBy(*_descending_order("recency_days", "user_id")).limit(length)


def top_locations(
    locations: DataFrame, as_of: date, length: int = TOP_LOCATIONS_LENGTH
) -> DataFrame:
    """Return the top restaurants by revenue to date."""
    return (
        _filter_as_of(locations, as_of)
        .orderBy(*_descending_order("revenue_to_date", "restaurant_id"))
        .limit(length)
    )


def count_rows_by_partition(df: DataFrame) -> DataFrame:
    """Count the rows in each ``as_of_date`` partition of a curated table, latest date first."""
    return (
        df.groupBy("as_of_date")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("as_of_date"))
    )


def build_dashboard(
    fact: DataFrame, rfm: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    """Union all five reports into one table of ``report``, ``row_position``, ``label``, ``quantity`` and ``amount``."""
    # (report function, input table, sort column, label column, quantity column, amount column)
    report_specs = [
        (kpi_summary, fact, "orders", None, "orders", "revenue"),
        (segment_distribution, rfm, "customers", "segment", "customers", None),
        (
            churn_risk_list,
            rfm,
            "recency_days",
            "user_id",
            "recency_days",
            "monetary_90d",
        ),
        (
            top_locations,
            locations,
            "revenue_to_date",
            "restaurant_id",
            "orders_to_date",
            "revenue_to_date",
        ),
        (
            discount_effectiveness,
            fact,
            "has_discount",
            "has_discount",
            "orders",
            "revenue",
        ),
    ]
    column_types = {
        "ordered_by": "double",
        "label": "string",
        "quantity": "bigint",
        "amount": "double",
    }
    report_dfs = [
        report_func(df, as_of).select(
            F.lit(report_func.__name__).alias("report"),
            *(
                (F.col(source_col) if source_col else F.lit(None))
                .cast(data_type)
                .alias(name)
                for source_col, (name, data_type) in zip(
                    source_cols, column_types.items()
                )
            ),
        )
        for report_func, df, *source_cols in report_specs
    ]
    report_window = Window.partitionBy("report").orderBy(
        *_descending_order("ordered_by", "label")
    )
    return reduce(DataFrame.unionByName, report_dfs).select(
        "report",
        F.row_number().over(report_window).alias("row_position"),
        "label",
        "quantity",
        "amount",
    )


def _filter_as_of(df: DataFrame, as_of: date) -> DataFrame:
    return df.filter(F.col("as_of_date") == as_of).drop("as_of_date")


def _order_metrics() -> list[Column]:
    order_count = F.count("*")
    revenue = money.total_or_null("net_order_revenue")
    return [
        order_count.alias("orders"),
        revenue.alias("revenue"),
        F.try_divide(revenue, order_count).alias("aov"),
    ]


def _descending_order(sort_col: str, tiebreaker_col: str) -> list[Column]:
    return [F.desc_nulls_last(sort_col), F.asc_nulls_last(tiebreaker_col)]
