"""Exact ranks and quantiles that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.sources.scratch import materialize

# Values are integers or whole cents, so a band of this width holds at most 6,400 distinct values. The band count
# also stays small: a million distinct bands would require absolute values summing to over ten trillion.
BAND_WIDTH = 64


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its cumulative count in ascending order.

    ``ties`` counts rows equal to the value, and ``through`` counts rows less than or equal to it. ``population``
    and ``value_total`` are the count and sum of the group's non-null values.

    Rows are pre-aggregated by value, which reduces skew from ties and hot keys before the shuffle. The running
    count is then computed at two levels, across a group's bands and within each band, so a task processes either
    one row per band or the values of a single band. Scans the input twice.
    """
    banded = df.filter(F.col(value_col).isNotNull()).withColumn(
        "band", F.floor(F.col(value_col) / BAND_WIDTH)
    )
    value_counts = banded.groupBy(*group_cols, "band", value_col).agg(
        F.count("*").alias("ties")
    )
    band_totals = banded.groupBy(*group_cols, "band").agg(
        F.count("*").alias("size"), money.total(value_col).alias("amount")
    )
    running_window = Window.partitionBy(*group_cols).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each band gets an offset row with a null value, which sorts first and holds the row count of all lower bands.
    band_offsets = band_totals.select(
        *group_cols,
        "band",
        (F.sum("size").over(running_window) - F.col("size")).alias("ties"),
        F.sum("size").over(group_window).alias("population"),
        money.total("amount", group_window).alias("value_total"),
    )
    band_window = (
        Window.partitionBy(*group_cols, "band")
        .orderBy(F.asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        value_counts.unionByName(band_offsets, allowMissingColumns=True)
        .select(
            *group_cols,
            value_col,
            "ties",
            F.sum("ties").over(band_window).alias("through"),
            F.first("population").over(band_window).alias("population"),
            F.first("value_total").over(band_window).alias("value_total"),
        )
        .filter(F.col(value_col).isNotNull())
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Return a nearest-rank quantile aggregate over the output of :func:`compute_cumulative_counts`.

    Selects the value at rank ``ceil(population * numerator / denominator)``.
    """
    return F.expr(
        f"min({value_col}) FILTER (WHERE through * {denominator} >= population * {numerator})"
    )


def median(value_col: str) -> Column:
    """Return a median aggregate over the output of :func:`compute_cumulative_counts`.

    Averages the two middle values when the count is even.
    """
    return (
        quantile(value_col, 1, 2)
        + F.expr(f"min({value_col}) FILTER (WHERE through * 2 > population)")
    ) / 2


def with_global_row_number(df: DataFrame, *order: Column) -> DataFrame:
    """Add a 1-based global row number as ``place``, numbering range partitions in parallel.

    The sort order must have no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    local_row_number = (
        F.row_number().over(Window.partitionBy("range").orderBy(*order)).cast("bigint")
    )
    return partitioned.select(
        *df.columns, (F.get(F.lit(offsets), "range") + local_row_number).alias("place")
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their row number as ``position``.

    Spark applies the limit within each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
