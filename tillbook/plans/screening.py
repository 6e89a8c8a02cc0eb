"""The validation job: split raw order rows into those the curate job accepts and those it drops."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.dates import DateLike, as_date
from tillbook.operators import quality
from tillbook.operators.cleaning import LINE_KEY
from tillbook.session import run_concurrently
from tillbook.sources.folder import ITEMS, OPTIONS
from tillbook.sources.lake import Dataset, Lake


def validated_dataset(table: str) -> Dataset:
    """A table's screened rows; each date has a ``destination=accepted`` and a ``destination=quarantine`` folder."""
    return Dataset(f"screened/{table}", date_column="extract_date")


def validate_and_quarantine(
    items: DataFrame, options: DataFrame, lake: Lake, extract_date: DateLike
) -> DataFrame:
    """Write each full row to its table's accepted or quarantine partition, and return the rows that failed a check.

    A single write fills both partitions, so together they always match the input. Accepted rows also keep ``reason``.
    """
    day = as_date(extract_date)

    def write_and_get_failures(
        table: str, column_prefix: str, validated_df: DataFrame
    ) -> DataFrame:
        dataset = validated_dataset(table)
        routed_df = validated_df.withColumn(
            "destination", F.when(F.col("dropped"), "quarantine").otherwise("accepted")
        )
        lake.write(dataset, day, routed_df, subfolders=["destination"])
        stored_df = lake.spark.read.schema(routed_df.schema).parquet(
            lake.path(dataset.partition(day))
        )
        return stored_df.filter(F.col("reason").isNotNull()).select(
            F.lit(table).alias("source_table"),
            *LINE_KEY,
            F.col(f"{column_prefix}_price").alias("price"),
            F.col(f"{column_prefix}_quantity").alias("quantity"),
            "reason",
            "dropped",
        )

    item_failures_df, option_failures_df = run_concurrently(
        lake.spark,
        partial(write_and_get_failures, ITEMS, "item", quality.validate_items(items)),
        partial(
            write_and_get_failures,
            OPTIONS,
            "option",
            quality.validate_options(options, items),
        ),
    )
    return item_failures_df.unionByName(option_failures_df)
