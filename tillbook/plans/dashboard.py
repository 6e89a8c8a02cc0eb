"""Read-only dashboard over an existing lake."""

from pyspark.sql import DataFrame

from tillbook.dates import DateLike, as_date
from tillbook.operators import reports
from tillbook.sources import files
from tillbook.sources.lake import (
    CUSTOMER_RFM,
    LOCATION_PERFORMANCE,
    ORDER_FACT,
    Dataset,
    Lake,
)
from tillbook.sources.literal import create_dataframe


def read_dashboard(lake: Lake, as_of: DateLike) -> DataFrame:
    """Build the five reports for one date using only its three stored partitions. Nothing is written.

    A date that was never written is treated as empty, so only the headline appears, with no orders. A partially
    written partition raises an error, since its metrics would be wrong.
    """
    day = as_date(as_of)

    def read_partition_or_empty(dataset: Dataset) -> DataFrame:
        partition_exists = files.exists(lake.spark, lake.path(dataset.partition(day)))
        return (
            lake.read(dataset, day)
            if partition_exists
            else create_dataframe(lake.spark, [], dataset.schema)
        )

    return reports.build_dashboard(
        *map(read_partition_or_empty, (ORDER_FACT, CUSTOMER_RFM, LOCATION_PERFORMANCE)),
        day
    )
