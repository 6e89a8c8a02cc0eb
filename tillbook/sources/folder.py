"""Source tables stored as ``<table>.parquet`` files or folders under a common parent folder."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

ITEMS = "order_items"
OPTIONS = "order_item_options"
CALENDAR = "date_dim"
ORDER_TABLES = (ITEMS, OPTIONS)
SOURCE_TABLES = (*ORDER_TABLES, CALENDAR)
# Reference tables that are maintained outside the order database and are not extracted.
RESTAURANTS = "restaurants"
CAMPAIGNS = "discount_campaigns"


class Source(Protocol):
    """Interface for sources that the extract job reads tables from."""

    database_schema: str

    def read(self, table: str) -> DataFrame:
        """Read the full table with its source schema."""


@dataclass
class FolderSource:
    """An export of the order database. Each table's daily changes are stored in ``<table>_delta.parquet``."""

    spark: SparkSession
    folder: str
    database_schema: str = "dbo"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )

    def changes(self, table: str) -> DataFrame:
        """Read a table's rows for new and updated orders, each tagged with its ``extract_date``."""
        return self.read(f"{table}_delta")

    @cached_property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @cached_property
    def options(self) -> DataFrame:
        return self.read(OPTIONS)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read(CALENDAR)
