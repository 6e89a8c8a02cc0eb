"""Register the curated datasets as catalog tables so SQL queries and dashboards can reference them by name."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources import files
from tillbook.sources.lake import CURATED, Dataset, Lake


class CuratedCatalog:
    """A namespace of external tables backed by one lake. Dropping a table does not delete its files.

    ``namespace`` defaults to a name derived from the lake root, so two lakes never share tables.
    """

    def __init__(self, lake: Lake, namespace: str | None = None):
        if namespace is None:
            namespace = (
                f"tillbook_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
            )
        if not (namespace.isascii() and namespace.isidentifier()):
            raise ValueError(f"not a namespace name: {namespace!r}")
        self.lake = lake
        self.spark = lake.spark
        self.namespace = namespace

    def name(self, dataset: Dataset) -> str:
        return f"`{self.namespace}`.`{dataset.name}`"

    def table(self, dataset: Dataset) -> DataFrame:
        return self.spark.table(self.name(dataset))

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL with unqualified table names resolved in this namespace and ``:name`` bound to ``parameters``."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(statement, parameters)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def register(self) -> None:
        """Register the tables and all their partitions in the catalog. Idempotent."""
        self.declare()
        self.discover_partitions()

    def declare(self) -> None:
        """Create the namespace and the four curated tables if they do not exist."""
        namespace_location = _quote_sql_string(
            self.lake.path(f"catalog/{self.namespace}")
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {namespace_location}"
        )
        for dataset in CURATED:
            folder = self.lake.path(dataset.folder)
            if self.spark.catalog.tableExists(self.name(dataset)):
                self._require_location(dataset, folder)
                continue
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(dataset)} ({dataset.schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({dataset.date_column}) LOCATION {_quote_sql_string(folder)}"
            )

    def discover_partitions(self) -> None:
        """Recover partitions that were written or overwritten directly in storage."""
        for dataset in CURATED:
            if files.exists(self.spark, self.lake.path(dataset.folder)):
                self.spark.catalog.recoverPartitions(self.name(dataset))

    def _require_location(self, dataset: Dataset, folder: str) -> None:
        details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(dataset)}")
        location = details_df.filter(F.col("col_name") == "Location").first().data_type
        if folder not in {
            files.qualify_path(self.spark, candidate)
            for candidate in (location, unquote(location))
        }:
            raise ValueError(
                f"{self.name(dataset)} is already declared over {location}, not {folder}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
