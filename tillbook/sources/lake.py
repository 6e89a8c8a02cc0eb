"""Data lake access for date-partitioned Parquet datasets under a common root."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.dates import DateLike, as_date
from tillbook.sources import files

# Sidecar file holding a partition's lineage metadata. Overwriting the partition deletes it.
ORIGIN_MARKER = "_ORIGIN"


class MissingPartitionError(FileNotFoundError):
    """Raised when a requested partition is missing or incomplete."""


@dataclass(frozen=True)
class Dataset:
    """A date-partitioned table. Rows are cast to ``schema`` on write, or written as is if it is None."""

    folder: str
    schema: StructType | None = None
    date_column: str = "as_of_date"

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def file_schema(self) -> StructType:
        """The schema without the partition column, which is encoded in the folder name."""
        return StructType(
            [field for field in self.schema if field.name != self.date_column]
        )

    def partition(self, day: DateLike) -> str:
        """Return the partition path for ``day``, relative to the lake root."""
        return f"{self.folder}/{self.date_column}={as_date(day)}/"


ORDER_FACT = Dataset("curated/facts/fact_order_revenue", schemas.ORDER_FACT)
CUSTOMER_SNAPSHOT = Dataset(
    "curated/snapshots/customer_daily_snapshot", schemas.CUSTOMER_SNAPSHOT
)
CUSTOMER_RFM = Dataset("curated/snapshots/customer_rfm_daily", schemas.CUSTOMER_RFM)
LOCATION_PERFORMANCE = Dataset(
    "curated/facts/location_daily_perf", schemas.LOCATION_PERFORMANCE
)
CURATED = (ORDER_FACT, CUSTOMER_SNAPSHOT, CUSTOMER_RFM, LOCATION_PERFORMANCE)

EXTRACT_LOG = Dataset("logs/extract", schemas.EXTRACT_LOG, "extract_date")
CURATE_LOG = Dataset("logs/curate", schemas.CURATE_LOG)


def raw_dataset(table: str) -> Dataset:
    """Return the raw dataset for a source table, which holds one full snapshot per extract date."""
    if not table.isidentifier():
        raise ValueError(f"not a table name: {table!r}")
    return Dataset(f"raw/{table}", date_column="extract_date")


class Lake:
    """Reads and writes date partitions under ``root``. Writes overwrite only the specified partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root)).rstrip("/")

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def write(
        self,
        dataset: Dataset,
        day: date,
        rows: DataFrame,
        subfolders: Sequence[str] = (),
    ) -> None:
        """Overwrite one partition. With a schema and no ``subfolders``, old rows stay readable until the commit."""
        if (
            dataset.schema is not None
            and not subfolders
            and self.finished_at(dataset, day) is not None
        ):
            self.write_dates(
                dataset, [day], rows.withColumn(dataset.date_column, F.lit(day))
            )
        else:
            self._write_folder(dataset, day, rows, subfolders)

    def store(self, dataset: Dataset, day: date, rows: DataFrame) -> DataFrame:
        """Write one partition and read it back, so downstream steps do not recompute it."""
        self.write(dataset, day, rows)
        return self.read(dataset, day)

    def write_dates(
        self, dataset: Dataset, days: Sequence[date], rows: DataFrame
    ) -> None:
        """Overwrite the ``days`` partitions in one pass. Requires a schema; ``rows`` must contain no other dates."""
        observation = Observation()
        distinct_dates = F.collect_set(F.col(dataset.date_column).cast("date")).alias(
            "days"
        )
        (
            schemas.conform_to_schema(rows, dataset.schema, dataset.name)
            .observe(observation, distinct_dates)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **files.COMPACT_PARQUET_OPTIONS)
            .parquet(self.path(dataset.folder), partitionBy=dataset.date_column)
        )
        written_dates = set(observation.get["days"])
        for day in days:
            if day in written_dates:
                files.write_success_marker(
                    self.spark, self.path(dataset.partition(day))
                )
            else:
                # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
                self._write_folder(dataset, day, rows.limit(0))

    def read(self, dataset: Dataset, *days: DateLike) -> DataFrame:
        """Read the given partitions without listing any others, or the whole table if no dates are given."""
        table_path = self.path(dataset.folder)
        folders = [self.path(dataset.partition(day)) for day in days] or [table_path]
        for folder in folders:
            if not files.is_complete(self.spark, folder):
                raise MissingPartitionError(
                    f"{dataset.name} has not been written to {folder}"
                )
        if dataset.schema is None:
            return self.spark.read.parquet(*folders)
        return (
            self.spark.read.schema(dataset.schema)
            .option("basePath", table_path)
            .parquet(*folders)
        )

    def finished_at(self, dataset: Dataset, day: date) -> int | None:
        """Return the partition's last commit time in epoch milliseconds, or None if it is not committed."""
        return files.finished_at(self.spark, self.path(dataset.partition(day)))

    def finished_dates(self, dataset: Dataset) -> list[date]:
        """Return the dates of all committed partitions in ascending order."""
        days = map(
            as_date,
            files.list_partition_values(
                self.spark, self.path(dataset.folder), dataset.date_column
            ),
        )
        return sorted(day for day in days if self.finished_at(dataset, day) is not None)

    def write_id(self, dataset: Dataset, day: date) -> str | None:
        """Return an ID that changes on every write to the partition."""
        return files.write_id(self.spark, self.path(dataset.partition(day)))

    def record_origin(
        self, dataset: Dataset, day: date, lineage: Mapping[str, object]
    ) -> None:
        """Save lineage metadata for a newly written partition. Values must be JSON-serializable."""
        files.write_text(
            self.spark,
            self.path(dataset.partition(day)) + ORIGIN_MARKER,
            json.dumps(lineage),
        )

    def origin(self, dataset: Dataset, day: date) -> dict[str, object]:
        """Return the partition's current lineage metadata, or an empty dict if none was recorded."""
        return json.loads(
            files.read_text(
                self.spark, self.path(dataset.partition(day)) + ORIGIN_MARKER
            )
            or "{}"
        )

    def written_since(
        self, dataset: Dataset, day: date, *timestamps: int | None
    ) -> bool:
        """Return whether the partition is committed and newer than all given :meth:`finished_at` timestamps."""
        committed_at = self.finished_at(dataset, day)
        return committed_at is not None and all(
            ts is None or committed_at > ts for ts in timestamps
        )

    def _write_folder(
        self,
        dataset: Dataset,
        day: date,
        rows: DataFrame,
        subfolders: Sequence[str] = (),
    ) -> None:
        if dataset.schema is not None:
            rows = schemas.conform_to_schema(rows, dataset.file_schema, dataset.name)
        writer = rows.write.options(
            partitionOverwriteMode="static",
            **files.SUCCESS_MARKER_OPTIONS,
            **files.COMPACT_PARQUET_OPTIONS,
        )
        writer.mode("overwrite").parquet(
            self.path(dataset.partition(day)), partitionBy=list(subfolders) or None
        )
