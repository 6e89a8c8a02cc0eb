"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive any executor, and
reading them back gives the optimizer true sizes, column pruning and filter pushdown.
"""

import re
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class BucketSpec(NamedTuple):
    """Bucketing for a materialized table: the ``number`` of buckets and the ``key`` column to hash."""

    number: int
    key: str


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the system temp folder."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder. Only that folder is deleted when Spark exits."""
    folder = f"{get_checkpoint_folder(spark)}/tillbook-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Eagerly write ``rows`` to temporary storage and read them back, truncating their lineage."""
    return _materialize(create_temp_folder(rows.sparkSession, "table"), rows, buckets)


class Workspace:
    """Context manager that materializes intermediate DataFrames and deletes them on exit."""

    def __init__(self) -> None:
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*(df for df, _ in self._made.values()))

    def store(self, rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted when the ``with`` block exits."""
        folder = create_temp_folder(rows.sparkSession, "step")
        df = _materialize(folder, rows, buckets)
        self._made[id(df)] = (df, folder)
        return df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`store`. Call only after their last use."""
        for df in dfs:
            _, folder = self._made.pop(id(df))
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def _materialize(folder: str, rows: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    spark = rows.sparkSession
    if buckets is None:
        rows.write.mode("append").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)
    # Spark reads bucketing metadata only from the catalog. Once resolved, the table can be dropped; its files remain.
    table_name = f"tillbook_{uuid.uuid4().hex}"
    rows.write.bucketBy(*buckets).saveAsTable(
        table_name, "parquet", path=folder, **files.COMPACT_PARQUET_OPTIONS
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
