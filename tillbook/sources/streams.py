"""Streaming file sources for folders of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a folder's Parquet files with the given schema. A backlog is processed in bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )
