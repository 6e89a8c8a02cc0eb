"""File system operations that the DataFrame API lacks, for any storage backend Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file to the output folder once all tasks have committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Task output is staged in this subfolder until the job commits.
TEMPORARY_FOLDER = "_temporary"
# IDs and timestamps have high cardinality, so they use delta encoding instead of dictionary encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("order_id", "lineitem_id", "creation_time_utc")
    },
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a completed write.

    Other tools may not write a success marker, so a non-empty folder with no staging subfolder also counts.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path.suffix(f"/{SUCCESS_MARKER}")):
        return True
    exists_without_staging = fs.exists(hadoop_path) and not fs.exists(
        hadoop_path.suffix(f"/{TEMPORARY_FOLDER}")
    )
    return exists_without_staging and fs.listStatusIterator(hadoop_path).hasNext()


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark a partition folder as complete. A partitioned write only marks the parent folder."""
    fs, marker_path = resolve_hadoop_path(
        spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}"
    )
    fs.create(marker_path).close()


def finished_at(spark: SparkSession, folder: str) -> int | None:
    """Return the folder's last commit time in epoch milliseconds, or None if it has no success marker."""
    fs, marker_path = resolve_hadoop_path(
        spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}"
    )
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def write_id(spark: SparkSession, folder: str) -> str | None:
    """Return the job ID from Spark's part file names, which identifies a write without relying on timestamps."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries and entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return re.sub(r"^part-\d+-|[-.]c\d{3}\..*", "", name)
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`, or return an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of all ``column=value`` subfolders, including incomplete ones, using a single listing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]
