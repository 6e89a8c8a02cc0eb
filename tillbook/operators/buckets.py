"""Bucket large tables by a key so that aggregations and joins on that key avoid a shuffle.

Shuffle output is row-oriented and lightly compressed, and each aggregation needs its own shuffle. A bucketed Parquet
copy of the same columns is a fraction of that size and can be reused by all of them.
"""

import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillbook.operators.skew import KeySpread
from tillbook.sources import files
from tillbook.sources.scratch import BucketSpec, materialize

# Target input bytes per bucket. Below this total input size, shuffling is faster than writing a bucketed copy.
BUCKET_BYTES = 32 << 20


def bucket_tables(
    tables: Sequence[DataFrame], key: str, store: Callable[..., DataFrame] = materialize
) -> list[DataFrame]:
    """Co-bucket the tables by ``key`` when worthwhile. This affects only the physical layout, never the result.

    One task reads a whole bucket, so if any table has a hot key, all are returned unchanged and left to skew-aware
    shuffles. Bucketing is also skipped for small inputs and those not backed by files.
    """
    spark = tables[0].sparkSession
    input_files = (
        files.resolve_hadoop_path(spark, unquote(uri))
        for table in tables
        for uri in table.inputFiles()
    )
    total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in input_files)
    if total_bytes < BUCKET_BYTES or any(
        KeySpread.measure(table, key).hot_hashes for table in tables
    ):
        return list(tables)
    target_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BUCKET_BYTES)
    )
    bucket_spec = BucketSpec(
        min(target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), key
    )
    return [store(table, bucket_spec) for table in tables]
