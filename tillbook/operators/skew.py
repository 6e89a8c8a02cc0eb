"""Hot key detection and salted joins for skewed data.

Most operators avoid skew by aggregating before they join. These helpers are for those that must enrich every row.
Adaptive query execution (AQE) alone is not enough in that case: it does not split a skewed partition when the
other side of the join comes directly from an aggregation.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.functions.joins import coerce_join_keys, join_null_safe

MIN_HOT_ROWS = 20_000
# The top-k sketch tracks TRACKED_KEYS keys and reports the top MAX_HOT_KEYS; any other key has under 0.1% of the rows.
TRACKED_KEYS = 16_384
MAX_HOT_KEYS = 1_000
# Number of groups to merge sketches in. A large table produces too many sketches for a single task to merge.
SKETCH_GROUPS = 512
# Keep each salt bucket well below the hot key threshold, since several buckets may hash to the same partition.
SALTS_PER_SHARE = 8
MAX_SALTS = 4_096


def fair_share(spark: SparkSession, rows: int) -> float:
    """Return the hot key threshold in rows: half an average shuffle partition, but at least ``MIN_HOT_ROWS``."""
    return max(MIN_HOT_ROWS, rows / (2 * _get_shuffle_partitions(spark)))


@dataclass(frozen=True)
class KeySpread:
    """Join key distribution statistics for a table. They affect partitioning only, never the join result."""

    keys: tuple[str, ...]
    key_types: tuple[DataType, ...]
    rows: int
    hot_hashes: tuple[int, ...]
    salts: int

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> "KeySpread":
        """Detect hot keys that would overload a shuffle partition, in a single pass with fixed-size sketches."""
        key_hashes = rows.select(F.xxhash64(*keys).alias("key"))
        # Drop keys that are infrequent within their group to limit the data collected to the driver.
        frequency_filter = f"entry -> entry.count * {16 * _get_shuffle_partitions(rows.sparkSession)} > rows"
        groups = (
            key_hashes.groupBy(F.spark_partition_id() % SKETCH_GROUPS)
            .agg(
                F.count("*").alias("rows"),
                F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {TRACKED_KEYS}) AS top"),
            )
            .selectExpr(
                "rows", f"map_from_entries(filter(top, {frequency_filter})) AS counts"
            )
            .collect()
        )
        total, counts = 0, Counter()
        for group in groups:
            total += group.rows
            counts.update(group.counts)
        return cls._of(
            rows.select(*keys), total, dict(counts.most_common(MAX_HOT_KEYS))
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, total: int, *keys: str) -> "KeySpread":
        """Detect hot keys without a sketch, from a materialized table of ``rows`` per key that sum to ``total``."""
        threshold = fair_share(counts.sparkSession, total)
        hot_key_counts = counts.filter(F.col("rows") > threshold).select(
            F.xxhash64(*keys), "rows"
        )
        return cls._of(
            counts.select(*keys),
            total,
            dict(hot_key_counts.collect()) if total > threshold else {},
        )

    @classmethod
    def _of(cls, keys: DataFrame, total: int, counts: Mapping[int, int]) -> "KeySpread":
        threshold = fair_share(keys.sparkSession, total)
        hot_keys = {key: count for key, count in counts.items() if count > threshold}
        salts = min(
            MAX_SALTS,
            SALTS_PER_SHARE * math.ceil(max(hot_keys.values(), default=0) / threshold),
        )
        return cls(
            tuple(keys.columns),
            tuple(field.dataType for field in keys.schema),
            total,
            tuple(hot_keys),
            salts,
        )

    def is_hot(self, keys: Sequence[Column] = ()) -> Column:
        """Check whether a row has a hot key. Hashes are type-dependent, so keys are first cast to ``key_types``."""
        cast_keys = (
            key.try_cast(data_type)
            for key, data_type in zip(keys or map(F.col, self.keys), self.key_types)
        )
        return F.xxhash64(*cast_keys).isin(list(self.hot_hashes))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` (inner, left, semi or anti), which should have one or a few rows per key.

        Rows with a hot key are distributed across ``salts`` buckets, and their lookup rows are replicated for each
        salt. The salt is derived from the input partition ID, so exact duplicates are distributed too and task
        retries assign the same salts. Spark can still auto-broadcast a small lookup table.
        """
        keys = list(self.keys)
        if self.hot_hashes:
            is_hot = self.is_hot(coerce_join_keys(rows, lookup, keys))
            row_salt = F.spark_partition_id() % self.salts
            lookup_salts = F.sequence(
                F.lit(0), F.when(is_hot, self.salts - 1).otherwise(0)
            )
            rows = rows.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
            lookup = lookup.withColumn("_salt", F.explode(lookup_salts))
            keys.append("_salt")
        joined = (
            join_null_safe(rows, lookup, keys, how)
            if null_safe
            else rows.join(lookup, keys, how)
        )
        return joined.drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Detect hot keys and run a salted join. Scans the key columns of ``rows`` twice, so pass a materialized table."""
    return KeySpread.measure(rows, *keys).join(rows, lookup, how, null_safe)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
