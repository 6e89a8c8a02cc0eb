"""Bloom filter joins that reduce shuffling when only a few rows of a large table match.

The smaller side's join keys are hashed into a blocked Bloom filter. The filter is a table of at most ``SLOTS``
64-bit words regardless of the number of keys, so it is safe to broadcast. Rows rejected by the filter cannot match
and are not shuffled; only the remaining candidates go through the exact join. A saturated filter produces more
false positives but never changes the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import coerce_join_keys, join_null_safe

# 64 MB when every slot is in use, with a false positive rate of about 3% at 30 million keys.
SLOTS = 1 << 22
BITS_PER_KEY = 4


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, shuffling only the ``rows`` that pass the Bloom filter.

    ``lookup`` is scanned twice, as is ``rows`` in a left or anti join, so pass materialized tables.
    """
    candidates, unmatched = split_by_keys(rows, lookup, keys)
    # Use a shuffle hash join to avoid sorting potentially wide rows.
    build_side = lookup.hint("shuffle_hash")
    joined = (
        join_null_safe(candidates, build_side, keys, how)
        if null_safe
        else candidates.join(build_side, list(keys), how)
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup`` and definite non-matches, without shuffling either."""
    key_hash = F.xxhash64(*coerce_join_keys(rows, lookup, keys))
    slot = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(SLOTS))
    mask = _bloom_mask(key_hash)
    bloom_filter = F.broadcast(
        lookup.groupBy(slot.alias("_bloom_slot")).agg(
            F.bit_or(mask).alias("_bloom_bits")
        )
    )
    might_contain = (slot == F.col("_bloom_slot")) & (
        mask.bitwiseAND(F.bitwise_not("_bloom_bits")) == 0
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
