"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007). When fingerprints are
split into ``d + 3`` blocks, any two that differ in at most ``d`` bits match on at least three blocks. Distinct
fingerprints are self-joined on each combination of three, and candidate pairs are verified by Hamming distance.

Exact duplicates share a fingerprint and are processed once. Oversized buckets, such as those caused by large
near-duplicate clusters, are split again the same way on the remaining bits. Buckets are never truncated, so no
pairs are missed.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    select_with_key,
    filter_documents_by_keys,
    sliced_udf,
    document_text,
)
from tillbook.operators.components import connected_components
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Workspace, materialize

HASH_SEED = 42
# At distance 2 this gives ten join keys of about 38 bits, so random collisions are rare even among 10^11 documents.
SHARED_BLOCKS = 3
MAX_BUCKET_SIZE = 128

_BYTE_BIN_OFFSETS = 256 * np.arange(8)
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)
)


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the document key, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. ``component_id`` is the minimum
    ``doc_id`` in the row's connected component, and is null only if all of its IDs are null. Null and empty texts
    have fingerprint 0 and are grouped like any other text. Duplicate rows are preserved.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint_col = sliced_udf(fingerprint_batch, "long")(
        document_text().cast("binary")
    )
    fingerprinted = materialize(
        select_with_key(documents, fingerprint_col.alias("fingerprint"))
    )
    with Workspace() as workspace:
        fingerprint_counts = workspace.store(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
            )
        )
        key_spread = KeySpread.of_counts(
            fingerprint_counts, fingerprinted.count(), "fingerprint"
        )
        components = connected_components(
            find_near_duplicate_pairs(fingerprint_counts, max_distance, workspace)
        )
        # Most documents are singletons, so only label fingerprints that have a near duplicate or multiple rows.
        grouped = workspace.store(
            fingerprint_counts.join(
                components.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            )
            .filter("component IS NOT NULL OR rows > 1")
            .select(
                "fingerprint",
                "first_id",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        min_ids = grouped.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labels = materialize(
            skew_aware_join(grouped, min_ids, ["component"]).select(
                "fingerprint", "component_id"
            )
        )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return key_spread.join(fingerprinted, labels, "left").select(
        *DOCUMENT_KEY, "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum ID in each :func:`group_near_duplicates` group.

    Duplicate rows are kept once. Distinct texts in a group are all kept if they share that ID or all IDs are null.
    """
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.groupBy(*DOCUMENT_KEY)
        .agg(is_canonical.alias("leads"), F.count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    unique_docs = filter_documents_by_keys(documents, duplicate_keys, "anti")
    repeated_keys = duplicate_keys.filter("leads")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_documents_by_keys(documents, repeated_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return (``node``, ``other``) fingerprint pairs within Hamming distance ``max_distance``.

    ``fingerprints`` must be distinct and materialized. The result may contain duplicate pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must be between 0 and 6, got {max_distance}")
    bucket_keys = ["mask", "shared"]
    small_buckets = []
    pending, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while masks:
        mask_pairs = (
            (mask, refined)
            for mask in masks
            for refined in refine_mask(mask, max_distance)
        )
        # Masks depend only on the distance, so their count does not grow with the corpus.
        mask_lookup = create_dataframe(
            fingerprints.sparkSession,
            mask_pairs,
            StructType.fromDDL("mask long, finer long"),
        )
        members = pending.join(F.broadcast(mask_lookup), "mask").select(
            "fingerprint",
            F.col("finer").alias("mask"),
            F.col("fingerprint").bitwiseAND(F.col("finer")).alias("shared"),
        )
        sizes = workspace.store(
            members.groupBy(*bucket_keys)
            .agg(F.count("*").alias("rows"))
            .filter("rows > 1")
        )
        is_oversized = F.col("rows") > MAX_BUCKET_SIZE
        total_rows, masks = sizes.agg(
            F.sum("rows"), F.collect_set(F.when(is_oversized, F.col("mask")))
        ).first()
        members = workspace.store(
            KeySpread.of_counts(sizes, total_rows or 0, *bucket_keys).join(
                members, sizes
            )
        )
        small_buckets.append(members.filter(~is_oversized))
        pending = members.filter(is_oversized)

    members = reduce(DataFrame.union, small_buckets)
    left, right = (
        members.select(*bucket_keys, F.col("fingerprint").alias(name))
        for name in ("node", "other")
    )
    is_near_duplicate = (F.col("node") < F.col("other")) & (
        _hamming_distance("node", "other") <= max_distance
    )
    return (
        left.join(right, bucket_keys).filter(is_near_duplicate).select("node", "other")
    )


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return masks that extend ``mask`` with combinations of blocks of the remaining bits.

    Any two fingerprints that match on ``mask`` and are within ``max_distance`` match on at least one returned mask.
    """
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = min(len(free_bits), max_distance + SHARED_BLOCKS)
    blocks = [
        sum(-(1 << bit) if bit == 63 else 1 << bit for bit in free_bits[i::n_blocks])
        for i in range(n_blocks)
    ]
    return [
        mask + sum(selected)
        for selected in combinations(blocks, n_blocks - max_distance)
    ]


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
