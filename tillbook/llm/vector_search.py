"""Exact top-k maximum inner product search over vectors bucketed by L2 norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product" (SIGMOD 2015).
The largest-norm vectors give each query a lower bound on its top-k scores. Combined with a bucket's maximum norm, this
bound becomes a local cosine threshold. Above 1, the query skips the bucket. Near 1, only vectors nearly parallel to
the query can qualify, so coordinate-based pruning is used; otherwise the bucket is pruned by norm. Inner products
are then computed for all remaining candidates.

Vector buckets and query blocks are cogrouped via a shuffle, so neither side has to fit in one task or in a broadcast.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

# Norms within a length class differ by at most this factor, so 64-bit components yield fewer than 1,000 classes.
LENGTH_RATIO = 1.1
# Maximum number of elements in a bucket, query block or score matrix.
BLOCK_CELLS = 1 << 21
SEED_CELLS = 1 << 17
MIN_BUCKET_ROWS = 32
# Coordinate-based pruning only pays off from about this cosine; below it, a single matrix product is faster.
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 4
# Relax bounds by this fraction so that rounding errors never prune a tie.
PRUNING_TOLERANCE = 1e-6
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, exclude_self: bool = False
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Scores are exact and clamped to the
    64-bit range. Ties are broken by ascending ``vec_id``; a query with fewer than ``k`` candidates returns them all.
    With ``exclude_self``, a query skips the vector with the same id. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    vectors = materialize(_with_norms(vectors))
    class_stats = materialize(
        vectors.groupBy("length_class").agg(
            F.count("*").alias("rows"),
            F.max("length").alias("longest"),
            F.max(F.size("vector")).alias("width"),
        )
    )
    vector_count, dim = class_stats.agg(
        F.zeroifnull(F.sum("rows")), F.greatest(F.max("width"), F.lit(1))
    ).first()
    seeds = vectors.orderBy(F.desc("length"), "vec_id").limit(
        max(k + 1, SEED_CELLS // dim)
    )
    queries = materialize(
        _with_lower_bounds(_with_norms(queries), seeds, k, exclude_self)
    )
    query_count, min_norm = queries.agg(F.count("*"), F.min("reach")).first()

    block_rows = max(1, BLOCK_CELLS // dim)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_rows = min(
        block_rows, max(MIN_BUCKET_ROWS, vector_count // (2 * num_partitions))
    )
    num_blocks = max(1, math.ceil(query_count / block_rows))
    # Split each length class into bounded-size buckets to handle skew in the norms.
    eligible = class_stats.filter(F.col("longest") >= F.lit(min_norm))
    layout = F.broadcast(
        eligible.select(
            "length_class", "longest", F.ceil(F.col("rows") / bucket_rows).alias("cuts")
        )
    )

    group_keys = ["length_class", "bucket", "block"]
    bucketed = vectors.join(layout, "length_class").withColumn(
        "bucket", F.pmod(F.xxhash64("vec_id"), "cuts")
    )
    bucketed = bucketed.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    )
    probes = (
        queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
        .select(
            "*",
            F.inline(layout.agg(F.collect_list(F.struct(*layout.columns))).scalar()),
        )
        .filter("longest >= reach")
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    )

    def search_bucket(query_block: pa.Table, bucket_vectors: pa.Table) -> pa.Table:
        query_idx, vec_id, score = VectorBucket(bucket_vectors).search(
            query_block, k, exclude_self
        )
        return pa.table(
            {
                "query_id": query_block["vec_id"].to_numpy()[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        probes.select(*group_keys, "vec_id", "vector", "floor", "reach")
        .groupBy(*group_keys)
        .cogroup(
            bucketed.select(*group_keys, "vec_id", "vector", "length").groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_bucket, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _with_norms(rows: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
        .withColumn("length_class", F.floor(F.log(LENGTH_RATIO, F.col("length") + 1)))
    )


def _with_lower_bounds(
    queries: DataFrame, seeds: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Add ``floor``, each query's k-th best seed score, and ``reach``, the minimum vector norm needed to match it."""
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(seeds.toArrow())

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = VectorBucket(broadcast_seeds.value)
        for batch in batches:
            query_idx, _, score = bucket.search(pa.table(batch), k, exclude_self)
            min_scores = np.full(len(batch), LOWEST)
            is_kth = _positions_within_runs(query_idx) == k - 1
            min_scores[query_idx[is_kth]] = score[is_kth]
            yield batch.select(["vec_id", "vector", "length"]).append_column(
                "floor", pa.array(min_scores)
            )

    unbounded = queries.select(
        "vec_id",
        "vector",
        "length",
        F.lit(LOWEST).alias("floor"),
        F.lit(0.0).alias("reach"),
    )
    reach = F.when(
        F.col("floor") > 0, F.col("floor") / F.col("length") * (1 - PRUNING_TOLERANCE)
    ).otherwise(0.0)
    schema = "vec_id long, vector array<long>, length double, floor long"
    return unbounded.mapInArrow(compute_bounds, schema).withColumn("reach", reach)


class VectorBucket:
    """In-memory search index over one task's vectors, sorted by descending norm."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("length", "descending")])
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.vectors = _to_padded_matrix(table["vector"])

    def search(self, queries: pa.Table, k: int, exclude_self: bool) -> np.ndarray:
        """Return query indices, vector ids and scores: up to ``k`` hits per query, best first, none below ``floor``."""
        results = [np.zeros((3, 0), np.int64)]
        if len(self.ids):
            ids, min_scores, reach = (
                queries[name].to_numpy() for name in ("vec_id", "floor", "reach")
            )
            query_matrix = _to_padded_matrix(queries["vector"], self.vectors.shape[1])
            for query_idx, vec_idx in self._candidates(query_matrix, reach):
                vec_idx = vec_idx[np.argsort(self.ids[vec_idx])]
                scores = _products(query_matrix[query_idx], self.vectors[vec_idx])
                cutoffs = min_scores[query_idx, None]
                if len(vec_idx) > k + 1:
                    cutoffs = np.maximum(
                        cutoffs, np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
                    )
                row, col = np.nonzero(
                    (scores >= cutoffs)
                    & ~(exclude_self & (ids[query_idx, None] == self.ids[vec_idx]))
                )
                hits = np.stack(
                    [query_idx[row], self.ids[vec_idx[col]], scores[row, col]]
                )
                hits = hits[:, np.lexsort((~hits[2], hits[0]))]
                results.append(hits[:, _positions_within_runs(hits[0]) < k])
        return np.concatenate(results, axis=1)

    def _candidates(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices, each with the indices of the vectors that remain after pruning."""
        min_cosines = reach / max(self.lengths[0], PRUNING_TOLERANCE)
        for query_idx in np.flatnonzero(
            (min_cosines >= COORDINATE_COSINE) & (min_cosines <= 1)
        ):
            vec_idx = self._within_angle(queries[query_idx], min_cosines[query_idx])
            yield np.array([query_idx]), vec_idx[
                self.lengths[vec_idx] >= reach[query_idx]
            ]

        scan_queries = np.flatnonzero(min_cosines < COORDINATE_COSINE)
        scan_queries = scan_queries[np.argsort(reach[scan_queries])]
        batch_size = max(1, BLOCK_CELLS // len(self.ids))
        for start in range(0, len(scan_queries), batch_size):
            yield scan_queries[start : start + batch_size], np.flatnonzero(
                self.lengths >= reach[scan_queries[start]]
            )

    def _within_angle(self, query: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the indices of vectors that pass coordinate-based pruning.

        If a vector is within some angle of the query, their angles to any axis differ by at most that angle.
        """
        direction = query / max(np.linalg.norm(query), PRUNING_TOLERANCE)
        focus_axes = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        angles = np.arccos(np.clip(direction[focus_axes], -1, 1))
        max_angle = math.acos(min_cosine)
        low = np.cos(np.minimum(angles + max_angle, np.pi)) - PRUNING_TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + PRUNING_TOLERANCE
        directions, order = self._coordinate_index
        start, end = np.searchsorted(
            directions[focus_axes[0]], [low[0], high[0]], sorter=order[focus_axes[0]]
        )
        vec_idx = order[focus_axes[0], start:end]
        coordinates = directions[np.ix_(focus_axes, vec_idx)].T
        return vec_idx[((coordinates >= low) & (coordinates <= high)).all(axis=1)]

    @cached_property
    def _coordinate_index(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-axis coordinates of the unit-normalised vectors, and the indices that sort them."""
        directions = np.ascontiguousarray(
            self.vectors.T / np.maximum(self.lengths, PRUNING_TOLERANCE)
        )
        return directions, np.argsort(directions, axis=1)


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``dim`` are dropped, as they would be multiplied by zero."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    left = queries.astype(float)
    right = vectors.astype(float)
    # Doubles are exact as long as no partial sum exceeds 2^53.
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.T.astype(object), LOWEST, HIGHEST
    ).astype(np.int64)


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its run of consecutive equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * (np.diff(values, prepend=-1) != 0))
