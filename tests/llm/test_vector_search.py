from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import write_corpus
from tests.support import assert_rows_equal, collect_as_multiset
from tillbook.llm import queries, vector_search

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, rows, k, exclude_self):
    results = Counter()
    for query_id, query in query_rows:
        candidates = [row for row in rows if not (exclude_self and row[0] == query_id)]
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )
    return results


def generate_clustered_vectors(count, length_spread):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(20, 6))[rng.integers(20, size=count)] + rng.normal(
        0, 0.1, (count, 6)
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return list(
        enumerate(
            (100 * directions * rng.lognormal(0, length_spread, (count, 1)))
            .astype(int)
            .tolist()
        )
    )


def test_nearest_vectors_matches_reference_sql(spark, medium):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
        assert_rows_equal(
            queries.nearest_vectors(spark, medium),
            conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "length_spread, exclude_self", [(0, True), (0.1, False), (1, True)]
)
def test_pruned_blockwise_search_matches_brute_force(
    spark, monkeypatch, length_spread, exclude_self
):
    monkeypatch.setattr(vector_search, "BLOCK_CELLS", 300)
    monkeypatch.setattr(vector_search, "SEED_CELLS", 1_800)
    rows = generate_clustered_vectors(1_000, length_spread)
    rows += [(1_000 + n, rows[0][1]) for n in range(500)] + [(2_000, [0] * 6)]
    top_k_df = vector_search.top_k_inner_products(
        spark.createDataFrame(rows[::10], VECTOR_SCHEMA),
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        4,
        exclude_self,
    )
    assert collect_as_multiset(top_k_df) == brute_force_top_k(
        rows[::10], rows, 4, exclude_self
    )


def test_high_local_threshold_prunes_most_inner_products(monkeypatch):
    ids, vectors = zip(*generate_clustered_vectors(2_000, 0))
    bucket_table = pa.table(
        {"vec_id": ids, "vector": vectors, "length": np.linalg.norm(vectors, axis=1)}
    )
    product_counts = []
    original_products = vector_search._products
    monkeypatch.setattr(
        vector_search,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    query = pa.table(
        {"vec_id": [0], "vector": vectors[:1], "floor": [9_500], "reach": [95.0]}
    )
    assert vector_search.VectorBucket(bucket_table).search(query, 3, True).shape == (
        3,
        3,
    )
    assert sum(product_counts) < 400


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark, tmp_path):
    valid_vectors = {
        0: [1, -0.001],
        1: [-1, 0],
        2: [],
        3: [0.5],
        50: [3e5, 1, 7],
        51: [3e5, 0.01],
    }
    invalid_vectors = {
        100: None,
        150: [1, None],
        4: [float("nan"), 1],
        5: [float("-inf"), 1],
        None: [9, 9],
    }
    folder = write_corpus(
        tmp_path,
        embeddings=[*valid_vectors.items(), *invalid_vectors.items(), (3, [0.5])],
    )
    rows = [
        (n, np.floor(256 * np.float32(vector).astype(float)).astype(int).tolist())
        for n, vector in valid_vectors.items()
    ]
    assert collect_as_multiset(
        queries.nearest_vectors(spark, folder)
    ) == brute_force_top_k([rows[0], rows[4]], rows, 5, True)


def test_overflowing_scores_are_clamped_to_int64_range(spark, tmp_path):
    folder = write_corpus(tmp_path, embeddings=[(0, [1e30]), (1, [1e30]), (2, [-1e30])])
    assert set(collect_as_multiset(queries.nearest_vectors(spark, folder))) == {
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    }
