import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    create_corpus_df,
    generate_text,
    read_parquet_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_multiset
from tillbook.llm import queries, simhash
from tillbook.sources.scratch import Workspace


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_clusters_match_brute_force_pairwise_comparison(spark, small, tmp_path):
    source_words = generate_text(1, 1_000).split()
    texts = [" ".join(source_words[n : n + 600]) for n in range(120)] + [
        generate_text(2, 70_000),
        "a b c " * 50,
    ]
    rows = with_edge_case_rows(texts) + [
        (1_000 + n, text)
        for n, text in read_parquet_rows(small, "documents", "doc_id", "text")
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def get_cluster_min_id(fingerprint):
        return min(
            (
                n
                for (n, _), candidate in zip(rows, fingerprints)
                if candidate in clusters[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{fingerprint:016x}", get_cluster_min_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )
    assert max(map(len, clusters.values())) > 10
    assert (
        collect_as_multiset(
            queries.simhash_groups(spark, write_corpus(tmp_path, documents=rows))
        )
        == expected
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_splits_oversized_buckets_without_losing_pairs(spark, distance):
    rng = random.Random(0)
    variable_bits = [63, *range(0, 64, 5), *range(1, 30, 5)]
    unsigned_fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(6)))
        for _ in range(2_000)
    }
    fingerprints = sorted(
        value - (value >> 63 << 64) for value in unsigned_fingerprints
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    with Workspace() as workspace:
        fingerprints_df = workspace.store(
            spark.createDataFrame(zip(fingerprints), "fingerprint long")
        )
        assert (
            set(
                collect_as_multiset(
                    simhash.find_near_duplicate_pairs(
                        fingerprints_df, distance, workspace
                    )
                )
            )
            == expected
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 3_000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (5, "alone"),
    ]
    documents_df = create_corpus_df(
        spark, [*rows, (7, None), (8, " "), (None, "nameless")]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_as_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text.upper()), (5, "alone"), (7, None), (None, "nameless")]
    )
