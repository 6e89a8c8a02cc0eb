import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import queries
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_tiles,
)
from tillbook.llm.words import unicode_words
from tillbook.operators import skew
from tillbook.session import session_settings


def reference_greedy_tiles(item, document, min_match):
    """Run brute-force greedy string tiling by repeatedly marking the longest unmarked match."""
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                pairs = [*zip(item[item_start:], document[doc_start:]), (0, 1)]
                length = next(
                    n
                    for n, (item_token, doc_token) in enumerate(pairs)
                    if item_token != doc_token
                )
                longest_match = max(
                    longest_match,
                    (item_start, doc_start, length),
                    key=lambda tile: tile[2],
                )
        item_start, doc_start, length = longest_match
        if length < min_match:
            return tiles
        (
            item[item_start : item_start + length],
            document[doc_start : doc_start + length],
        ) = [0] * length, [1] * length
        tiles.append(longest_match)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("aab", max_size=45), st.text("aaabc", max_size=60), st.integers(1, 5))
def test_running_karp_rabin_matches_reference_tiling(item, document, min_match):
    document += item[3:]
    assert greedy_tiles(item, document, min_match) == reference_greedy_tiles(
        item, document, min_match
    )


def test_detects_reordered_and_edited_items_but_ignores_short_overlaps(spark, tmp_path):
    words = generate_text(1, 40).split()
    item = " ".join(words)
    reordered_chunks = [" ".join(words[n : n + 14]) for n in (28, 0, 14)]
    coverage_by_text = {
        f"{generate_text(2, 30)} “{item.upper().replace(' ', ', ')}” {generate_text(3, 30)}": 1.0,
        f" {generate_text(4, 20)} ".join(reordered_chunks): 1.0,
        " ".join("typo" if n % 10 == 9 else word for n, word in enumerate(words)): 0.9,
        f"{generate_text(5, 200_000)} {item}": 1.0,
        " ".join(words[:20]): 0.5,
        " ".join(words[:19]): 0.0,
        " ".join(words[:8] * 9): 0.0,
    }
    benchmark_rows = [
        (1, item),
        (1, item),
        (2, item.title()),
        (3, None),
        (4, ""),
        (5, "two words"),
        (6, generate_text(6, 30)),
    ]
    rows = with_edge_case_rows(list(coverage_by_text))
    result_df = queries.benchmark_leaks(
        spark, write_corpus(tmp_path, documents=rows, benchmark=benchmark_rows)
    )
    expected_coverage = [
        (doc_id, coverage_by_text.get(text, 0.0)) for doc_id, text in rows
    ]
    assert collect_as_multiset(result_df) == Counter(
        (doc_id, coverage > 0, coverage, "1,2" if coverage else "")
        for doc_id, coverage in expected_coverage
    )

    decontaminated_df = drop_contaminated(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, benchmark_rows, "benchmark"),
    )
    assert decontaminated_df.columns == create_corpus_df(spark, []).columns
    assert collect_as_multiset(decontaminated_df, "doc_id", "text") == Counter(
        row for row in rows if not coverage_by_text.get(row[1])
    )


def test_seed_filter_has_no_false_negatives_with_shared_boilerplate(spark):
    rng = random.Random(0)
    boilerplate = "which of the following is true"
    items = [
        f"{boilerplate} {generate_text(n, rng.randrange(1, 12), vocabulary=4)}"
        for n in range(14)
    ]
    texts = [
        f"{rng.choice([boilerplate, ''])} {generate_text(100 + n, rng.randrange(25), vocabulary=4)}"
        for n in range(40)
    ]
    expected = {doc_id: [] for doc_id in range(len(texts))}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            tiles = reference_greedy_tiles(item, re.findall(r"\w+", text), 4)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected[doc_id].append((item_id, coverage, tiles))
    result_df = find_contamination(
        create_corpus_df(spark, enumerate(texts)),
        create_corpus_df(spark, enumerate(items), "benchmark"),
    )
    assert collect_as_dict(result_df, "doc_id", "leaks") == expected


def test_salts_skewed_join_keys_without_losing_documents(spark, monkeypatch):
    salted_keys = []
    original_join = skew.KeySpread.join

    def spy_join(key_spread, df, lookup_df, *args):
        if key_spread.hot_hashes:
            salted_keys.extend(key_spread.keys)
        return original_join(key_spread, df, lookup_df, *args)

    monkeypatch.setattr(skew, "fair_share", lambda *_: 10)
    monkeypatch.setattr(skew.KeySpread, "join", spy_join)
    common_item = generate_text(1, 20)
    rare_item = generate_text(2, 20)
    texts = [
        rare_item,
        *(
            f"{generate_text(10 + n, 20)} {common_item * (n % 3 == 0)}"
            for n in range(1, 90)
        ),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        benchmark_df = create_corpus_df(
            spark, enumerate([common_item, common_item, rare_item]), "benchmark"
        )
        result_df = find_contamination(
            create_corpus_df(spark, enumerate(texts)), benchmark_df
        ).select("doc_id", "leaks.item_id")
    assert collect_as_dict(result_df, "doc_id", "item_id") == {
        n: [0, 1] * (n % 3 == 0) for n in range(90)
    } | {0: [2]}
    assert salted_keys == ["gram", "item", "item"]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text("aBÉ7ж 。-😀水𠀀のカ", max_size=12), max_size=4))
def test_unicode_words_splits_into_alphanumeric_runs_and_single_cjk_characters(texts):
    words = unicode_words(pa.array(texts, pa.string())).cast(pa.list_(pa.string()))
    assert words.to_pylist() == [
        re.findall("[abé7ж]+|[水𠀀のカ]", text.lower()) for text in texts
    ]


def test_detects_reordered_item_in_text_without_spaces(spark):
    documents_df = create_corpus_df(
        spark,
        [(1, "今天的题目是他吃了两个还剩几个而小明有五个苹果呢"), (2, "小明有五本书")],
    )
    result_df = find_contamination(
        documents_df,
        create_corpus_df(
            spark, [(1, "小明有五个苹果，他吃了两个，还剩几个？")], "benchmark"
        ),
    )
    assert collect_as_dict(
        result_df.select("doc_id", "leaks.coverage"), "doc_id", "coverage"
    ) == {1: [1.0], 2: []}
