import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    generate_fuzz_texts,
    build_expected_rows,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import queries
from tillbook.llm.token_counts import count_tokens, concat_fields

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id int, text string, parts array<struct<name: string, start: int, end: int>>"
)
ANCHORS = {
    "first_character": lambda start, end: start,
    "last_character": lambda start, end: end - 1,
    "larger_part": lambda start, end: (start + end - 1) // 2,
}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.mark.parametrize("rule", ANCHORS)
def test_counts_match_tokenizers_library_offsets(spark, library, rule):
    rng = random.Random(0)
    texts = generate_fuzz_texts(
        ["international", " the", " ", "\n\n", "😀", "漢", "é", "..."], 200
    )
    sections_by_doc = [
        [("s", *sorted(rng.choices(range(len(text) + 1), k=2))) for _ in range(5)]
        for text in texts
    ]
    documents_df = spark.createDataFrame(
        zip(range(len(texts)), texts, sections_by_doc), SECTIONED_DOCUMENT_SCHEMA
    )
    result_rows = count_tokens(
        documents_df, F.col("parts"), queries.get_default_tokenizer_path(), rule
    ).collect()
    assert len(result_rows) == 1_000
    for row in result_rows:
        spans = library.encode(texts[row.doc_id]).offsets
        overlap_ratios = [
            max(0, min(end, row.end) - max(start, row.start)) / (end - start)
            for start, end in spans
        ]
        assert (row["name"], row.start, row.end) == sections_by_doc[row.doc_id][
            row.section
        ]
        assert row.n_tokens == sum(
            row.start <= ANCHORS[rule](*span) < row.end for span in spans
        )
        assert row.token_share == pytest.approx(sum(overlap_ratios))
        assert (row.n_crossing, row.document_tokens) == (
            sum(0 < ratio < 1 for ratio in overlap_ratios),
            len(spans),
        )


def test_paragraph_token_counts_sum_to_document_total(spark, tmp_path, library):
    rows = with_edge_case_rows(
        [
            "Title\n\n  indented line\nlast",
            "\n".join(generate_text(n, 8) for n in range(20_000)),
        ]
    )
    counts_df = queries.tokens_by_paragraph(
        spark, write_corpus(tmp_path, documents=rows)
    )
    expected = build_expected_rows(rows, lambda text: [len(library.encode(text))])
    assert (
        collect_as_multiset(
            counts_df.filter("coalesce(section, 0) = 0"), "doc_id", "document_tokens"
        )
        == expected
    )
    totals_df = counts_df.groupBy("doc_id", "document_tokens").agg(
        F.sum("n_tokens"), F.round(F.sum("token_share"), 6)
    )
    assert collect_as_multiset(totals_df.fillna(0, totals_df.columns[2:])) == Counter(
        (*key, *[key[1] * n] * 2) for key, n in expected.items()
    )


def test_handles_missing_sections_and_invalid_bounds(spark):
    sections_by_doc = [
        None,
        [],
        [None, ("all", None, None), ("beyond", -5, 99), ("backwards", 3, 1)],
    ]
    documents_df = spark.createDataFrame(
        [
            (doc_id, "one two", sections)
            for doc_id, sections in enumerate(sections_by_doc)
        ],
        SECTIONED_DOCUMENT_SCHEMA,
    )
    counts_df = count_tokens(
        documents_df, F.col("parts"), queries.get_default_tokenizer_path()
    )
    assert set(collect_as_multiset(counts_df, "doc_id", "name", "n_tokens")) == {
        (0, None, None),
        (1, None, None),
        (2, "all", 2),
        (2, "beyond", 2),
        (2, "backwards", 0),
    }


def test_field_token_counts_use_concatenated_text(spark):
    records_df = spark.createDataFrame(
        [(1, "Why not", "Just so then")], "doc_id int, question string, answer string"
    )
    concatenated_df = concat_fields(
        records_df,
        {name: F.col(name) for name in ("question", "answer")},
        separator=" ",
    )
    counts_df = count_tokens(
        concatenated_df,
        F.col("sections"),
        queries.get_default_tokenizer_path(),
        "last_character",
    )
    assert collect_as_dict(counts_df, "name", "n_tokens", "n_crossing") == {
        "question": (2, 1),
        "answer": (3, 1),
    }
