import re

import pytest

from tests.llm.support import (
    create_corpus_df,
    generate_fuzz_texts,
    build_expected_rows,
    generate_text,
    read_parquet_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import queries
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import scan_licenses

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TEXT_FRAGMENTS = [
    "CC BY-NC ",
    "cc ",
    "by_",
    "nc",
    "Under the ",
    "MIT License.",
    "Apache License, ",
    "Version 2.0",
    "é",
    "\n",
]


def plain_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (n, label)
        for n in range(len(words))
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    ]
    positions = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrase_detection_matches_reference_scan(spark, small, tmp_path):
    texts = [
        "cc by nc cc by nc",
        "cc by",
        "nc",
        generate_text(1, 200_000) + " cc-by-nc" * 3_000,
        *generate_fuzz_texts(TEXT_FRAGMENTS, 500),
    ]
    rows = with_edge_case_rows(texts) + read_parquet_rows(
        small, "documents", "doc_id", "text"
    )
    result_df = queries.licenses_by_document(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_as_multiset(
        result_df.drop("labels", "score")
    ) == build_expected_rows(rows, plain_scan)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.score > 0) == bool(row.labels)


def test_every_template_matches_its_own_text(spark):
    licenses_by_doc = collect_as_dict(
        scan_licenses(create_corpus_df(spark, enumerate(t.text for t in TEMPLATES))),
        "doc_id",
        "licenses",
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert (template.label, 1.0) in {
            (span.label, span.similarity) for span in licenses_by_doc[doc_id]
        }


def test_merges_votes_from_adjacent_diagonals_to_tolerate_edits(spark):
    words = generate_text(1, 50).split()
    edited_words = [
        *words[:10],
        "new",
        "words",
        *words[10:25],
        *words[26:40],
        "changed",
        *words[41:],
    ]
    words_by_doc = {
        1: ["before", *edited_words, "after"],
        2: words + words,
        3: words[:45],
        4: words[:30],
        5: words[25:] + words[:25],
    }
    documents_df = create_corpus_df(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()],
    )
    licenses_by_doc = collect_as_dict(
        scan_licenses(documents_df, [LicenseTemplate("own", " ".join(words), 0.8)]),
        "doc_id",
        "licenses",
    )
    assert {
        n: [(s.first_word, s.end_word, s.similarity) for s in spans]
        for n, spans in licenses_by_doc.items()
    } == {
        1: [(1, 52, 0.92)],
        2: [(0, 50, 1.0), (50, 100, 1.0)],
        3: [(0, 45, 0.9)],
        4: [],
        5: [],
    }


def test_rejects_template_that_could_match_with_zero_votes(spark):
    with pytest.raises(ValueError, match="too short or too loose"):
        scan_licenses(
            create_corpus_df(spark, []), [LicenseTemplate("short", "public domain")]
        )
