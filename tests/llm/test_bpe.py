import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    generate_fuzz_texts,
    build_expected_rows,
    generate_text,
    sha256,
    read_parquet_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import bpe, queries

TEXT_FRAGMENTS = (
    "'|'s|'ll|'re|'S|l|e| | |\n|\t| |\x1c|\x85|a|aa|7|!|é|é|😀|漢|<|endoftext|>".split(
        "|"
    )
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.Codec(spark, queries.get_default_tokenizer_path())


def test_token_ids_and_decoded_text_match_tokenizers_library(
    spark, small, tmp_path, library
):
    def reference_summary(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )

    texts = [
        "it's <|endoftext|>'s",
        "a" * 50_001,
        generate_text(1, 200_000),
        generate_text(2, 5_000).replace(" ", ""),
    ]
    texts += generate_fuzz_texts([*TEXT_FRAGMENTS, "<|endoftext|>"], 3_000)
    rows = with_edge_case_rows(texts) + read_parquet_rows(
        small, "documents", "doc_id", "text"
    )
    assert collect_as_multiset(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, documents=rows))
    ) == build_expected_rows(rows, reference_summary)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_codec_matches_library_and_round_trips_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_token_pair_is_compatible_iff_merge_preserves_it(codec):
    vocabulary = codec.vocabulary
    rng = random.Random(0)
    token_bytes = vocabulary.spellings.to_pylist()
    repeated_char_tokens = [
        token
        for token, byte_values in enumerate(token_bytes)
        if set(byte_values) in ({45}, {46}, {97})
    ]
    pairs = [(rng.randrange(5_000), rng.randrange(50_000)) for _ in range(20_000)]
    pairs += [
        (left, right) for left in repeated_char_tokens for right in repeated_char_tokens
    ]
    merged = vocabulary.merge(
        pa.array([token_bytes[left] + token_bytes[right] for left, right in pairs])
    ).to_pylist()
    expected = [tuple(ids) == pair for ids, pair in zip(merged, pairs)]
    assert vocabulary.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_merge_only_for_incorrect_proposals(codec, monkeypatch):
    vocabulary, merged_words = codec.vocabulary, []
    words = pa.array(generate_text(3, 500).encode().split())
    original_merge = vocabulary.merge
    proposed_ids = vocabulary.propose(words).to_pylist()
    expected_ids = original_merge(words).to_pylist()
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda fallback_words: merged_words.extend(fallback_words)
        or original_merge(fallback_words),
    )
    assert vocabulary.encode_words(words).to_pylist() == expected_ids
    assert merged_words == [
        word
        for word, proposed, expected in zip(words, proposed_ids, expected_ids)
        if proposed != expected
    ]
    assert 0 < len(merged_words) < len(words)


def test_decode_handles_incomplete_utf8_and_unknown_ids(spark, library):
    partial_char_ids = library.encode("😀").ids[:1]
    tokens_df = spark.createDataFrame(
        enumerate([partial_char_ids, [64, None, 99_999, -1, 65], [], None]),
        "n int, token_ids array<int>",
    )
    decoded = collect_as_dict(
        bpe.decode(tokens_df, queries.get_default_tokenizer_path()), "n", "decoded"
    )
    assert decoded == {0: library.decode(partial_char_ids), 1: "ab", 2: "", 3: ""}


def test_encode_overwrites_token_ids_and_preserves_other_columns(spark, library):
    documents_df = create_corpus_df(spark, [(1, "Hello there")])
    encoded_df = bpe.encode(documents_df, queries.get_default_tokenizer_path())
    assert encoded_df.columns == documents_df.columns
    assert collect_as_dict(encoded_df, "doc_id", "token_ids", "words") == {
        1: (library.encode("Hello there").ids, "extra")
    }


def test_rejects_unsupported_tokenizer(tmp_path, library):
    tokenizer_path = tmp_path / "lower_case.json"
    tokenizer_path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_tokenizer(tokenizer_path)
