"""Secret scanning tests. All keys, tokens and passwords are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    generate_fuzz_texts,
    build_expected_rows,
    summarize_spans,
    read_parquet_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import queries
from tillbook.llm.secret_scan import RULES, SecretRule, scan_secrets
from tillbook.llm.trigrams import (
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
    write_index,
)

COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = "token|PassWord|passwd|ApiKey|api_key|secret|toKen|=| = |:|'|\"| |abc|0123456789ab|AKIA|QWERTY12|é|😀"


def plain_scan(text):
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    return summarize_spans(spans_by_kind)


def test_indexed_scan_matches_reference_scan(spark, small, tmp_path):
    texts = [
        "😀 token = 'abcdef'",
        "token=token = abcdefg",
        "é " * 200_000 + "secret:abcdef " * 20_000,
        "a" * 300_000,
    ]
    rows = with_edge_case_rows(
        texts + generate_fuzz_texts(TEXT_FRAGMENTS.split("|"), 1_000)
    ) + read_parquet_rows(small, "documents", "doc_id", "text")
    result_df = queries.secrets_by_document(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_as_multiset(result_df, *COLUMNS) == build_expected_rows(
        rows, plain_scan
    )


def test_each_extended_rule_detects_its_secret_format(spark):
    examples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 16,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://nobody:xxxx@",
    }
    texts = [
        f"see ftp{secret}" if ":" in secret else f"look,  {secret}"
        for secret in examples.values()
    ]
    result_df = scan_secrets(create_corpus_df(spark, enumerate(texts)))
    assert collect_as_dict(result_df, "doc_id", "secrets") == {
        doc_id: [(kind, 7, 7 + len(secret))]
        for doc_id, (kind, secret) in enumerate(examples.items())
    }


def test_private_key_span_includes_key_body(spark):
    begin_marker, end_marker = (
        f"-----{boundary} MADE UP PRIVATE KEY-----" for boundary in ("BEGIN", "END")
    )
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,XX\n"
    unencrypted_key, encrypted_key = (
        f"{begin_marker}\n{body}\n{end_marker}"
        for body in ("xxxx\n" * 100_000, f"{headers}\nxx==")
    )
    result_df = scan_secrets(
        create_corpus_df(
            spark,
            enumerate(
                [
                    f"{unencrypted_key} after",
                    encrypted_key,
                    f"{begin_marker} {encrypted_key}",
                ]
            ),
        )
    )
    assert collect_as_dict(result_df, "doc_id", "secrets") == {
        0: [("private_key", 0, len(unencrypted_key))],
        1: [("private_key", 0, len(encrypted_key))],
        2: [
            ("private_key", 0, len(begin_marker)),
            (
                "private_key",
                len(begin_marker) + 1,
                len(f"{begin_marker} {encrypted_key}"),
            ),
        ],
    }


@pytest.mark.parametrize("group, min_length", [(0, 5), (1, 4)])
def test_enforces_min_length_for_rules_with_lookarounds(spark, group, min_length):
    rule = SecretRule("pin", r"(?<=till )#([0-9]+)(?=;)", group, min_length)
    result_df = scan_secrets(
        create_corpus_df(spark, [(1, "till #123; till #1234; door #12345;")]), [rule]
    )
    assert collect_as_dict(result_df, "doc_id", "secrets") == {1: [("pin", 16, 21)]}


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]
    assert build_trigram_query("AKIA[A-Z]+") == {frozenset({"aki"}), frozenset({"kia"})}
    assert build_trigram_query("(abc|xyz).*q") == {frozenset({"abc", "xyz"})}
    assert not build_trigram_query("abc|x") and not build_trigram_query("(abc)?d")


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-e]", "[^a]", ".", "é", r"\d"]),
    lambda subpatterns: st.one_of(
        st.lists(subpatterns, min_size=2, max_size=5).map("".join),
        st.lists(subpatterns, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.tuples(
            subpatterns, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])
        ).map(lambda p: f"({p[0]}){p[1]}"),
    ),
    max_leaves=12,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abcdeBé7 ")
    ).lower()
    assert all(
        any(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_intersects_postings_when_clause_count_exceeds_bitmask_width(spark):
    documents_df = create_corpus_df(
        spark, [(1, "KEY77x"), (2, "key7 and 77x"), (3, "key"), (4, "key12x key99x")]
    )
    trigram_queries = {
        f"rule{n}": build_trigram_query(f"key{n}x") for n in range(10, 100)
    }
    matches_by_doc = collect_as_dict(
        find_matching_documents(build_trigram_postings(documents_df), trigram_queries),
        "doc_id",
        "queries",
    )
    assert matches_by_doc == {1: ["rule77"], 4: ["rule12", "rule99"]}


def test_scan_verifies_only_candidates_from_persisted_index(spark, tmp_path):
    postings_df = write_index(
        create_corpus_df(spark, [(1, "token=abcdef"), (2, "nothing")]),
        str(tmp_path / "index"),
    )
    result_df = scan_secrets(
        create_corpus_df(spark, [(1, "token=abcdef"), (2, "token=abcdef")]),
        RULES[:1],
        postings_df,
    )
    assert collect_as_dict(result_df, "doc_id", "secrets") == {
        1: [("assign", 0, 12)],
        2: [],
    }


def test_rejects_rules_that_match_empty_string(spark):
    with pytest.raises(ValueError, match="empty string"):
        scan_secrets(create_corpus_df(spark, []), [SecretRule("any", "a*")])
