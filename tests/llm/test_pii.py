"""PII detection and redaction tests. All addresses and numbers are synthetic or published examples."""

import re

import pytest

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
from tillbook.llm import pii, queries

TEXT_FRAGMENTS = "a|b.c|@|@x.org|_|.|.|-| | |+|+1 |(|)|0|25|256|007|1.2|555|4111 1111|1111|4111111111111111|é|😀|٣".split(
    "|"
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(number):
    luhn_digits = [
        d if n % 2 == 0 else [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d]
        for n, d in enumerate(extract_digits(number)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda address: max(map(int, address.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: 9 <= len(extract_digits(number)) <= 15,
    ),
}


def plain_scan(text):
    rules = REFERENCE_RULES.items()
    return summarize_spans(
        {
            kind: [m.span() for m in re.finditer(pattern, text) if is_valid(m[0])]
            for kind, (pattern, is_valid) in rules
        }
    )


def test_base_spans_match_reference_scan(spark, small, tmp_path):
    texts = [
        "😀 a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 999.1.2.3.4",
        "é " * 500_000 + "a@example.org, " * 5_000,
    ]
    rows = with_edge_case_rows(
        texts + generate_fuzz_texts(TEXT_FRAGMENTS, 5_000)
    ) + read_parquet_rows(small, "documents", "doc_id", "text")
    result_df = queries.pii_by_document(spark, write_corpus(tmp_path, documents=rows))
    assert collect_as_multiset(
        result_df.drop("spans", "top_score")
    ) == build_expected_rows(rows, plain_scan)


@pytest.mark.parametrize("run", ["7", "a", "1 ", "a.", "+1", "1:"])
def test_long_repetitive_input_does_not_hang_or_crash(run):
    assert "email" in {
        span["kind"]
        for span in pii.spans_in(run * 200_000 + ".1.1.1 and a@example.org")
    }


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("4111111111111111", ["card"]),
        ("4111111111111112", []),
        ("4111111111111111 4111111111111111", ["card_number", "card_number"]),
        ("123-45-6789", ["ssn"]),
        ("666-45-6789", []),
        ("invoice 123-45-6789", []),
        ("202-555-0143", []),
        ("call 202-555-0143", ["local_phone"]),
        ("2001:db8::8a2e:370:7334 but not a::b or 12:30:45", ["ipv6"]),
        ("zoë.x@example.org", ["intl_email", "email"]),
    ],
)
def test_extended_spans_are_filtered_by_validators_and_context(text, kinds):
    assert [span["kind"] for span in pii.spans_in(text)] == kinds


@pytest.mark.parametrize(
    "account",
    ["BE68 5390 0754 7034", "BE68539007547034", "ES91 2100 0418 4502 0005 1332"],
)
@pytest.mark.parametrize(
    "after", ["", " EUR", " BIC GKCCBEBB", " 2026", " {0}", " {0} {0}"]
)
def test_detects_iban_regardless_of_trailing_text(account, after):
    text = f"pay {account}{after.format(account)} today"
    detected_ibans = [
        text[span["start"] : span["end"]]
        for span in pii.spans_in(text)
        if span["kind"] == "iban"
    ]
    assert detected_ibans == [account] * text.count(account)


def test_context_adjusts_base_span_score_without_removing_span():
    scores = [
        pii.spans_in(f"{word} 192.0.2.1")[0]["score"]
        for word in ("Version", "see", "Host")
    ]
    assert scores == pytest.approx([0.25, 0.6, 0.95])


def test_redaction_changes_only_pii_spans(spark):
    documents_df = create_corpus_df(
        spark,
        [
            (1, "😀 zoë.x@example.org or +1 (202) 555-0143."),
            (2, None),
            (3, ""),
            (4, "plain"),
        ],
    )
    redacted_df = pii.redact_pii(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    assert collect_as_dict(redacted_df, "doc_id", "text") == {
        1: "😀 [INTL_EMAIL] or [PHONE].",
        2: None,
        3: "",
        4: "plain",
    }
