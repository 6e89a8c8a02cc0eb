import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    create_corpus_df,
    generate_fuzz_texts,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict
from tillbook.llm import queries, unit_scores
from tillbook.llm.language_models import PpmModel


class ReferencePpm:
    """Reference implementation of prediction by partial matching (PPM) that processes one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
                    if self.counts[context][symbol] > 1:
                        break

    def steps(self, text):
        symbols = (*[256] * self.order, *(text or "").encode().lower(), 256)
        for position in range(self.order, len(symbols)):
            yield [
                symbols[start:position]
                for start in range(position - self.order, position + 1)
            ], symbols[position]

    def probability(self, contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(None, map(self.counts.get, contexts)):
            total = len(symbol_counts) + sum(
                count
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            )
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / total
            escape_prob, excluded = escape_prob * len(
                symbol_counts
            ) / total, excluded | set(symbol_counts)
        return escape_prob / (257 - len(excluded))

    def log_prob(self, text):
        return math.fsum(
            math.log10(self.probability(*step)) for step in self.steps(text)
        )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cadabra bar"], 2)
    for contexts, _ in model.steps("abrzab"):
        assert sum(
            model.probability(contexts, symbol) for symbol in range(257)
        ) == pytest.approx(1)


@pytest.mark.parametrize("head_units", [40, unit_scores.HEAD_UNITS])
def test_scores_match_reference_models_regardless_of_lookup_path(
    spark, tmp_path, monkeypatch, head_units
):
    monkeypatch.setattr(unit_scores, "HEAD_UNITS", head_units)
    texts = [generate_text(n, 30, vocabulary=300).title() for n in range(40)] + [
        "x" * 100 + " y",
        generate_text(0, 20_000),
    ]
    rows = with_edge_case_rows(
        texts + generate_fuzz_texts(["é", "É", "\x0b", "q", " ", " ", "😀"], 20)
    )
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    unigram_counts = Counter(
        token for text in training_texts for token in tokenize(text)
    )
    reference_model = ReferencePpm(training_texts, 4)
    total_tokens = unigram_counts.total()

    def build_expected_row(doc_id, text):
        frequencies = [unigram_counts[token] for token in tokenize(text)]
        unigram_log_prob = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(unigram_counts) + 1)))
            for count in frequencies
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(frequencies),
            sum(map(bool, frequencies)),
            total_tokens,
            unigram_log_prob,
            reference_model.log_prob(text),
        )

    result_df = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).drop("bits_per_symbol")
    actual_and_expected = (
        map(tuple, result_df.collect()),
        (build_expected_row(*row) for row in rows),
    )
    for actual, expected in zip(
        *(
            sorted(score_rows, key=lambda row: (str(row[0]), row[2]))
            for score_rows in actual_and_expected
        ),
        strict=True,
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=1e-9)


@pytest.mark.parametrize(
    "order, training",
    [(0, ["abracadabra"]), (5, ["abracadabra", "cadabra bar"]), (2, [])],
)
def test_ppm_matches_reference_for_other_orders_and_empty_training_set(
    spark, order, training
):
    texts = ["abracadabra", "barbara zebra", ""]
    reference_model = ReferencePpm(training, order)
    model = PpmModel.train(create_corpus_df(spark, enumerate(training)), order)
    scores_df = unit_scores.score_documents(
        create_corpus_df(spark, enumerate(texts)), {"ppm": model}
    ).select("doc_id", "ppm.*")
    assert collect_as_dict(scores_df, "doc_id", "log_prob") == pytest.approx(
        dict(enumerate(map(reference_model.log_prob, texts)))
    )


def test_held_out_text_has_low_bits_per_symbol(spark, small):
    scores_df = queries.language_model_scores(spark, small).filter("held_out")
    assert scores_df.selectExpr("median(bits_per_symbol)").first()[0] < 3
