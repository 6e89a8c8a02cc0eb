"""Tests for toxicity scoring. The toxic terms in the generated corpora are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_corpus_df,
    generate_text,
    read_parquet_rows,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import collect_as_dict, collect_as_multiset
from tillbook.llm import queries, text_cnn, toxicity
from tillbook.llm.text_cnn import TextCnn, hash_words
from tillbook.llm.toxicity import ToxicityModel

LABELS = [(n, int(n % 4 == 0)) for n in range(400)]
TEXTS = [
    f"{generate_text(n, 20)} {'Zorblax!' * toxic} {generate_text(-n, 20)}"
    for n, toxic in LABELS
]


def test_holdout_auc_and_accuracy_exceed_baselines(spark, medium):
    labels = dict(read_parquet_rows(medium, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in queries.toxicity_scores(spark, medium).filter("held_out").collect()
        if row.doc_id in labels
    ]
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if labels[row.doc_id] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) > len(
        clean_scores
    ) / len(rows)


def test_scores_use_full_text_without_holdout_label_leakage(spark, tmp_path_factory):
    rows = with_edge_case_rows(
        [*TEXTS, generate_text(1, 150_000) + " zorblax", generate_text(1, 150_000)]
    )
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, toxic in LABELS
    ] * 2
    folders = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        for documents, labels in (
            (rows, LABELS),
            ([(*row, "xx") for row in rows], flipped_labels + [(3, None), (None, 1)]),
        )
    )
    scores, flipped_scores = (
        collect_as_multiset(
            queries.toxicity_scores(spark, folder), "doc_id", "score", "predicted"
        )
        for folder in folders
    )
    assert scores == flipped_scores and scores.total() == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    toxic_ids = {doc_id for doc_id, text in rows if "zorblax" in (text or "").lower()}
    assert {doc_id for doc_id, _, predicted in scores if predicted} == toxic_ids


def test_multi_word_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 2, 5)} {'blim blam' if n % 2 else 'blam blim'} {generate_text(-n, 2, 5)}"
        for n in range(400)
    ]
    hashed_texts = hash_words(pa.array(texts))
    labels = np.arange(400) % 2
    model = TextCnn.fit(hashed_texts[:300], labels[:300], steps=300)
    assert [model.score(text) >= 0.5 for text in hashed_texts[300:]] == labels[
        300:
    ].tolist()


def test_chunked_scoring_matches_full_text_scoring(monkeypatch):
    model = TextCnn.fit(hash_words(pa.array(TEXTS)), np.array(LABELS)[:, 1], steps=20)
    (text,) = hash_words(pa.array([" ".join(TEXTS)]))
    full_text_score = model.score(text)
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", 7)
    assert model.score(text) == pytest.approx(full_text_score)


def test_calibration_overrides_language_threshold_only_with_enough_error_reduction(
    spark,
):
    scores_by_lang = {
        "mild": [(0.305, 1)] * 20 + [(0.1, 0)] * 50,
        "rough": [(0.695, 0)] * 20 + [(0.9, 1)] * 20,
        "rare": [(0.2, 1)],
        None: [(0.3, 1)] * 20,
    }
    rows = [(lang, *pair) for lang, pairs in scores_by_lang.items() for pair in pairs]
    thresholds = toxicity.calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert thresholds == {"mild": 0.3, "rough": 0.7}


def test_drop_toxic_uses_per_language_threshold(spark):
    untrained_model = ToxicityModel.train(
        create_corpus_df(spark, []), create_corpus_df(spark, [], "labels")
    )
    documents_df = create_corpus_df(
        spark, [(1, "text", "strict"), (2, "text", "other"), (3, None, None)]
    )
    filtered_df = ToxicityModel(untrained_model.weights, {"strict": 0.1}).drop_toxic(
        documents_df
    )
    assert filtered_df.columns == documents_df.columns
    assert collect_as_dict(filtered_df, "doc_id", "score") == {2: "extra", 3: "extra"}


@pytest.mark.parametrize(
    "bound, most", [({"max_examples": 30}, 30), ({"max_bytes": 8_000}, 20)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most):
    samples = []
    original_examples = toxicity._examples
    monkeypatch.setattr(
        toxicity,
        "_examples",
        lambda *args: samples.append(original_examples(*args)) or samples[0],
    )
    ToxicityModel.train(
        create_corpus_df(spark, enumerate(TEXTS)),
        create_corpus_df(spark, LABELS, "labels"),
        steps=1,
        **bound,
    )
    ((texts, _),) = samples
    assert most / 2 < len(texts) <= most
