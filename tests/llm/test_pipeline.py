"""Tests for the corpus pipeline and behavior shared by all queries. Toxic terms and addresses are synthetic."""

import os
import pickle
import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_corpus_df, generate_text, write_corpus
from tests.support import collect_as_dict
from tillbook.llm import bpe, pii, queries

QUERIES = [
    queries.secrets_by_document,
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.licenses_by_document,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.pii_by_document,
    queries.tokens_by_paragraph,
    queries.language_model_scores,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 60) for n in range(200)} | {
        200: None,
        201: generate_text(201, 100_000),
    }
    toxic_docs = {
        300 + n: f"{generate_text(300 + n, 30)} zorblax {generate_text(n - 300, 30)}"
        for n in range(80)
    }
    benchmark_item = generate_text(999, 30)
    dirty_docs = {
        400: clean_docs[7].upper(),
        401: "",
        402: f"{generate_text(402, 50)} {benchmark_item}",
        403: "Write to kim@example.org soon",
    }
    labels = [(n, int(n in toxic_docs)) for n in [*range(150), *range(300, 360)]]
    rows = [
        *(clean_docs | toxic_docs | dirty_docs).items(),
        (5, clean_docs[5]),
        (None, "without an id"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    tokenized_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected = clean_docs | {
        200: "",
        403: "Write to [EMAIL] soon",
        None: "without an id",
    }
    assert Counter(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized_rows
    ) == Counter(expected.items())


def test_cleaning_stages_preserve_input_schema(spark, small):
    documents_df = queries.read(spark, small, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents_df, small)
        assert result_df.dtypes == documents_df.dtypes
        assert result_df.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, absent",
    [
        (queries.secrets_by_document, "Python|Arrow|Cartesian|NestedLoop"),
        (queries.nearest_vectors, "Cartesian|NestedLoop"),
        (queries.bpe_round_trip, "Exchange"),
        (queries.pii_by_document, "Exchange"),
        (queries.tokens_by_paragraph, "Exchange"),
    ],
)
def test_physical_plan_avoids_expensive_operators(spark, small, capsys, query, absent):
    query(spark, small).explain()
    assert not re.search(absent, capsys.readouterr().out)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Deliberately build a string that contains invalid UTF-8.
    invalid_utf8_df = create_corpus_df(spark, [(1, "")]).withColumn(
        "text", F.unhex(F.lit("61FF62")).cast("string")
    )
    assert collect_as_dict(
        bpe.round_trip(invalid_utf8_df, queries.get_default_tokenizer_path()),
        "doc_id",
        "decoded",
    ) == {1: "a�b"}


def test_pickled_task_functions_run_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.dump(pickle.load(sys.stdin.buffer)('a@example.org'), sys.stdout.buffer)"
    subprocess_kwargs = {"cwd": tmp_path, "env": os.environ | {"PYTHONPATH": ""}}
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(pii.spans_in),
        **subprocess_kwargs,
    )
    assert pickle.loads(output) == pii.spans_in("a@example.org")
