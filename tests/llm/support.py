"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": "int64", "text": "string", "lang": "string"}),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "embeddings": pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())}),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash document row words grams gram position fingerprint component_id rows score label queries spans item "
    "pii redacted token_ids decoded sections counts unit heads vector length template rank held_out odd.name"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "İstanbul Kelvin ǅ 😀 naïve x\x00y\x1cz ",
    "\n\n.",
]


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join("bdfgklmnpr"[int(digit)] + "ao"[int(digit) % 2] for digit in str(n))
        for n in word_ids
    )


def with_edge_case_rows(texts):
    """Assign IDs from 0, then append edge-case texts, a duplicate row, a duplicate ID and two rows with null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, texts[0]),
        (None, texts[0]),
        (None, "nameless and harmless text"),
    ]


def table(table_name, rows):
    """Build an Arrow table with extra columns to expose name collisions. Short rows are padded with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )
    for column in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            column, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_table


def create_corpus_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(table(table_name, rows))


def write_corpus(corpus_dir, **tables):
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, ())),
            Path(corpus_dir, f"{table_name}.parquet"),
        )
    return str(corpus_dir)


def read_parquet_rows(corpus_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                Path(corpus_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def build_expected_rows(rows, reference_fn):
    """Return a multiset of ``(doc_id, *reference_fn(text))`` tuples, treating null text as empty."""
    return Counter((doc_id, *reference_fn(text or "")) for doc_id, text in rows)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_spans(spans_by_kind):
    """Return the number of ``(start, end)`` spans per kind, followed by a SHA-256 hash of all spans."""
    spans = [
        (start, end, kind)
        for kind, kind_spans in spans_by_kind.items()
        for start, end in kind_spans
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    )
    return *map(len, spans_by_kind.values()), sha256(serialized)


def generate_fuzz_texts(fragments, count, seed=0):
    """Generate texts by concatenating random fragments without separators to exercise boundary cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 30))) for _ in range(count)
    ]
