"""Queries that run each operator with its production settings on the full tables in a folder.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Long lists are
reported as SHA-256 digests so that runs are cheap to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, pii, secret_scan, token_counts
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language_models import PpmModel, UnigramModel
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.simhash import group_near_duplicates
from tillbook.llm.toxicity import ToxicityModel
from tillbook.llm.unit_scores import score_documents
from tillbook.llm.vector_search import top_k_inner_products
from tillbook.sources.folder import FolderSource

FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

# DuckDB equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of the base spans, and all detected spans."""
    scanned = secret_scan.scan_secrets(read(spark, folder, "documents"))
    return scanned.select(
        "doc_id",
        *_span_summary_columns(
            "secrets", [rule.kind for rule in secret_scan.BASE_RULES]
        ),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read(spark, folder, "documents"), get_default_tokenizer_path()
    ).select("doc_id", *token_summary_columns())


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = group_near_duplicates(
        read(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def licenses_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base phrase count and first and last positions, license labels and highest similarity."""

    def format_labels(licenses_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{licenses_column}.label")), ","
        )

    scanned = scan_licenses(read(spark, folder, "documents"))
    return scanned.withColumn(
        "base", F.filter("licenses", lambda match: match["base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.similarity"), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th ``vec_id``, quantizing in steps of 1/256."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    vectors = read(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, exclude_self=True
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted class at 0.5, and whether its language threshold rejects it."""
    scored = train_toxicity_model(spark, folder).score(read(spark, folder, "documents"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum item coverage and matched benchmark item IDs."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def pii_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by base kind, a digest of the base spans, all spans and the top score."""
    summary_columns = _span_summary_columns(
        "pii", [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    )
    top_score = F.coalesce(F.array_max("pii.score"), F.lit(0.0)).alias("top_score")
    return pii.find_pii(read(spark, folder, "documents")).select(
        "doc_id", *summary_columns, top_score
    )


def tokens_by_paragraph(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document paragraph, assigning each token to the paragraph containing its first character."""
    return token_counts.count_tokens(
        read(spark, folder, "documents"),
        token_counts.paragraph_sections(),
        get_default_tokenizer_path(),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return document log probabilities under PPM (``score``) and unigram models trained on four of five folds."""
    documents = read(spark, folder, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    train_documents = documents.filter(~held_out)
    unigram_model = UnigramModel.train(train_documents)
    return score_documents(
        documents, {"words": unigram_model, "bytes": PpmModel.train(train_documents)}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_units").alias("n_tokens"),
        "words.n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log_prob").alias("base_score"),
        F.col("bytes.log_prob").alias("score"),
        F.expr("-bytes.log_prob / log10(2) / bytes.n_units").alias("bits_per_symbol"),
    )


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a full table from the folder."""
    return FolderSource(spark, folder).read(table)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the test fold."""
    labels = read(spark, folder, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
    return ToxicityModel.train(read(spark, folder, "documents"), labels)


def in_fold(fold: int) -> Column:
    """Return a fold membership predicate based on the CRC32 of ``doc_id``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def token_summary_columns() -> list[Column]:
    """Return the token count and digest columns for the output of ``bpe.round_trip``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _span_summary_columns(spans_column: str, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256)
    return [
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col(spans_column)).alias("spans"),
    ]
