"""Five-stage pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves
the input schema, including extra columns, and leaves clean documents unchanged. Null text is treated as empty, long
text is never truncated, and empty input produces empty output. See ``tillbook/llm/README.md`` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import bpe, decontamination, pii, queries, simhash
from tillbook.sources.scratch import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop rows at or above their language's threshold."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item, even if its passages are reordered."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``. No rows are dropped."""
    return pii.redact_pii(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and hashes of the token IDs and decoded text."""
    return bpe.round_trip(docs, queries.get_default_tokenizer_path()).select(
        "doc_id", "token_ids", *queries.token_summary_columns()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and deleted once the next is written."""
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        docs, previous_outputs = queries.read(spark, sf_dir, "documents"), []
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
