"""Detect license text using diagonal voting, as in FASTA sequence search (Pearson and Lipman, 1988).

Hashed word n-grams from each document are joined to their positions in the templates. Each hit votes for a
diagonal: its document position minus its template position. An exact copy puts all its votes on one diagonal,
while each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are therefore merged,
and spans with enough votes are verified by word-level edit distance.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.joins import join_null_safe
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    join_document_text,
    select_with_key,
    sliced_udf,
    document_text,
)
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.llm.words import ascii_words, explode_word_ngrams, tokenize_document
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize

# To compute word-level edit distance, each template word is encoded as one character, starting at this code point.
FIRST_SYMBOL = 0x10000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``licenses`` for each row.

    Text is tokenized with ``words.ascii_words``. Each match has ``first_word`` (zero-based), ``end_word``
    (exclusive), ``label``, ``similarity`` (0 to 1) and ``base``, and matches are sorted by those fields in order.
    Every occurrence of an exact-match template is reported, including overlapping ones. Texts are not truncated;
    null or empty text has no words and no licenses. Duplicate rows each get a result.
    """
    template_ngrams, template_lookup = _build_template_tables(
        documents.sparkSession, templates, ngram_size
    )
    hits = explode_word_ngrams(
        select_with_key(documents, "text"), ascii_words, ngram_size
    ).join(template_ngrams, "gram")
    spans = F.collect_list(F.struct("template", "first_word", "end_word")).alias(
        "spans"
    )
    candidates = materialize(
        _select_candidate_spans(hits, template_lookup).groupBy(*DOCUMENT_KEY).agg(spans)
    )

    license_match = F.struct("first_word", "end_word", "label", "similarity", "base")
    licenses = (
        _verify_candidates(join_document_text(documents, candidates), template_lookup)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(license_match).alias("found"))
    )
    n_words = sliced_udf(lambda texts: ascii_words(texts).value_lengths(), "long")(
        document_text()
    )
    return join_null_safe(
        select_with_key(documents, n_words.alias("n_words")),
        licenses,
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        "n_words",
        F.sort_array(F.coalesce("found", F.array())).alias("licenses"),
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the template n-gram and lookup tables. Both are broadcast, as they come from local data of known size."""
    rows = []
    for template_id, template in enumerate(templates):
        words = [
            word.decode()
            for word in ascii_words(pa.array([template.text])).values.to_pylist()
        ]
        max_edits = math.floor(round((1 - template.min_similarity) * len(words), 9))
        # Each edit invalidates at most ngram_size n-grams.
        min_votes = len(words) - ngram_size + 1 - ngram_size * max_edits
        if min_votes < 1:
            raise ValueError(
                f"a template of {template.label} is too short or too loose for grams of {ngram_size} words"
            )
        encoded_words = "".join(chr(FIRST_SYMBOL + words.index(word)) for word in words)
        rows.append(
            (
                template_id,
                template.label,
                template.base,
                template.text,
                words,
                encoded_words,
                max_edits,
                min_votes,
            )
        )
    columns_ddl = "template int, label string, base boolean, text string, words array<string>, spelling string"
    template_lookup = create_dataframe(
        spark, rows, StructType.fromDDL(f"{columns_ddl}, max_edits int, min_votes int")
    )
    template_ngrams = explode_word_ngrams(
        template_lookup.select("template", "text"), ascii_words, ngram_size
    )
    return F.broadcast(
        template_ngrams.withColumnRenamed("position", "place")
    ), F.broadcast(template_lookup.drop("text"))


def _select_candidate_spans(hits: DataFrame, template_lookup: DataFrame) -> DataFrame:
    diagonals = (
        hits.groupBy(
            *DOCUMENT_KEY,
            "template",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        .join(
            template_lookup.select(
                "template", "max_edits", "min_votes", F.size("words").alias("length")
            ),
            "template",
        )
    )
    # Window frames need constant bounds, so scale the diagonals to put those within max_edits at most 1 apart.
    scaled_diagonal = F.col("diagonal") / (F.col("max_edits") + 0.5)
    band_window = (
        Window.partitionBy(*DOCUMENT_KEY, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )

    def argmax_diagonal(metric: Column) -> Column:
        return F.max(F.struct(metric.alias("measure"), "votes", "diagonal")).over(
            band_window
        )["diagonal"]

    merged = diagonals.withColumns(
        {
            "band_votes": F.sum("votes").over(band_window),
            "peak": argmax_diagonal(F.col("votes")),
            "first_word": F.greatest(argmax_diagonal(-F.col("first")), F.lit(0)),
            "end_word": argmax_diagonal(F.col("last")) + F.col("length"),
        }
    )
    return merged.filter(
        "diagonal = peak AND band_votes >= min_votes AND end_word > first_word"
    )


def _verify_candidates(candidates: DataFrame, template_lookup: DataFrame) -> DataFrame:
    def add_span_words(span: Column) -> Column:
        return span.withField(
            "quoted",
            F.slice(
                "said", span["first_word"] + 1, span["end_word"] - span["first_word"]
            ),
        )

    def encode_word(word: Column) -> Column:
        position = F.array_position("words", word).cast("int")
        return F.when(position > 0, F.substring("spelling", position, 1)).otherwise("?")

    return (
        candidates.withColumn("said", tokenize_document(ascii_words))
        .select(*DOCUMENT_KEY, F.inline(F.transform("spans", add_span_words)))
        .join(template_lookup, "template")
        .withColumn(
            "edits",
            F.levenshtein(
                F.array_join(F.transform("quoted", encode_word), ""), "spelling"
            ),
        )
        .filter("edits <= max_edits")
        .withColumn("end_word", F.col("first_word") + F.size("quoted"))
        .withColumn("similarity", 1 - F.col("edits") / F.size("words"))
    )
