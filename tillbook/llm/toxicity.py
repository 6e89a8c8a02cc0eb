"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The network is trained on a sample of the labelled documents, capped by row count and size in bytes. Thresholds are
then calibrated in Spark on the remaining labelled documents. Scores depend only on the text; the language only
determines the rejection threshold.
"""

from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import sliced_udf, iter_slices, document_text
from tillbook.llm.text_cnn import TextCnn, hash_words
from tillbook.llm.words import rolling_hashes
from tillbook.operators.sparse import split_by_keys
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Workspace

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Moving a threshold by 0.1 must eliminate more than one error, so languages with few labels keep the default.
ERRORS_PER_THRESHOLD = 10
MAX_LANGUAGES = 10_000
# One in this many labelled IDs is held out from training, so even small datasets have rows for calibration.
CALIBRATION_FOLDS = 8
SKETCH_SIZE = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with fixed-size broadcast weights and per-language threshold overrides."""

    weights: Broadcast
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 8_000,
        max_bytes: int = 24_000_000,
        steps: int = 300,
    ) -> "ToxicityModel":
        """Train a model on ``labels`` (``doc_id``, ``toxic``). ``documents`` must include a ``lang`` column.

        The training sample uses full texts and is capped at ``max_examples`` IDs and ``max_bytes``, with both limits
        split evenly between the classes. Near duplicates are removed. Label rows with nulls are ignored, and an ID
        is toxic if any of its labels is. With no labels, every text scores about 0.12 and none is rejected.
        """
        with Workspace() as workspace:
            labels = workspace.store(
                labels.dropna(subset=["doc_id", "toxic"])
                .groupBy("doc_id")
                .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
            )
            sample = _sample_training_examples(
                documents, labels, max_examples, max_bytes
            )
            network = TextCnn.fit(*_examples(documents, sample), steps)
            model = cls(documents.sparkSession.sparkContext.broadcast(vars(network)))

            holdout_labels = workspace.store(labels.join(sample, "doc_id", "anti"))
            holdout_docs, _ = split_by_keys(
                documents.select("doc_id", "text", "lang"), holdout_labels, ["doc_id"]
            )
            scored = holdout_docs.select(
                "doc_id", "lang", model._score().alias("score")
            ).join(holdout_labels, "doc_id")
            return replace(model, thresholds=calibrate_thresholds(scored))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), the ``threshold`` for the row's ``lang``, and a ``rejected`` flag.

        Texts are never truncated, and null texts are treated as empty. Null or unknown languages use the default
        threshold. Rows scoring at or above the threshold are rejected.
        """
        scored = documents.withColumns(
            {"score": self._score(), "threshold": self._threshold()}
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`score` would reject, preserving the input schema."""
        return documents.filter(self._score() < self._threshold())

    def _score(self) -> Column:
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(TextCnn(**weights.value).score, hash_words(texts)), pa.float64()
            )

        return sliced_udf(score_batch, "double")(document_text())

    def _threshold(self) -> Column:
        overrides = F.create_map(*map(F.lit, chain(*self.thresholds.items()))).cast(
            "map<string, double>"
        )
        return F.coalesce(
            F.try_element_at(overrides, F.col("lang").cast("string")),
            F.lit(DEFAULT_THRESHOLD),
        )


def calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Return per-language thresholds that minimise errors, given ``lang``, ``score`` and ``label`` columns.

    Languages that keep the default threshold are omitted.
    """
    # Moving the threshold past a row removes an error if the default misclassifies it, and adds one otherwise.
    default_step = int(DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    step = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    is_above = F.col("step") >= default_step
    window = Window.partitionBy("lang", is_above).orderBy(
        F.abs(F.col("step") - default_step)
    )
    threshold = (F.col("step") + is_above.cast("int")) / THRESHOLD_STEPS
    error_reduction = F.sum(
        F.when(is_above, -F.col("surplus")).otherwise(F.col("surplus"))
    ).over(window)
    overrides = (
        scored.filter(F.col("lang").isNotNull())
        .groupBy(F.col("lang").cast("string").alias("lang"), step.alias("step"))
        .agg(F.sum(2 * F.col("label") - 1).alias("surplus"))
        .withColumn(
            "gain",
            error_reduction
            - ERRORS_PER_THRESHOLD * F.abs(threshold - DEFAULT_THRESHOLD),
        )
        .filter("gain > 0 AND step > 0")
        .groupBy("lang")
        .agg(F.max(F.struct("gain", threshold.alias("threshold")))["threshold"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(overrides) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values with thresholds of their own"
        )
    return dict(overrides)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the training examples, sampled in ID hash order."""
    id_hash = F.xxhash64("doc_id")
    eligible = labels.filter(F.pmod(id_hash, F.lit(CALIBRATION_FOLDS)) != 0)
    clean, toxic = (
        eligible.filter(F.col("label") == label)
        .orderBy(id_hash)
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sizes = (
        documents.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy(id_hash, "doc_id", "label")
        .agg(F.sum(F.octet_length(document_text()) + 64))
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected = []
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append((doc_id, label))
    return F.broadcast(
        create_dataframe(documents.sparkSession, selected, labels.schema)
    )


def _examples(
    documents: DataFrame, sample: DataFrame
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect hashed texts and labels, dropping near duplicates so their rare words do not appear predictive."""
    joined = documents.select("doc_id", document_text().alias("text")).join(
        sample, "doc_id"
    )
    table = joined.select(
        F.xxhash64("doc_id", "text").alias("draw"), "text", "label"
    ).toArrow()
    texts = [
        text
        for chunk in table["text"].chunks
        for rows in iter_slices(chunk)
        for text in hash_words(chunk[rows])
    ]
    seen_hashes, unique_indices = set(), []
    for i in np.argsort(table["draw"].to_numpy()):
        starts = np.arange(texts[i].shape[1] - 2)
        sketch = np.unique(
            rolling_hashes(texts[i][0].astype(np.uint64), starts, starts + 3)
        )[:SKETCH_SIZE].tolist()
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_indices.append(i)
        seen_hashes.update(sketch)
    return [texts[i] for i in unique_indices], table["label"].to_numpy()[unique_indices]
