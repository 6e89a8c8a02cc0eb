"""Count text units, such as words or byte n-grams, and sum their log probabilities per document.

A model's vocabulary grows with its training corpus, so only a bounded number of the most frequent units (the head)
are broadcast. These make up most of any text and would be hot keys in a join. The remaining units (the tail) are
joined against the full table. The split only affects where a unit is looked up, never its score.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    list_array,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
    document_text,
)
from tillbook.operators.skew import KeySpread
from tillbook.sources.scratch import Workspace, materialize

# These limits cap the broadcast at 40 MB per model.
HEAD_UNITS = 1 << 19
MAX_HEAD_UNIT_BYTES = 64

Splitter = Callable[[pa.Array], pa.ListArray]


class UnitModel(Protocol):
    """A model that scores a text as the sum of its units' log probabilities."""

    @property
    def units_of(self) -> Splitter:
        """A function that runs on executors to split binary texts into units."""

    @property
    def known(self) -> DataFrame:
        """The training vocabulary, with ``unit``, ``count`` and ``log_prob`` columns."""

    def score_unknown(self, units: DataFrame) -> DataFrame:
        """Return ``unit`` and ``log_prob`` for a materialized table of distinct out-of-vocabulary units."""


def count_units(documents: DataFrame, splitter: Splitter, unit_type: str) -> DataFrame:
    """Return each ``unit`` and its total ``count``, pre-aggregating per slice and per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch[0]):
                counts = pc.value_counts(splitter(batch[0][rows]).values)
                yield pa.record_batch(counts.flatten(), names=["unit", "count"])

    texts = documents.select(document_text().cast("binary").alias("text"))
    return (
        texts.mapInArrow(count_partition, f"unit {unit_type}, count long")
        .groupBy("unit")
        .agg(F.sum("count").alias("count"))
    )


def score_documents(documents: DataFrame, models: Mapping[str, UnitModel]) -> DataFrame:
    """Return each row's ``doc_id`` and a struct of ``n_units``, ``n_known`` and ``log_prob`` (base 10) per model.

    Each struct column is named after its model. Texts are read once for all models and are never truncated. Null
    texts are treated as empty. Duplicate rows are preserved.
    """
    heads = documents.sparkSession.sparkContext.broadcast(
        {name: _collect_head_units(model) for name, model in models.items()}
    )
    splitters = {name: model.units_of for name, model in models.items()}

    def score_heads(texts: pa.Array) -> pa.Array:
        head_scores = [
            _score_head(splitter(texts), heads.value[name])
            for name, splitter in splitters.items()
        ]
        return pa.StructArray.from_arrays(head_scores, list(splitters))

    fields = (
        f"`{name}`: struct<n_units: long, log_prob: double, tail: array<{dict(model.known.dtypes)['unit']}>>"
        for name, model in models.items()
    )
    scores = sliced_udf(score_heads, f"struct<{', '.join(fields)}>")(
        document_text().cast("binary")
    )
    with Workspace() as workspace:
        # Materialize the row IDs before using them, so task retries cannot change them.
        with_row_ids = documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            scores.alias("heads"),
        )
        head_scored = totals = workspace.store(with_row_ids)
        result_cols = []
        for i, (name, model) in enumerate(models.items()):
            head, tail = F.col("heads")[name], F.col(f"tail_{i}")
            tail_units = head_scored.select(
                "row", F.explode(head["tail"]).alias("unit")
            )
            totals = totals.join(
                _score_tail(tail_units, model, workspace).toDF("row", f"tail_{i}"),
                "row",
                "left",
            )
            n_known = head["n_units"] - F.zeroifnull(tail["n_unknown"])
            log_prob = head["log_prob"] + F.zeroifnull(tail["log_prob"])
            metrics = (
                head["n_units"].alias("n_units"),
                n_known.alias("n_known"),
                log_prob.alias("log_prob"),
            )
            result_cols.append(F.struct(*metrics).alias(name))
        return materialize(totals.select("doc_id", *result_cols))


def _collect_head_units(model: UnitModel) -> pa.Table:
    short_units = model.known.filter(
        F.octet_length(F.col("unit").cast("string")) <= MAX_HEAD_UNIT_BYTES
    )
    # Select whole buckets from a frequency histogram to avoid sorting the table in a single task.
    freq_bucket = F.floor(4 * F.log2("count"))
    remaining, min_bucket = HEAD_UNITS, None
    for bucket, n_units in sorted(
        short_units.groupBy(freq_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (remaining := remaining - n_units) >= 0:
            min_bucket = bucket
    return (
        short_units.filter(freq_bucket >= F.lit(min_bucket))
        .select("unit", "log_prob")
        .toArrow()
        .combine_chunks()
    )


def _score_head(units: pa.ListArray, head: pa.Table) -> pa.Array:
    """Score head units and collect tail units. Assumes every text has at least one unit, its end-of-text marker."""
    indices = pc.index_in(units.values, head["unit"]).fill_null(len(head)).to_numpy()
    log_probs = np.append(head["log_prob"].to_numpy(), 0.0)
    starts = units.offsets.to_numpy()[:-1]
    in_tail = indices == len(head)
    tails = list_array(
        units.values.filter(in_tail),
        lengths_to_offsets(np.add.reduceat(in_tail, starts, dtype=np.int64)),
    )
    arrays = [units.value_lengths(), np.add.reduceat(log_probs[indices], starts), tails]
    return pa.StructArray.from_arrays(arrays, ["n_units", "log_prob", "tail"])


def _score_tail(units: DataFrame, model: UnitModel, workspace: Workspace) -> DataFrame:
    unit_counts = units.groupBy("unit").agg(F.count("*").alias("rows"))
    unit_stats = workspace.store(
        unit_counts.join(model.known.select("unit", "log_prob"), "unit", "left")
    )
    unknown = model.score_unknown(unit_stats.filter("log_prob IS NULL").select("unit"))
    known = unit_stats.filter("log_prob IS NOT NULL").select(
        "unit", "log_prob", F.lit(False).alias("is_unknown")
    )
    unit_scores = known.unionByName(unknown.withColumn("is_unknown", F.lit(True)))
    key_spread = KeySpread.of_counts(
        unit_stats, unit_stats.agg(F.sum("rows")).first()[0] or 0, "unit"
    )
    metrics = F.struct(
        F.count_if("is_unknown").alias("n_unknown"), F.sum("log_prob").alias("log_prob")
    )
    return key_spread.join(units, unit_scores).groupBy("row").agg(metrics)
