"""Language models trained on a full corpus with Spark, for use with ``unit_scores.score_documents``.

Both models lowercase ASCII letters, treat null text as empty and count every duplicate row. Counts are exact,
with no pruning or sampling.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import list_array, to_lowercase_byte_buffer
from tillbook.llm.unit_scores import Splitter, count_units
from tillbook.operators.skew import KeySpread
from tillbook.sources.scratch import Workspace, materialize

# The alphabet is the 256 byte values plus a boundary symbol, which marks end of text and left-pads the context.
BOUNDARY, SYMBOLS, SYMBOL_BITS = 256, 257, 9
MAX_ORDER = 5


@dataclass(frozen=True)
class PpmModel:
    """Byte-level prediction by partial matching (Moffat, "Implementing the PPM data compression scheme", 1990).

    Each byte is predicted from the longest context, up to ``order`` bytes, in which it occurred during training.
    Every longer observed context contributes an escape probability, with one escape count per distinct symbol
    (method C), and excludes its symbols from shorter contexts. Counts use update exclusion: a shorter context counts
    a symbol once per longer context containing it. The empty context backs off to a uniform distribution over the
    remaining symbols. The code length of a text in bits is ``-log_prob / log10(2)``.

    The trie is stored as two DataFrames. Each path is packed into one integer: a sentinel 1 bit followed by its
    symbols, with the most recent in the lowest bits.
    """

    order: int
    # Columns: ``path`` (context plus symbol), ``depth`` (context length), ``count`` and ``log_prob``.
    edges: DataFrame
    # Columns: ``context`` and ``log_escape``, which also renormalizes the next shorter context for excluded symbols.
    contexts: DataFrame

    @classmethod
    def train(cls, documents: DataFrame, order: int = 4) -> "PpmModel":
        """Build the trie. Every grouping and join key used here has at most 257 rows, so there is no skew."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}, got {order}")
        with Workspace() as workspace:
            leaf_counts = count_units(
                documents, partial(byte_paths, order=order), "long"
            ).toDF("path", "count")
            levels = [workspace.store(leaf_counts).withColumn("depth", F.lit(order))]
            for depth in reversed(range(order)):
                suffix_counts = (
                    levels[-1]
                    .groupBy(_last_symbols("path", F.lit(depth + 1)).alias("path"))
                    .count()
                )
                levels.append(suffix_counts.withColumn("depth", F.lit(depth)))
            context_window = Window.partitionBy(_context("path"))
            edges = materialize(
                reduce(DataFrame.union, levels)
                # The escape count is zero when a context already contains every symbol.
                .withColumn("escapes", F.count("*").over(context_window) % SYMBOLS)
                .withColumn(
                    "mass", F.sum("count").over(context_window) + F.col("escapes")
                )
                .withColumn("log_prob", F.log10(F.col("count") / F.col("mass")))
            )

        backoff_edges = edges.selectExpr(
            "path AS suffix", "count AS excluded", "mass AS mass_below"
        )
        exclusion_factor = F.col("mass_below") / (
            F.col("mass_below") - F.sum("excluded")
        )
        contexts = (
            edges.filter("escapes > 0")
            .withColumn("suffix", _last_symbols("path", F.col("depth")))
            .join(backoff_edges, "suffix", "left")
            .fillna({"excluded": 1, "mass_below": SYMBOLS})
            .groupBy(_context("path").alias("context"), "escapes", "mass", "mass_below")
            .agg(
                F.log10(F.col("escapes") / F.col("mass") * exclusion_factor).alias(
                    "log_escape"
                )
            )
        )
        return cls(
            order,
            edges.drop("escapes", "mass"),
            materialize(contexts.select("context", "log_escape")),
        )

    @property
    def units_of(self) -> Splitter:
        return partial(byte_paths, order=self.order)

    @property
    def known(self) -> DataFrame:
        return self.edges.filter(F.col("depth") == self.order).selectExpr(
            "path AS unit", "count", "log_prob"
        )

    def score_unknown(self, units: DataFrame) -> DataFrame:
        """Score unseen paths by backing off to the longest context containing the symbol, adding escape penalties."""
        backoff_steps = (
            units.withColumn(
                "depth", F.explode(F.sequence(F.lit(0), F.lit(self.order)))
            )
            .withColumn("path", _last_symbols("unit", F.col("depth") + 1))
            .withColumn("context", _context("path"))
        )
        with_probs = KeySpread.measure(backoff_steps, "path").join(
            backoff_steps, self.edges.select("path", "log_prob"), "left"
        )
        with_escapes = KeySpread.measure(backoff_steps, "context").join(
            with_probs, self.contexts, "left"
        )
        has_symbol = F.col("log_prob").isNotNull()
        escape_log_prob = F.zeroifnull(F.sum(F.when(~has_symbol, F.col("log_escape"))))
        symbol_log_prob = F.coalesce(
            F.max_by("log_prob", F.when(has_symbol, F.col("depth"))),
            F.lit(-math.log10(SYMBOLS)),
        )
        return with_escapes.groupBy("unit").agg(
            (escape_log_prob + symbol_log_prob).alias("log_prob")
        )


@dataclass(frozen=True)
class UnigramModel:
    """Word unigram model with add-0.5 smoothing and a single out-of-vocabulary token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, documents: DataFrame) -> "UnigramModel":
        """Count the words and end-of-text markers in all documents."""
        counts = materialize(count_units(documents, words_and_end, "binary"))
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    @property
    def units_of(self) -> Splitter:
        return words_and_end

    @property
    def known(self) -> DataFrame:
        return self.counts.withColumn("log_prob", self._log_prob(F.col("count")))

    def score_unknown(self, units: DataFrame) -> DataFrame:
        """Assign the same smoothed log probability to every out-of-vocabulary word."""
        return units.withColumn("log_prob", self._log_prob(F.lit(0)))

    def _log_prob(self, count: Column) -> Column:
        return F.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1)))


def words_and_end(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text, split it on ASCII whitespace and append an empty token as the end-of-text marker."""
    return pa.array(
        [[*text.lower().split(), b""] for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )


def byte_paths(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte and end-of-text marker into a trie path together with its ``order`` preceding symbols."""
    data, offsets = to_lowercase_byte_buffer(texts)
    symbols = np.insert(data.astype(np.int64), offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    paths = symbols | 1 << SYMBOL_BITS * (order + 1)
    lagged_symbols = symbols
    for lag in range(1, order + 1):
        lagged_symbols = np.roll(lagged_symbols, 1)
        lagged_symbols[offsets[:-1]] = BOUNDARY
        paths |= lagged_symbols << SYMBOL_BITS * lag
    return list_array(paths, offsets)


def _context(path_column: str) -> Column:
    return F.shiftright(path_column, SYMBOL_BITS)


def _last_symbols(path_column: str, n_symbols: Column) -> Column:
    sentinel_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), n_symbols * SYMBOL_BITS
    )
    return F.col(path_column).bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)
