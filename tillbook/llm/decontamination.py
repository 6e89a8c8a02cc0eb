"""Detect benchmark contamination in a corpus using greedy string tiling.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993). A tile is a
contiguous word sequence shared by a document and a benchmark item. Tiles never overlap and may appear in any order,
so an item is detected even if its sentences were reordered or separated by other text.

N-grams of the minimum tile length are used as seeds. Joining on them gives an upper bound on each pair's coverage,
and only pairs that could reach the threshold are tiled. Neither side has to be small enough to broadcast, and only
seeds and texts that pass a Bloom filter are shuffled. Skewed seed and item keys are salted.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.joins import join_null_safe
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    join_document_text,
    select_with_key,
    filter_documents_by_keys,
    sliced_udf,
    document_text,
)
from tillbook.llm.words import unicode_words, explode_word_ngrams, tokenize_document
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.operators.sparse import split_by_keys
from tillbook.sources.scratch import Workspace, materialize

MIN_MATCH_WORDS = 4
MIN_COVERAGE = 0.5
# An n-gram that occurs more than this many times in the benchmark is considered common.
COMMON_NGRAM_THRESHOLD = 8
INITIAL_SEARCH_LENGTH = 16
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the ``item_id``, ``coverage`` and ``tiles`` of each matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case and punctuation are ignored. A document matches an
    item if tiles of at least ``min_match`` words cover at least ``min_coverage`` of the item's words. Each tile has
    ``item_word`` and ``document_word`` (zero-based offsets) and ``length``. Ties between equally long matches are
    broken by item offset, then document offset. Null texts and texts shorter than ``min_match`` words never match.
    Texts are not truncated. Duplicate documents each get a result row, and duplicate items are counted once.
    """
    leak = F.struct("item_id", "coverage", "tiles")
    leaks = (
        _find_leaks(documents, benchmark, min_match, min_coverage)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(leak).alias("leaks"))
    )
    joined = join_null_safe(select_with_key(documents), leaks, DOCUMENT_KEY, "left")
    return joined.select(
        "doc_id", F.sort_array(F.coalesce("leaks", F.array())).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    return filter_documents_by_keys(
        documents, _find_leaks(documents, benchmark, min_match, min_coverage), "anti"
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    with Workspace() as workspace:
        benchmark_items = workspace.store(
            benchmark.select(
                "item_id", "text", tokenize_document(unicode_words).alias("words")
            )
            .filter(F.size("words") >= min_match)
            .withColumn("item", F.xxhash64("words"))
            .withColumn("needed", F.ceil(F.round(F.size("words") * min_coverage, 9)))
        )
        unique_items = benchmark_items.dropDuplicates(["item"])
        item_ngrams = workspace.store(
            explode_word_ngrams(
                unique_items.select("item", "needed", "text"), unicode_words, min_match
            )
        )
        seeds = workspace.store(_select_seed_ngrams(item_ngrams, min_match))
        document_ngrams = explode_word_ngrams(
            select_with_key(documents, "text"), unicode_words, min_match
        ).drop("position")
        candidate_ngrams, _ = split_by_keys(document_ngrams, seeds, ["gram"])
        candidate_pairs = workspace.store(
            skew_aware_join(workspace.store(candidate_ngrams), seeds, ["gram"])
            .groupBy(*DOCUMENT_KEY, "item", "needed")
            .agg(
                _count_covered_words(F.collect_set("position"), min_match).alias(
                    "seeded"
                )
            )
            .filter("seeded >= needed")
            .select(*DOCUMENT_KEY, "item")
        )
        candidate_items = F.collect_list(F.struct("item", "words", "needed")).alias(
            "items"
        )
        item_spread = KeySpread.measure(candidate_pairs, "item")
        candidates = workspace.store(
            item_spread.join(candidate_pairs, unique_items)
            .groupBy(*DOCUMENT_KEY)
            .agg(candidate_items)
        )
        matches = _tile_candidates(join_document_text(documents, candidates), min_match)
        return materialize(
            item_spread.join(matches, benchmark_items.select("item", "item_id"))
        )


def _select_seed_ngrams(ngrams: DataFrame, ngram_size: int) -> DataFrame:
    """Return the ``gram`` and ``position`` of each item's seeds, and the word count they must cover (``needed``).

    Joining on a common n-gram would pair every document containing it with every item containing it. If an item's
    common n-grams cannot reach the threshold on their own, they are excluded from the seeds and assumed to match,
    which introduces no false negatives.
    """
    common_ngrams = (
        ngrams.groupBy("gram")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > COMMON_NGRAM_THRESHOLD)
    )
    is_common = F.col("uses").isNotNull()
    return (
        skew_aware_join(ngrams, common_ngrams, ["gram"], "left")
        .groupBy("item", "needed")
        .agg(
            F.collect_list(F.struct("gram", "position", "uses")).alias("grams"),
            _count_covered_words(
                F.collect_list(F.when(is_common, F.col("position"))), ngram_size
            ).alias("stock_words"),
        )
        .select(
            "item",
            "needed",
            F.expr("if(stock_words < needed, stock_words, 0) AS granted"),
            F.inline("grams"),
        )
        .filter(~is_common | (F.col("granted") == 0))
        .selectExpr("gram", "item", "position", "needed - granted AS needed")
    )


def _count_covered_words(positions: Column, ngram_size: int) -> Column:
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    positions, lambda pos: F.sequence(pos, pos + ngram_size - 1)
                )
            )
        )
    )


def _tile_candidates(candidates: DataFrame, min_match: int) -> DataFrame:
    def tile_batch(texts: pa.Array, items: pa.Array) -> pa.Array:
        tile_type = pa.struct(
            dict.fromkeys(("item_word", "document_word", "length"), pa.int32())
        )
        pairs = zip(
            unicode_words(texts).cast(pa.list_(pa.string())).to_pylist(),
            items.to_pylist(),
        )
        tilings = [
            [greedy_tiles(item, words, min_match) for item in candidate_items]
            for words, candidate_items in pairs
        ]
        return pa.array(tilings, pa.list_(pa.list_(tile_type)))

    tile_udf = sliced_udf(
        tile_batch,
        "array<array<struct<item_word: int, document_word: int, length: int>>>",
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    return (
        candidates.select(
            *DOCUMENT_KEY,
            "items",
            tile_udf(document_text(), F.col("items.words")).alias("tiles"),
        )
        .select(*DOCUMENT_KEY, F.inline(F.arrays_zip("items", "tiles")))
        .filter(covered_words >= F.col("items.needed"))
        .select(
            *DOCUMENT_KEY,
            "items.item",
            (covered_words / F.size("items.words")).alias("coverage"),
            "tiles",
        )
    )


def greedy_tiles(
    item: Sequence[str], document: Sequence[str], min_match: int
) -> list[tuple[int, int, int]]:
    """Return the item offset, document offset and length of each tile, longest first."""
    word_ids = {word: word_id for word_id, word in enumerate(item, 1)}
    # ID 0 marks a word as unavailable for matching. Words that are not in the item start out marked.
    pattern = [word_ids[word] for word in item]
    text = [word_ids.get(word, 0) for word in document]
    tiles = []
    search_length = max(min_match, INITIAL_SEARCH_LENGTH)
    while True:
        heap = sorted(_iter_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            unmarked = list(
                map(
                    min,
                    pattern[pattern_pos : pattern_pos + length],
                    text[text_pos : text_pos + length],
                )
            )
            if all(unmarked):
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [0] * length
                tiles.append((pattern_pos, text_pos, length))
            else:
                for start, end in _iter_unmarked_runs(unmarked, search_length):
                    heapq.heappush(
                        heap, (start - end, pattern_pos + start, text_pos + start)
                    )
        if search_length == min_match or not any(pattern):
            return tiles
        search_length = max(min_match, search_length // 2)


def _iter_maximal_matches(
    pattern: list[int], text: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_pos, text_pos)`` for each maximal unmarked match of at least ``min_length`` words."""
    positions_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _iter_rolling_hashes(pattern, min_length):
        positions_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in _iter_rolling_hashes(text, min_length):
        for pattern_pos in positions_by_hash.get(window_hash, ()):
            if (
                pattern_pos
                and text_pos
                and pattern[pattern_pos - 1] == text[text_pos - 1] != 0
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
            while (
                length < max_length
                and pattern[pattern_pos + length] == text[text_pos + length] != 0
            ):
                length += 1
            if length >= min_length:
                yield -length, pattern_pos, text_pos


def _iter_rolling_hashes(
    word_ids: list[int], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each unmarked window."""
    leading_weight = pow(HASH_BASE, window_size - 1, HASH_MODULUS)
    for start, end in _iter_unmarked_runs(word_ids, window_size):
        window_hash = 0
        for pos in range(start, end):
            window_hash = (window_hash * HASH_BASE + word_ids[pos]) % HASH_MODULUS
            if (window_start := pos - window_size + 1) >= start:
                yield window_start, window_hash
                window_hash -= word_ids[window_start] * leading_weight


def _iter_unmarked_runs(
    word_ids: list[int], min_length: int
) -> Iterator[tuple[int, int]]:
    start = 0
    for is_unmarked, run in groupby(word_ids, bool):
        end = start + len(list(run))
        if is_unmarked and end - start >= min_length:
            yield start, end
        start = end
