"""Build a trigram inverted index and compile regular expressions to Boolean trigram queries.

Based on Cox, "Regular expression matching with a trigram index" (2012). A query is a necessary condition: every
text that matches the regex also satisfies the query. Trigrams are three ASCII bytes of the lowercased text.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.corpus import document_text
from tillbook.sources.literal import create_dataframe

# Conjunctive normal form: an AND of clauses, each an OR of trigrams. An empty query matches any text.
TrigramQuery = frozenset[frozenset[str]]

# A subexpression with more variants than this is not selective enough and is treated as matching anything.
MAX_STRING_VARIANTS = 32
MAX_CHAR_CLASS_SIZE = 8
MATCH_ANY = frozenset({""})
_regex_parser = getattr(re, "_parser", None) or re.sre_parse


def build_trigram_postings(documents: DataFrame) -> DataFrame:
    """Return ``trigram`` and ``doc_id`` for every three consecutive bytes of each text, including duplicates."""
    content = documents.select(
        "doc_id", F.lower(document_text()).cast("binary").alias("content")
    )
    positions = F.when(
        F.length("content") >= 3, F.sequence(F.lit(1), F.length("content") - 2)
    )
    trigram = F.substring("content", F.col("place"), 3)
    return content.withColumn("place", F.explode(positions)).select(
        trigram.alias("trigram"), "doc_id"
    )


def write_index(documents: DataFrame, path: str) -> DataFrame:
    """Write the postings to a new Parquet directory for reuse and return them. Each file is sorted by trigram."""
    build_trigram_postings(documents).distinct().sortWithinPartitions(
        "trigram", "doc_id"
    ).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return ``doc_id`` and the names of the matching ``queries`` for documents that match at least one.

    Queries must be non-empty. All posting lists are intersected in a single aggregation: each clause is assigned a
    bit, which is set if the document contains any of the clause's trigrams.
    """
    clauses = sorted(
        {clause for query in queries.values() for clause in query}, key=sorted
    )
    clause_groups = [
        clauses[start : start + 63] for start in range(0, len(clauses), 63)
    ]
    trigrams = sorted(frozenset().union(*clauses))

    def to_masks(selected: Iterable[frozenset[str]]) -> list[int]:
        selected = set(selected)
        return [
            sum(1 << bit for bit, clause in enumerate(group) if clause in selected)
            for group in clause_groups
        ]

    def matches_query(query: TrigramQuery) -> Column:
        return reduce(
            Column.__and__,
            (
                F.col("met")[i].bitwiseAND(mask) == mask
                for i, mask in enumerate(to_masks(query))
            ),
        )

    # The lookup table has one row per query trigram, regardless of corpus size.
    mask_lookup = create_dataframe(
        postings.sparkSession,
        (
            (
                trigram.encode(),
                to_masks(clause for clause in clauses if trigram in clause),
            )
            for trigram in trigrams
        ),
        StructType.fromDDL("trigram binary, meets array<long>"),
    )
    matched_clauses = F.array(
        *(F.bit_or(F.col("meets")[i]) for i in range(len(clause_groups)))
    )
    matched_queries = F.array_compact(
        F.array(
            *(F.when(matches_query(query), name) for name, query in queries.items())
        )
    )
    return (
        postings.join(F.broadcast(mask_lookup), "trigram")
        .groupBy("doc_id")
        .agg(matched_clauses.alias("met"))
        .select("doc_id", matched_queries.alias("queries"))
        .filter(F.size("queries") > 0)
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every text containing a match for ``pattern`` satisfies."""
    clauses = _analyze_sequence(_regex_parser.parse(pattern)).blurred().query
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that ``pattern`` can match."""
    return _regex_parser.parse(pattern).getwidth()[0]


@dataclass(frozen=True)
class _Known:
    """Analysis result for a subexpression: its exact match set, or its prefixes, suffixes and trigram query."""

    starts: frozenset[str] = MATCH_ANY
    ends: frozenset[str] = MATCH_ANY
    query: TrigramQuery = frozenset()
    is_exact: bool = False

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> "_Known":
        strings = frozenset(strings)
        return cls(strings, strings, is_exact=True)

    def blurred(self) -> "_Known":
        """Add prefix and suffix trigrams to the query, then truncate the prefixes and suffixes to two characters."""
        query = (
            self.query
            | _query_from_strings(self.starts)
            | _query_from_strings(self.ends)
        )
        return _Known(
            frozenset(s[:2] for s in self.starts),
            frozenset(s[-2:] for s in self.ends),
            query,
        )

    def then(self, other: "_Known") -> "_Known":
        joined = frozenset(
            suffix + prefix for suffix in self.ends for prefix in other.starts
        )
        if len(joined) > MAX_STRING_VARIANTS:
            left, right = self.blurred(), other.blurred()
            joined = frozenset(
                suffix + prefix for suffix in left.ends for prefix in right.starts
            )
            return _Known(
                left.starts,
                right.ends,
                left.query | right.query | _query_from_strings(joined),
            )
        if self.is_exact and other.is_exact:
            return _Known.exactly(joined)
        prefixes = joined if self.is_exact else self.starts
        suffixes = joined if other.is_exact else other.ends
        return _Known(
            prefixes, suffixes, self.query | other.query | _query_from_strings(joined)
        ).blurred()

    def otherwise(self, other: "_Known") -> "_Known":
        if (
            self.is_exact
            and other.is_exact
            and len(self.starts | other.starts) <= MAX_STRING_VARIANTS
        ):
            return _Known.exactly(self.starts | other.starts)
        left, right = self.blurred(), other.blurred()
        query = _or_queries(
            [sorted(left.query, key=sorted), sorted(right.query, key=sorted)]
        )
        return _Known(left.starts | right.starts, left.ends | right.ends, query)


def _query_from_strings(strings: frozenset[str]) -> TrigramQuery:
    """Build a query satisfied by any text that contains one of ``strings``."""
    return _or_queries(
        [[frozenset({s[i : i + 3]}) for i in range(len(s) - 2)] for s in strings]
    )


def _or_queries(alternatives: list[list[frozenset[str]]]) -> TrigramQuery:
    """Build a query satisfied whenever any alternative is, pairing clauses by position to avoid a cross product."""
    if not all(alternatives):
        return frozenset()
    indices = range(max(map(len, alternatives)))
    return frozenset(
        frozenset().union(*(clauses[i % len(clauses)] for clauses in alternatives))
        for i in indices
    )


def _analyze_sequence(parts: Iterable[tuple]) -> _Known:
    return reduce(
        _Known.then,
        (_analyze_node(str(opcode), value) for opcode, value in parts),
        _Known.exactly({""}),
    )


def _analyze_node(opcode: str, value) -> _Known:
    if opcode == "LITERAL":
        return _analyze_char_class([value])
    if opcode == "IN" and all(
        str(item_opcode) in ("LITERAL", "RANGE") for item_opcode, _ in value
    ):
        ranges = [
            bounds if isinstance(bounds, tuple) else (bounds, bounds)
            for _, bounds in value
        ]
        return _analyze_char_class(
            [code for low, high in ranges for code in range(low, high + 1)]
        )
    if opcode == "SUBPATTERN":
        return _analyze_sequence(value[-1])
    if opcode == "BRANCH":
        return reduce(_Known.otherwise, map(_analyze_sequence, value[1]))
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        return _analyze_repeat(_analyze_sequence(value[2]), *value[:2])
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return _Known.exactly({""})
    return _Known()


def _analyze_char_class(code_points: list[int]) -> _Known:
    is_small_ascii_class = (
        len(code_points) <= MAX_CHAR_CLASS_SIZE and max(code_points) < 128
    )
    return (
        _Known.exactly(chr(code).lower() for code in code_points)
        if is_small_ascii_class
        else _Known()
    )


def _analyze_repeat(operand: _Known, min_count: int, max_count: int) -> _Known:
    if min_count == 0:
        return operand.otherwise(_Known.exactly({""})) if max_count == 1 else _Known()
    repeated = reduce(_Known.then, [operand] * min(min_count, 3))
    return repeated if min_count == max_count <= 3 else repeated.blurred()
