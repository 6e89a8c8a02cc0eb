"""Detect credentials in a corpus using a trigram index and native Spark expressions.

Each rule's regex is compiled to a Boolean trigram query and the posting lists are intersected, so the regex only
runs on candidate documents. Rules with no required trigrams fall back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import document_text
from tillbook.llm.spans import match_spans, evaluate_once
from tillbook.llm.trigrams import (
    find_matching_documents,
    min_match_length,
    build_trigram_postings,
    build_trigram_query,
)
from tillbook.operators.sparse import sparse_join
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. ``pattern`` must use regex syntax common to Java and Python.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded, and their text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common keys and tokens. A private key match extends through the END line when present; the
# only hyphens expected in between are the few in its headers.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:[^-]*(?:-[^-]+){{0,8}}-----END {_KEY_LABEL})?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s:@/]+:[^\s:@/]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) structs for every row.

    Secrets are sorted by start offset, then rule order. Matches of one rule are leftmost and non-overlapping, but
    matches of different rules may overlap. Texts are never truncated, and null or empty texts have no secrets.
    Duplicate rows are preserved. Rows with a null ID cannot be looked up in the index, so every rule runs on them.
    Pass ``postings`` to reuse an index of the same documents written by ``trigrams.write_index``.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    if invalid_kinds := [
        rule.kind for rule in rules if not min_match_length(rule.pattern)
    ]:
        raise ValueError(
            f"rules must not match the empty string: {', '.join(invalid_kinds)}"
        )

    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    df = documents.select("doc_id", "text")
    if queries:
        postings = build_trigram_postings(documents) if postings is None else postings
        df = sparse_join(
            df,
            materialize(find_matching_documents(postings, queries)),
            ["doc_id"],
            "left",
        )

    rule_matches = []
    for order, rule in enumerate(rules):
        spans = _find_rule_matches(rule, order)
        if rule.kind in queries:
            is_candidate = F.col("doc_id").isNull() | F.array_contains(
                "queries", rule.kind
            )
            spans = F.when(is_candidate, spans).otherwise(F.array())
        rule_matches.append(spans)
    sorted_matches = F.sort_array(F.concat(*rule_matches))
    secrets = F.transform(
        sorted_matches,
        lambda span: F.struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    return df.withColumn("text", document_text()).select(
        "doc_id", secrets.alias("secrets")
    )


def _find_rule_matches(rule: SecretRule, order: int) -> Column:
    def filter_by_min_length(groups: Column) -> Column:
        return F.filter(
            spans, lambda _, i: F.length(F.get(groups, i)) >= rule.min_length
        )

    def to_match_struct(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "order": F.lit(order),
            "end": span["end"],
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    spans = match_spans(F.col("text"), rule.pattern)
    # Extract groups from the full text, since lookarounds depend on the context around a match.
    groups = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    return F.transform(
        evaluate_once(groups, filter_by_min_length) if rule.min_length else spans,
        to_match_struct,
    )
