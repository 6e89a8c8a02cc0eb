"""Count tokens per document field or section using token offsets.

Tokenization depends on context, so encoding sections separately would give incorrect counts. Instead, each full
document is encoded once and its token spans are joined to its section spans. Both are in the same row, so the
interval join is a binary search within the task and requires no shuffle.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bpe import Codec
from tillbook.llm.corpus import (
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    iter_slices,
    document_text,
)
from tillbook.llm.spans import match_spans

# Given the fraction of a token's characters left of a boundary, each rule decides whether to assign it to the left.
CROSSING_RULES = {
    "first_character": lambda fraction: fraction > 0,
    "last_character": lambda fraction: fraction >= 1,
    "larger_part": lambda fraction: fraction >= 0.5,
}
_TOKEN_COUNTS_SCHEMA = (
    "struct<document_tokens: long, sections: array<"
    "struct<name: string, start: long, end: long, n_tokens: long, token_share: double, n_crossing: long>>>"
)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_file: str,
    crossing: str = "first_character",
) -> DataFrame:
    """Return token counts with one row per section of each row in ``documents``.

    ``sections`` is an array of (``name``, ``start``, ``end``) structs, in code points with an exclusive end.
    Sections may overlap or leave gaps. Bounds are clipped to the text, and null bounds default to its start or end.
    The result has ``doc_id``, ``document_tokens``, ``section`` (zero-based), ``name``, ``start``, ``end`` and:

    - ``n_tokens``: the integer count, with boundary-crossing tokens assigned by the ``crossing`` rule;
    - ``token_share``: the fractional count, with boundary-crossing tokens prorated by character;
    - ``n_crossing``: the number of tokens that only partially overlap the section.

    ``n_tokens`` and ``token_share`` each sum to ``document_tokens`` when the sections cover the text without gaps
    or overlaps. Null or empty texts have no tokens. A document with no sections yields one row with null section
    columns.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(
            f"crossing must be one of {', '.join(CROSSING_RULES)}, got {crossing}"
        )
    codec = Codec(documents.sparkSession, tokenizer_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            counts = _assign_tokens_to_sections(
                codec, chunk["text"], chunk["sections"], crossing
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "counts": counts})

    field_types = {"name": "string", "start": "long", "end": "long"}
    non_null = F.filter(sections, lambda s: s.isNotNull())
    typed = F.transform(
        non_null,
        lambda s: F.struct(
            *(s[n].cast(dtype).alias(n) for n, dtype in field_types.items())
        ),
    )
    return (
        documents.select(
            "doc_id",
            document_text().alias("text"),
            F.coalesce(typed, F.array()).alias("sections"),
        )
        .mapInArrow(
            count_partition,
            f"doc_id {dict(documents.dtypes)['doc_id']}, counts {_TOKEN_COUNTS_SCHEMA}",
        )
        .select(
            "doc_id",
            "counts.document_tokens",
            F.posexplode_outer("counts.sections").alias("section", "counted"),
        )
        .select("doc_id", "document_tokens", "section", "counted.*")
    )


def paragraph_sections() -> Column:
    """Split the text into contiguous sections, one per line plus trailing whitespace. The first is named ``lead``."""

    def to_section(span: Column, index: Column) -> Column:
        name = F.when(index == 0, "lead").otherwise("body")
        return F.struct(
            name.alias("name"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(match_spans(document_text(), r"[^\n]*+\n\s*|[^\n]+"), to_section)


def concat_fields(
    records: DataFrame, fields: Mapping[str, Column], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add their ``sections``, each including its trailing separator."""
    values = [F.coalesce(value.cast("string"), F.lit("")) for value in fields.values()]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value) + len(separator)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return records.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )


def _assign_tokens_to_sections(
    codec: Codec, texts: pa.Array, sections: pa.ListArray, crossing: str
) -> pa.Array:
    """Count tokens per section, using sorted character offsets into the concatenated texts of the slice."""
    tokens = codec.encode(texts)
    data, offsets = to_byte_buffer(texts)
    byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
    token_byte_offsets = lengths_to_offsets(
        codec.vocabulary.lengths[tokens.values.to_numpy()]
    )
    # A token containing part of a multi-byte character spans the full character. A sentinel token marks the end.
    token_starts = np.append(
        byte_to_char[token_byte_offsets[:-1] + 1] - 1, byte_to_char[-1]
    )
    token_ends = np.append(byte_to_char[token_byte_offsets[1:]], byte_to_char[-1] + 1)

    flat_sections = sections.flatten()
    sections_per_text = sections.value_lengths().to_numpy()
    text_starts = np.repeat(byte_to_char[offsets[:-1]], sections_per_text)
    text_lengths = np.repeat(np.diff(byte_to_char[offsets]), sections_per_text)
    start = np.clip(
        flat_sections.field("start").fill_null(0).to_numpy(), 0, text_lengths
    )
    end = np.clip(
        flat_sections.field("end").fill_null(len(data)).to_numpy(), start, text_lengths
    )

    bounds = text_starts + np.stack([start, end])
    token_idx = np.searchsorted(token_ends, bounds, "right")
    fraction = (bounds - token_starts[token_idx]) / (
        token_ends[token_idx] - token_starts[token_idx]
    )
    n_crossing = np.where(
        token_idx[0] == token_idx[1],
        (fraction > 0).any(axis=0),
        (fraction > 0).sum(axis=0),
    )
    fields = {
        "name": flat_sections.field("name"),
        "start": start,
        "end": end,
        "n_tokens": np.diff(token_idx + CROSSING_RULES[crossing](fraction), axis=0)[0],
        "token_share": (token_idx[1] - token_idx[0]) + (fraction[1] - fraction[0]),
        "n_crossing": n_crossing * (end > start),
    }
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    n_tokens = tokens.value_lengths().cast(pa.int64())
    by_text = list_array(rows, lengths_to_offsets(sections_per_text))
    return pa.StructArray.from_arrays(
        [n_tokens, by_text], ["document_tokens", "sections"]
    )
