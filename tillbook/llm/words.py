"""Vectorized word tokenization and rolling n-gram hashes over batches of texts.

Hashes can collide, so any hash match must be verified against the actual words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    binary_array,
    to_byte_buffer,
    list_array,
    to_lowercase_byte_buffer,
    lengths_to_offsets,
    sliced_udf,
    document_text,
)

WordTokenizer = Callable[[pa.Array], pa.ListArray]

HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def ascii_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and tokenize into runs of ASCII letters, digits and any non-ASCII characters."""
    data, offsets = to_lowercase_byte_buffer(texts)
    return _extract_words(data, offsets, _IS_WORD_BYTE.take(data))


def unicode_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase and tokenize into runs of Unicode letters, marks and digits.

    Chinese and Japanese do not separate words with spaces, so each of their characters is a separate token.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(
        np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)
    )
    characters = (
        binary_array(data[non_ascii_idx], char_offsets)
        .cast(pa.string())
        .dictionary_encode()
    )
    is_word_char, is_standalone = (
        pc.match_substring_regex(characters.dictionary, pattern)
        .take(characters.indices)
        .to_numpy(zero_copy_only=False)
        for pattern in (r"[\pL\pM\pN]", r"[\p{Han}\p{Hiragana}\p{Katakana}]")
    )
    word_mask = _IS_WORD_BYTE.take(data)
    word_mask[non_ascii_idx] = np.repeat(is_word_char, np.diff(char_offsets))
    starts = non_ascii_idx[char_offsets[:-1][is_standalone]]
    return _extract_words(
        data, offsets, word_mask, starts, starts + np.diff(char_offsets)[is_standalone]
    )


def tokenize_document(tokenizer: WordTokenizer) -> Column:
    """Tokenize the document text into an array of words."""
    return sliced_udf(tokenizer, "array<string>")(document_text())


def explode_word_ngrams(df: DataFrame, tokenizer: WordTokenizer, n: int) -> DataFrame:
    """Explode ``text`` into one row per word n-gram with its ``position`` and hash (``gram``), dropping ``text``."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        words = tokenizer(texts)
        word_bytes, word_offsets = to_byte_buffer(words.values)
        counts = np.maximum(words.value_lengths().to_numpy() - n + 1, 0)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            (words.offsets.to_numpy() - offsets)[:-1], counts
        )
        hashes = rolling_hashes(
            rolling_hashes(word_bytes, word_offsets[:-1], word_offsets[1:]),
            starts,
            starts + n,
        )
        return list_array(hashes.view(np.int64), offsets)

    hashed = df.withColumn(
        "grams", sliced_udf(hash_ngrams, "array<long>")(document_text())
    ).drop("text")
    return hashed.select("*", F.posexplode("grams").alias("position", "gram")).drop(
        "grams"
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``[start, end)`` slice of unsigned ``values`` using prefix sums."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    # Shift every slice to the same power so that its hash is independent of its position.
    shift = np.uint64(pow(HASH_BASE, -len(values), 1 << 64))
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - 1 - starts]
        * shift
    )
    return (hashes ^ hashes >> 32) * HASH_BASE


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, *breaks: np.ndarray
) -> pa.ListArray:
    is_boundary = np.concatenate([[True], ~word_mask])
    is_boundary[np.concatenate([offsets, *breaks])] = True
    is_start = word_mask & is_boundary[:-1]
    word_bytes = data[word_mask]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    )
    return list_array(words, np.searchsorted(np.flatnonzero(is_start), offsets))
