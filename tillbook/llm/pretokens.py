r"""Vectorized pre-tokenization: split batches of text into the words that a byte-level BPE encodes independently.

Word boundaries are computed from the classes of adjacent characters and match the standard pre-tokenizer regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
CONTRACTION_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Find word boundaries. Special tokens are kept intact, and the text on each side is split independently."""

    def __init__(self, special_tokens: list[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in ``data``, a buffer of UTF-8 texts delimited by ``offsets``."""
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        boundaries = np.searchsorted(byte_offsets, offsets).tolist()
        special_spans = [
            match.span()
            for bounds in zip(boundaries, boundaries[1:])
            for match in self._special.finditer(text, *bounds)
        ]

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[boundaries + [pos for span in special_spans for pos in span]] = True
        classes = self._classes_of(code_points)
        # The last whitespace character before a word starts a new pre-token. Only a plain space attaches to the word.
        is_prefix_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
        )
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (classes[:-1] != classes[1:]) & ~(
            is_prefix_space & (code_points[:-1] == ord(" "))
        )
        is_word_start[:-2] |= is_prefix_space

        for start, end in (
            match.span() for match in CONTRACTION_PATTERN.finditer(text)
        ):
            if is_word_start[start] and not is_boundary[start + 1 : end].any():
                is_word_start[start + 1 : end], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[is_word_start]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._classes[code_points] == UNKNOWN]):
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes[code_points]


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, which defines the file format, as Unicode versions vary by library."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE
