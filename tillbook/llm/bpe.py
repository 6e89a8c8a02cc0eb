"""Speculative byte-level BPE encoding, and decoding.

Greedy longest match produces a candidate encoding for each word. A candidate is correct if and only if merging would
leave every adjacent token pair unchanged (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This
check is vectorized over all pairs in a batch, and only the words that fail it fall back to iterative merging.

No shuffle is required. The vocabulary is broadcast, and is about the size of the tokenizer file.
"""

import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    sliced_udf,
    document_text,
)
from tillbook.llm.pretokens import PreTokenizer

SHORT_WORD_LENGTH = 64
# Each task caches the token ids of short words, and clears the cache once it exceeds this many entries.
WORD_CACHE_SIZE = 400_000
# Sentinel rank for a pair with no merge rule.
NO_MERGE_RANK = 1 << 31


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output without added tokens, truncation or padding.

    A special token that appears literally in the text maps to its own id. Null or empty text produces no tokens.
    """
    codec = Codec(documents.sparkSession, tokenizer_file)
    return documents.withColumn(
        "token_ids", sliced_udf(codec.encode, "array<int>")(document_text())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    codec = Codec(df.sparkSession, tokenizer_file)
    return df.withColumn(
        "decoded", sliced_udf(codec.decode, "string")(F.col("token_ids"))
    )


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""
    codec = Codec(documents.sparkSession, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    result = sliced_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>"
    )(document_text())
    return documents.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")


class Codec:
    """Encodes and decodes Arrow arrays on executors. Each task builds its lookup tables lazily."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        self._file = spark.sparkContext.broadcast(load_tokenizer(tokenizer_file))
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def vocabulary(self) -> "Vocabulary":
        return Vocabulary(**self._file.value)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer([token.decode() for token in self.vocabulary.special])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        data, offsets = to_byte_buffer(texts)
        word_offsets = self._splitter.word_offsets(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = to_byte_buffer(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        token_offsets = packed_offsets[np.searchsorted(word_offsets, offsets)] // 4
        return list_array(packed.view(np.int32), token_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self.vocabulary.spellings
        data, offsets = to_byte_buffer(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))).fill_null(
                b""
            )
        )
        texts = binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as int32 bytes, so that concatenating words yields a text's ids."""
        if len(self._remembered) > WORD_CACHE_SIZE:
            self._remembered.clear()
        words = distinct_words.to_pylist()
        packed = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = self.vocabulary.encode_words(
            distinct_words.take(pa.array(cache_misses, pa.int64()))
        )
        encoded_bytes = binary_array(
            encoded.values.to_numpy().astype(np.int32), 4 * encoded.offsets.to_numpy()
        )
        for index, ids in zip(cache_misses, encoded_bytes.to_pylist()):
            packed[index] = ids
            if len(words[index]) <= SHORT_WORD_LENGTH:
                self._remembered[words[index]] = ids
        return pa.array(packed, pa.large_binary())


class Vocabulary:
    """BPE tokens and merge rules. ``merges`` has one (left id, right id, merged id) row per rule, ordered by rank."""

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, special: dict[bytes, int]
    ) -> None:
        self.special = special
        self.spellings = pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self._byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), self.spellings
        ).to_numpy()
        left, right, self._merged = merges.T
        self._pairs = pd.Index(left * len(tokens) + right)

        # Left id, right id and rank of the merge that produced each token; single-byte tokens have rank -1.
        self._left, self._right, self._made_at = merge_by_token = np.full(
            (3, len(tokens)), -1
        )
        merge_by_token[:, self._merged] = left, right, np.arange(len(merges))

        # A token is a valid candidate only if its own bytes encode to that token.
        reachable = set(self._byte_ids.tolist())
        for (left_id, right_id, merged_id), is_compatible in zip(
            merges.tolist(), self.compatible(left, right, np.arange(len(merges)))
        ):
            if is_compatible and left_id in reachable and right_id in reachable:
                reachable.add(merged_id)
        # Build a trie of reachable tokens. Node n is the n-th prefix, keyed by parent node (root is -1) and last byte.
        prefixes = {
            tokens[token_id][:end]: -1
            for token_id in reachable
            for end in range(1, len(tokens[token_id]))
        }
        prefixes.update((tokens[token_id], token_id) for token_id in reachable)
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(list(prefixes.values()))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by greedy longest match, falling back to exact merging where verification fails."""
        candidates = self.propose(words)
        ids = candidates.values.to_numpy()
        word_indices = candidates.value_parent_indices().to_numpy()
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed = np.unique(
            word_indices[
                pair_starts[~self.compatible(ids[pair_starts], ids[pair_starts + 1])]
            ]
        )

        special_encodings = pa.array(
            [[token_id] for token_id in self.special.values()], candidates.type
        )
        encodings = pa.concat_arrays(
            [special_encodings, candidates, self.merge(words.take(failed))]
        )
        indices = len(special_encodings) + np.arange(len(words))
        indices[failed] = len(special_encodings) + len(words) + np.arange(len(failed))
        return encodings.take(
            pc.coalesce(
                pc.index_in(words, pa.array(list(self.special), words.type)), indices
            )
        )

    def propose(self, words: pa.Array) -> pa.ListArray:
        """Return a candidate encoding for each word using left-to-right greedy longest match."""
        data, offsets = to_byte_buffer(words)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self._branches.get_indexer(nodes * 256 + data[starts + depth])
            depth = depth + 1
            is_token = (nodes >= 0) & (self._node_tokens[nodes] >= 0)
            longest_match[starts[is_token]] = self._node_tokens[nodes[is_token]]
            is_active = (nodes >= 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        is_token_start = np.zeros(len(data), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            ends = starts + self.lengths[longest_match[starts]]
            starts = ends[ends < word_ends[starts]]
        return list_array(
            longest_match[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` would cross the token boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the subtokens at the
        boundary must not have a merge that would apply before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._ranks_of(left, right) < rank_limit
            is_compatible[active_pairs[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            is_active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._right[left], left)[is_active]
            right = np.where(undo_left, right, self._left[right])[is_active]
            active_pairs = active_pairs[is_active]
        return is_compatible

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Compute exact BPE encodings by applying the lowest-ranked merge, leftmost first, until none applies."""
        is_short = pc.binary_length(words).to_numpy() <= SHORT_WORD_LENGTH
        short_encodings = self._merge_together(words.filter(is_short))
        long_encodings = pa.array(
            map(self._merge_alone, words.filter(~is_short).to_pylist()),
            short_encodings.type,
        )
        return pa.concat_arrays([long_encodings, short_encodings]).take(
            np.argsort(np.argsort(is_short, kind="stable"))
        )

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch with one vectorized merge per word per iteration. Runtime is quadratic in word length."""
        data, offsets = to_byte_buffer(words)
        ids = self._byte_ids[data].astype(np.int64)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        active = np.arange(len(ids))
        while len(active):
            starts = np.flatnonzero(np.diff(word_indices[active], prepend=-1))
            ranks = np.append(
                self._ranks_of(ids[active[:-1]], ids[active[1:]]), NO_MERGE_RANK
            )
            ranks[starts - 1] = NO_MERGE_RANK
            rank, pos = np.divmod(
                np.minimum.reduceat(ranks * len(ids) + np.arange(len(active)), starts),
                len(ids),
            )
            has_merge = rank < NO_MERGE_RANK
            ids[active[pos[has_merge]]], ids[active[pos[has_merge] + 1]] = (
                self._merged[rank[has_merge]],
                -1,
            )
            active = active[
                np.repeat(has_merge, np.diff(starts, append=len(active)))
                & (ids[active] >= 0)
            ]
        return list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode a single word in O(n log n) using a heap over a doubly linked list."""
        get_rank = self._rank_by_pair.get
        ids = [None, *self._byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(ids, ids[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = self._merged.item(rank), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for pair_start in (prev_pos[pos], pos):
                if (
                    rank := get_rank((ids[pair_start], ids[next_pos[pair_start]]))
                ) is not None:
                    heapq.heappush(heap, (rank, pair_start))
        return [token_id for token_id in ids if token_id is not None]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self.lengths) + right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, len(self.lengths)): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }


def load_tokenizer(path: str) -> dict:
    """The arguments of :class:`Vocabulary`, from the JSON file of a plain byte-level BPE tokenizer."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as their own characters, and remaps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    vocab = model["vocab"]
    special = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes.update((token_id, token) for token, token_id in special.items())

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    defined_ids = {token_id for token, token_id in vocab.items() if len(token) == 1}
    if len(defined_ids) != 256:
        raise ValueError(f"{path} lacks a token for some bytes")
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"{path} must make each token by one merge, after those that make its parts"
            )
        defined_ids.add(merged)
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return {
        "tokens": tokens,
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "special": special,
    }
