"""Byte-level BPE encoding and decoding, vectorized over batches of documents.

Each task buffers several megabytes of text and stores the distinct words as a single linked list of bytes. An
inverted index maps each mergeable token pair to its positions. Merges are applied in rank order, each to all its
positions in one step, and only the neighbours of a merged pair are reindexed. No shuffle is needed, and the token
ids do not depend on how documents are batched.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from paraloom.llm.columnar import (
    to_byte_buffer,
    list_lengths,
    make_list_array,
    map_texts,
    lengths_to_offsets,
    positions_in_runs,
    run_start_mask,
    make_struct_array,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_MERGE_BATCH_BYTES = 8 << 20
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens indexed by id, plus every token pair that merges into another token. A token's id is its merge rank."""

    tokens: pa.Array
    pairs: np.ndarray
    pair_ranks: np.ndarray
    split_pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_id) < len(ranks) or any(
            bytes([value]) not in ranks for value in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary needs distinct ranks and all 256 single bytes"
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NO_MERGE)]).T
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        return cls(tokens, pairs.copy(), pair_ranks.astype(np.int32), split_pattern)

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token id of each word, or null if the word is not in the vocabulary."""
        return pc.index_in(words, value_set=self.tokens)

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode(text: Column, vocabulary: ByteVocabulary) -> Column:
    """Encode ``text`` as token ids, without special tokens. Each match of the split pattern is encoded separately.

    Null or empty text yields no ids, and long texts and words are never truncated. If the same merge applies at
    overlapping positions, the leftmost takes precedence. Rows are encoded independently, and no other column is read.
    Letters and numbers are classified according to the Unicode version of the installed ``tokenizers`` package.
    """
    return map_texts(
        text,
        lambda texts: encode_block(texts, vocabulary),
        "array<int>",
        _MERGE_BATCH_BYTES,
    )


def decode(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decode_block(id_lists, vocabulary)

    return arrow_udf(decode_ids, "binary")(ids)


def encode_and_decode(text: Column, vocabulary: ByteVocabulary) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and their ``decoded`` bytes, computed in a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_block(texts, vocabulary)
        return make_struct_array(ids=ids, decoded=decode_block(ids, vocabulary))

    return map_texts(
        text, round_trip, "ids array<int>, decoded binary", _MERGE_BATCH_BYTES
    )


def encode_block(texts: pa.Array, vocabulary: ByteVocabulary) -> pa.ListArray:
    words, word_indices, word_counts = _pre_tokenize(texts, vocabulary.split_pattern)
    encoded_words = _MergeState(words, vocabulary).run().take(word_indices)
    return make_list_array(
        encoded_words.values,
        encoded_words.offsets.to_numpy()[lengths_to_offsets(word_counts)],
    )


def decode_block(id_lists: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    tokens = make_list_array(
        vocabulary.tokens.take(pc.if_else(in_range, ids, None)),
        lengths_to_offsets(list_lengths(id_lists)),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)


def _pre_tokenize(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and the word count of each text.

    ``regex`` is the faster engine, but its Unicode tables can be newer than those of the tokenizer libraries. A text
    falls back to ``tokenizers`` if the two disagree on whether any of its characters is a letter or number.
    """
    regex_findall = regex.compile(pattern).findall
    words, word_indices, word_counts = _factorize_words(texts, regex_findall)
    alphabet = "".join(set("".join(words)))
    mismatched_chars = set(regex.findall(_ALPHANUMERIC, alphabet)) ^ set(
        _make_tokenizer_matcher(_ALPHANUMERIC)(alphabet)
    )
    if mismatched_chars:
        tokenizer_findall = _make_tokenizer_matcher(pattern)
        words, word_indices, word_counts = _factorize_words(
            texts,
            lambda text: (
                regex_findall(text)
                if mismatched_chars.isdisjoint(text)
                else tokenizer_findall(text)
            ),
        )
    return pa.array(words, pa.binary()), word_indices, word_counts


def _make_tokenizer_matcher(pattern: str) -> Callable[[str], list[str]]:
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    return lambda text: [match for match, _ in splitter.pre_tokenize_str(text)]


def _factorize_words(
    texts: pa.Array, find_words: Callable[[str], list[str]]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    word_to_index = defaultdict(count().__next__)
    word_counts = []

    def split_and_count(text: bytes) -> list[str]:
        words = find_words(text.decode(errors="replace"))
        word_counts.append(len(words))
        return words

    text_bytes = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    word_indices = np.fromiter(
        map(
            word_to_index.__getitem__,
            chain.from_iterable(map(split_and_count, text_bytes)),
        ),
        np.int32,
    )
    return list(word_to_index), word_indices, np.array(word_counts, np.int64)


class _MergeState:
    """BPE state for a batch of words: a linked list of tokens over byte positions and an index of pending merges.

    Each token is stored at the position of its first byte. A sentinel position, ``edge``, is the neighbour at both
    ends of every word and never merges. ``index`` is keyed by merge rank and may contain stale entries; ``pending``
    holds the current merge rank for each position.
    """

    def __init__(self, words: pa.Array, vocabulary: ByteVocabulary):
        data, self.offsets = to_byte_buffer(words)
        self.vocabulary, self.edge = vocabulary, len(data)
        byte_ids = vocabulary.ids_of(
            pa.array([bytes([value]) for value in range(256)])
        ).to_numpy()
        self.tokens = np.append(byte_ids[data], np.int32(len(vocabulary.tokens)))
        self.following = np.arange(1, self.edge + 2, dtype=np.int32)
        self.preceding = np.arange(-1, self.edge, dtype=np.int32)
        self.following[self.offsets[1:] - 1] = self.preceding[self.offsets[:-1]] = (
            self.following[-1]
        ) = self.edge
        self.pending = vocabulary.merge_ranks(self.tokens, self.tokens[self.following])

        # A word in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        word_token_ids = vocabulary.ids_of(words)
        in_vocabulary = word_token_ids.is_valid().to_numpy(zero_copy_only=False)
        self.alive = np.append(np.repeat(~in_vocabulary, np.diff(self.offsets)), False)
        self.pending[~self.alive] = _NO_MERGE
        self.alive[self.offsets[:-1][in_vocabulary]] = True
        self.tokens[self.offsets[:-1][in_vocabulary]] = (
            word_token_ids.drop_null().to_numpy()
        )

        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._add_to_index(np.arange(self.edge, dtype=np.int32))

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return each word's token ids."""
        while self.queue:
            rank = heapq.heappop(self.queue)
            candidates = np.sort(np.concatenate(self.index.pop(rank)))
            positions = candidates[
                (self.pending[candidates] == rank) & run_start_mask(candidates)
            ]
            if len(positions):
                self._merge(positions, rank)
        positions = np.flatnonzero(self.alive)
        return make_list_array(
            self.tokens[positions], np.searchsorted(positions, self.offsets)
        )

    def _add_to_index(self, positions: np.ndarray) -> None:
        positions = positions[self.pending[positions] != _NO_MERGE]
        positions = positions[self.pending[positions].argsort()]
        ranks = self.pending[positions]
        run_starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(positions)])
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:stop])

    def _merge(self, candidates: np.ndarray, rank: int) -> None:
        positions = self._without_overlaps(candidates)
        right_pos = self.following[positions]
        prev_pos = self.preceding[positions]
        next_pos = self.following[right_pos]
        prev_tokens = self.tokens[prev_pos]
        adjacent = np.flatnonzero(next_pos[:-1] == positions[1:])
        prev_pos[adjacent + 1], prev_tokens[adjacent + 1] = positions[adjacent], rank
        prev_ranks = self.vocabulary.merge_ranks(prev_tokens, rank)
        next_ranks = self.vocabulary.merge_ranks(rank, self.tokens[next_pos])

        # A newly created pair with a lower rank takes priority, so defer later merges in the same word.
        has_lower_rank = np.minimum(prev_ranks, next_ranks) < rank
        ready = (
            self._up_to_first_in_word(positions, has_lower_rank)
            if has_lower_rank.any()
            else slice(None)
        )
        left_pos = positions[ready]
        right_pos = right_pos[ready]
        prev_pos = prev_pos[ready]
        next_pos = next_pos[ready]
        self.tokens[left_pos], self.alive[right_pos] = rank, False
        self.following[left_pos], self.preceding[next_pos] = next_pos, left_pos
        self.pending[right_pos] = _NO_MERGE
        self.pending[left_pos] = next_ranks[ready]
        self.pending[prev_pos] = prev_ranks[ready]
        self._add_to_index(np.concatenate([prev_pos, candidates]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaa", by keeping every other one from the left."""
        disjoint = self.following[positions[:-1]] != positions[1:]
        return (
            positions
            if disjoint.all()
            else positions[positions_in_runs(np.append(True, disjoint)) % 2 == 0]
        )

    def _up_to_first_in_word(
        self, positions: np.ndarray, flags: np.ndarray
    ) -> np.ndarray:
        index_in_word = positions_in_runs(
            run_start_mask(np.searchsorted(self.offsets, positions, "right"))
        )
        prior_flag_counts = np.cumsum(flags) - flags
        return (
            prior_flag_counts
            == prior_flag_counts[np.arange(len(positions)) - index_in_word]
        )
