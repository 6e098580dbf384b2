"""Vectorized BPE encoding of plain words, producing the same token ids as ``tokenizers``.

A word is *plain* if it is already NFC-normalized, has no very long run of one character class, and contains no
character whose tokenization depends on context. Each character is normalized and classified by the tokenizer itself,
so the results follow its Unicode tables.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paraloom.llm.columnar import make_list_array, run_start_mask

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Merge time is quadratic in the run length.
_MAX_RUN_LENGTH = 64
_UNSEEN, _SPACE, _LETTER, _NUMBER, _SIGN, _NOT_PLAIN = range(6)
_NO_MERGE = np.iinfo(np.uint32).max


class FastWordBpe:
    """A lowercasing byte-level BPE encoder with end-of-word suffixes and a lazily populated character cache.

    ``byte_ids`` holds the token ids of the 256 bytes, followed by their end-of-word variants, used at the end of a run.
    A pair's index in ``pairs`` is its merge rank.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        byte_ids: np.ndarray,
        pairs: pd.Index,
        merged_ids: np.ndarray,
    ):
        self._tokenizer = tokenizer
        self._byte_ids = byte_ids
        self._pairs = pairs
        self._merged_ids = merged_ids
        self._byte_ranks = self._ranks(
            np.repeat(byte_ids, len(byte_ids)), np.tile(byte_ids, len(byte_ids))
        )
        self._reserved = {
            "'",
            *(
                token.content[0]
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        }
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._lowered = np.zeros(sys.maxunicode + 1, "<u4")

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> FastWordBpe | None:
        """Build an encoder from ``tokenizer``, or return None if its configuration is unsupported."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if (
            config["normalizer"] != {"type": "Sequence", "normalizers": _NORMALIZERS}
            or config["pre_tokenizer"]
            != {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            or any(token["normalized"] for token in config["added_tokens"])
            or model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
        ):
            return None
        # A byte-level vocabulary maps unprintable bytes to code points starting at 256.
        byte_to_unicode = np.arange(256)
        unprintable = np.r_[:33, 127:161, 173]
        byte_to_unicode[unprintable] = 256 + np.arange(len(unprintable))
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"] or "")
        byte_ids = np.array(
            [
                vocab.get(chr(codepoint) + suffix, -1)
                for suffix in suffixes
                for codepoint in byte_to_unicode
            ],
            np.int64,
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        encoded_merges = [
            (vocab[left] << 32 | vocab[right], vocab[left + right])
            for left, right in merges
        ]
        pair_keys, merged_ids = (
            np.array(encoded_merges, np.int64).reshape(-1, 2).T.copy()
        )
        pairs = pd.Index(pair_keys)
        return (
            cls(tokenizer, byte_ids, pairs, merged_ids)
            if pairs.is_unique and byte_ids.min() >= 0
            else None
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, or an empty list if it is not plain. Words must not contain spaces."""
        text = (
            pc.binary_join(make_list_array(words, [0, len(words)]), b" ")[0]
            .as_py()
            .decode(errors="replace")
        )
        codepoints = np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
        for codepoint in np.unique(codepoints[self._kinds.take(codepoints) == _UNSEEN]):
            self._learn(codepoint)
        char_classes = self._kinds.take(codepoints)
        word_idx = np.cumsum(codepoints == ord(" "), dtype=np.int32) - 1
        run_starts = np.flatnonzero(
            run_start_mask(char_classes)
            | (char_classes == _NUMBER)
            | (char_classes == _SPACE)
        )
        is_too_long = np.diff(run_starts, append=len(codepoints)) > _MAX_RUN_LENGTH
        is_plain = np.fromiter(
            map(unicodedata.is_normalized, repeat("NFC"), text.split(" ")), bool
        )
        is_plain[
            word_idx[run_starts[is_too_long | (char_classes[run_starts] == _NOT_PLAIN)]]
        ] = False
        should_encode = is_plain[word_idx[run_starts]] & (
            char_classes[run_starts] != _SPACE
        )

        utf8_bytes = np.frombuffer(
            self._lowered.take(codepoints).tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        char_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        run_offsets = np.append(char_offsets[run_starts], len(utf8_bytes))
        run_lengths = np.diff(run_offsets)
        ids = self._merge(
            utf8_bytes, run_offsets[:-1][should_encode], run_lengths[should_encode]
        )
        token_offsets = np.flatnonzero(
            np.repeat(should_encode, run_lengths) & (ids >= 0)
        )
        word_offsets = np.append(
            run_offsets[:-1][codepoints[run_starts] == ord(" ")], len(utf8_bytes)
        )
        return make_list_array(
            ids[token_offsets].astype(np.uint32),
            np.searchsorted(token_offsets, word_offsets),
        )

    def _learn(self, codepoint: int) -> None:
        char = chr(codepoint)
        normalized = self._tokenizer.normalizer.normalize_str(char)
        if (
            len(normalized) != 1
            or self._reserved & {char, normalized}
            or unicodedata.category(char) == "Cn"
        ):
            self._kinds[codepoint] = _NOT_PLAIN
            return
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        run_class = _LETTER if len(pre_tokenize("a" + normalized)) == 1 else _SIGN
        self._kinds[codepoint], self._lowered[codepoint] = (_SPACE, run_class, _NUMBER)[
            len(pre_tokenize(2 * normalized))
        ], ord(normalized)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Missing pairs get index -1, which wraps to ``_NO_MERGE`` as uint32."""
        return self._pairs.get_indexer(left << 32 | right).astype(np.uint32)

    def _merge(
        self, utf8_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to each run and return the id of the token starting at each byte, or -1 if there is none.

        Merges are applied lowest rank first, then leftmost. Each row of ``positions`` holds the byte offsets of one
        run's tokens. After a merge, the row is batched with the runs that have one fewer token.
        """
        symbols = utf8_bytes.astype(np.int64)
        last_byte_idx = starts + lengths - 1
        symbols[last_byte_idx] += 256
        ids = self._byte_ids.take(symbols)
        ranks = self._byte_ranks.take(512 * symbols + np.roll(symbols, -1))
        ranks[last_byte_idx] = _NO_MERGE
        positions = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 1, -1):
            positions = np.append(
                positions, starts[lengths == width, None] + np.arange(width)
            ).reshape(-1, width)
            merge_cols = ranks.take(positions).argmin(axis=1)
            merge_rows = np.flatnonzero(
                ranks[positions.take(width * np.arange(len(positions)) + merge_cols)]
                != _NO_MERGE
            )
            positions = positions.take(merge_rows, axis=0).ravel()
            merge_cols = merge_cols[merge_rows]
            merge_idx = width * np.arange(len(merge_rows)) + merge_cols
            merge_positions = positions[merge_idx]
            ids[merge_positions], ids[positions[merge_idx + 1]] = (
                self._merged_ids.take(ranks[merge_positions]),
                -1,
            )
            ranks[merge_positions] = _NO_MERGE
            idx_with_prev = merge_idx[merge_cols > 0]
            idx_with_next = merge_idx[merge_cols < width - 2]
            left = positions[np.append(idx_with_prev - 1, idx_with_next)]
            right = positions[np.append(idx_with_prev, idx_with_next + 2)]
            ranks[left] = self._ranks(ids[left], ids[right])
            positions = np.delete(positions, merge_idx + 1)
        return ids
