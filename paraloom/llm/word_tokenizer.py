"""Tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paraloom.llm.columnar import (
    list_lengths,
    make_list_array,
    lengths_to_offsets,
    rebatch_by_size,
)
from paraloom.llm.plain_words import FastWordBpe
from paraloom.llm.words import Words

_WORDS_PER_CALL = 512
_MAX_CACHE_BYTES = 32 << 20
_SPACING_PROBE = " One\ttwo,  three\r\nfour's 56 . "


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer that drops whitespace and never merges across it, so each word can be encoded independently."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> WordTokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        pretokenized = tokenizer.encode(
            _SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
        )
        if (
            pretokenized.ids
            != tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the ids of {path} depend on the white space between words"
            )
        return cls(definition)

    def shared_encoder(self, spark: SparkSession) -> Callable[[], WordEncoder]:
        """Return a getter for the worker-local encoder, whose word cache is reused across tasks."""
        # A worker keeps its copy of a broadcast value for as long as its tasks use it.
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})

        def get_or_create_encoder() -> WordEncoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = WordEncoder(broadcast.value["definition"])
            return broadcast.value["encoder"]

        return get_or_create_encoder


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes batches of texts, keeping the token ids of previously seen words in a size-bounded cache."""

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self._plain = FastWordBpe.of(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, without special tokens, and the offsets of each text."""
        words = Words.of(texts)
        dictionary_encoded = words.values.dictionary_encode()
        token_ids = self._ids_of(dictionary_encoded.dictionary).take(
            dictionary_encoded.indices
        )
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch, not the reverse, so the hash table is only as large as the batch.
        positions = pc.index_in(self._words, value_set=distinct_words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        uncached_batches = (
            batch["word"]
            for batch in rebatch_by_size(
                [pa.record_batch({"word": distinct_words.take(cache_misses)})], "word"
            )
        )
        ids = pa.concat_arrays(
            [
                self._ids.filter(positions.is_valid()),
                *map(self._encode_new, uncached_batches),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays(
                [self._words, distinct_words.take(cache_misses)]
            )
            self._ids = pa.concat_arrays([self._ids, ids[len(cache_hits) :]])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the vectorised BPE fast path where possible, falling back to the full tokenizer."""
        ids = (
            self._plain.encode(words)
            if self._plain
            else pa.nulls(len(words), self._ids.type)
        )
        positions = np.arange(len(words))
        fallback_indices = np.flatnonzero(list_lengths(ids) == 0)
        positions[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        fallback_batches = (
            words.take(fallback_indices[start : start + _WORDS_PER_CALL])
            for start in range(0, len(fallback_indices), _WORDS_PER_CALL)
        )
        return pa.concat_arrays([ids, *map(self._encode_words, fallback_batches)]).take(
            positions
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        # Encoding one long text is faster than encoding many short ones.
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(np.fromiter(map(len, decoded), np.int64) + 1)
        return make_list_array(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(token_starts, word_starts),
        )
