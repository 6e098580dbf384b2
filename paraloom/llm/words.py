"""Split batches of texts into words on ASCII whitespace (space, and tab through carriage return)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paraloom.llm.columnar import (
    to_byte_buffer,
    from_byte_buffer,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """All words of a batch in text order. The words of text ``i`` are ``values[offsets[i] : offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray
    first_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_byte_buffer(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[text_offsets] = True
        is_word_start = in_word & after_boundary[:-1]
        word_starts = np.flatnonzero(is_word_start)
        word_bytes = data[in_word]
        values = from_byte_buffer(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
            pa.binary(),
        )
        return cls(values, np.searchsorted(word_starts, text_offsets), word_starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the space-joined n-grams of ``lengths[i]`` words beginning at word ``starts[i]``."""
        return pc.binary_join(
            make_list_array(
                self.values.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            b" ",
        )


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    digests = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(values))
