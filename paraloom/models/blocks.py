"""Sparse matrix blocks, each with a bounded number of paragraphs and a local vocabulary. Tasks process one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_BLOCK = 400_000
_ENTRIES_PER_SLICE = 8_000


class Block(NamedTuple):
    """A COO matrix where entry ``e`` gives term ``terms[columns[e]]`` weight ``values[e]`` in paragraph ``rows[e]``.

    Entries are sorted by paragraph, then by term, so results do not depend on word order within a paragraph.
    """

    paragraphs: pa.StructArray
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(cls, paragraphs: pa.StructArray, term_lists: pa.ListArray) -> Block:
        encoded = term_lists.flatten().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        columns = np.argsort(order)[encoded.indices.to_numpy()]
        rows = np.repeat(
            np.arange(len(term_lists)),
            term_lists.value_lengths().fill_null(0).to_numpy(),
        )
        flat_indices, counts = np.unique(
            rows * len(order) + columns, return_counts=True
        )
        rows, columns = (
            indices.astype(np.int32)
            for indices in np.divmod(flat_indices, max(1, len(order)))
        )
        return cls(
            paragraphs,
            encoded.dictionary.take(order),
            rows,
            columns,
            counts.astype(float),
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_index: int) -> Block:
        paragraphs, terms, *coo_arrays = (
            batch[name][row_index].values for name in cls._fields
        )
        return cls(paragraphs, terms, *(array.to_numpy() for array in coo_arrays))

    def to_row(self) -> dict[str, pa.Array]:
        return {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in zip(self._fields, self)
        }

    def compacted(self) -> Block:
        """Return the block with its Arrow arrays copied, since pickling a slice includes its entire parent buffer."""
        return self._replace(
            paragraphs=pa.concat_arrays([self.paragraphs]),
            terms=pa.concat_arrays([self.terms]),
        )

    def with_values(self, values: np.ndarray) -> Block:
        return self._replace(values=values)

    def scaled_by_term(self, factors: np.ndarray) -> Block:
        return self.with_values(self.values * factors[self.columns])

    def divided_by_row(self, divisors: np.ndarray) -> Block:
        """Divide each row by its divisor, leaving rows with a divisor of 0 unchanged."""
        return self.with_values(
            self.values / np.where(divisors > 0, divisors, 1)[self.rows]
        )

    def with_terms_at(self, term_indices: np.ndarray) -> Block:
        """Restrict the block to the terms at ``term_indices``, which must be in ascending order."""
        if len(term_indices) == len(self.terms):
            return self
        column_mapping = np.full(len(self.terms), -1, dtype=np.int32)
        column_mapping[term_indices] = np.arange(len(term_indices))
        columns = column_mapping[self.columns]
        mask = columns >= 0
        return Block(
            self.paragraphs,
            self.terms.take(term_indices),
            self.rows[mask],
            columns[mask],
            self.values[mask],
        )

    def row_lists(self, entry_values: np.ndarray | pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(self.rows, np.arange(len(self.paragraphs) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entry_values)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, len(self.paragraphs)).astype(
            float, copy=False
        )

    def term_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, entry_values, len(self.terms)).astype(
            float, copy=False
        )

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the block by a matrix with one row per term, returning one row per paragraph."""
        return np.column_stack(
            [
                self.row_sums(self.values * column.take(self.columns))
                for column in term_vectors.T
            ]
        )

    def transposed_times(self, paragraph_vectors: np.ndarray) -> np.ndarray:
        """Multiply the block's transpose by a matrix with one row per paragraph, returning one row per term."""
        return np.column_stack(
            [
                self.term_sums(self.values * column.take(self.rows))
                for column in paragraph_vectors.T
            ]
        )

    def entry_products(
        self, paragraph_vectors: np.ndarray, term_vectors: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each entry's paragraph vector and term vector."""
        # ``take`` would otherwise copy a non-contiguous matrix once per slice.
        paragraph_vectors = np.ascontiguousarray(paragraph_vectors)
        term_vectors = np.ascontiguousarray(term_vectors)
        products = np.empty(len(self.rows))
        for start in range(0, len(products), _ENTRIES_PER_SLICE):
            chunk = slice(start, start + _ENTRIES_PER_SLICE)
            operands = paragraph_vectors.take(
                self.rows[chunk], axis=0
            ), term_vectors.take(self.columns[chunk], axis=0)
            products[chunk] = np.einsum("ek,ek->e", *operands)
        return products


# A kernel takes a block and a matrix with one row per term in the block. Terms without a vector are dropped from both.
Kernel = Callable[[Block, np.ndarray], Any]


def l1_normalize_rows(block: Block) -> Block:
    return block.divided_by_row(block.row_sums(block.values))


def l2_normalize_rows(block: Block) -> Block:
    return block.divided_by_row(np.sqrt(block.row_sums(block.values**2)))


def build_count_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Split ``(paragraph, terms)`` rows into blocks of about ``WORDS_PER_BLOCK`` term occurrences."""
    block_ids = batch["terms"].offsets.to_numpy()[:-1] // WORDS_PER_BLOCK
    _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        chunk = batch.slice(start, length)
        yield Block.of_counts(chunk["paragraph"], chunk["terms"])


def deserialize_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (Block.from_row(batch, row_index) for row_index in range(batch.num_rows))
