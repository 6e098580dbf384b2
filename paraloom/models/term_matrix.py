"""The paragraph-by-term matrix as a DataFrame of blocks, and the block-wise operations used by every model.

Each pass looks up a block's term vectors, by broadcast or by a join, and runs a NumPy kernel on the block.
A term appears at most once per block regardless of its frequency, so neither the join nor the aggregation by term
has hot keys. For repeated passes over a large vocabulary, blocks and vectors are co-partitioned in ``Shards`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from paraloom.functions.matrices import as_lists, as_matrix
from paraloom.functions.memory import iter_with_memory_release
from paraloom.functions.terms import words_to_terms
from paraloom.models.blocks import (
    Block,
    Kernel,
    build_count_blocks,
    l1_normalize_rows,
    deserialize_blocks,
)
from paraloom.models.shards import Shards, needs_shards, shard_count
from paraloom.models.term_vectors import (
    ReplicatedVectors,
    TermVectors,
    find_term_indices,
)
from paraloom.operators.features import TermFrequencies
from paraloom.options import FeatureOptions
from paraloom.runtime import materialize_with_metrics, shuffle_partitions

_MAX_PARTIAL_SUM_VALUES = 4_000_000
_BLOCKS_PER_REPARTITION_TASK = 3
_BLOCKS_PER_JOIN_TASK = 2


@dataclass(frozen=True)
class _BlockScan:
    """A source DataFrame and a reader that converts its Arrow batches to ``(block, term vectors)`` pairs."""

    source: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[tuple[Block, np.ndarray]]]

    def run(self, kernel: Kernel, schema: str, combine: Callable = iter) -> DataFrame:
        read = self.read

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = (
                pa.record_batch(kernel(*pair))
                for batch in batches
                for pair in read(batch)
            )
            return iter_with_memory_release(combine(results))

        return self.source.mapInArrow(apply_kernel, schema)


def _partial_sums(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's ``(term, vector)`` rows by term in the Python worker, using a bounded buffer."""

    def sum_by_term(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        if len(buffer) == 1:
            return buffer[0]
        rows = pa.concat_batches(buffer)
        terms = rows["term"].dictionary_encode()
        sums = np.zeros((len(terms.dictionary), width))
        for column, values in enumerate(as_matrix(rows["vector"], width).T):
            sums[:, column] = np.bincount(terms.indices.to_numpy(), values)
        return pa.record_batch({"term": terms.dictionary, "vector": as_lists(sums)})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * width > _MAX_PARTIAL_SUM_VALUES:
            yield sum_by_term(buffer)
            buffer = []
    if buffer:
        yield sum_by_term(buffer)


@dataclass(frozen=True)
class TermMatrix:
    """A block matrix defined by a source DataFrame and a reader that converts its Arrow batches to blocks.

    Transformations are composed into ``read`` and run in a single Python stage.
    If ``located_in`` is set, each row is a block and has the ``positions`` of its terms in that vocabulary.
    If ``shards`` is set, passes run over ``sharded_blocks``. ``block_count`` is set once the blocks are materialized.
    """

    source: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[Block]]
    paragraph_type: str
    term_type: str
    located_in: pa.Array | None = None
    shards: Shards | None = None
    sharded_blocks: RDD | None = None
    block_count: int = 0

    @classmethod
    def of_frequencies(
        cls, paragraphs: DataFrame, features: FeatureOptions
    ) -> TermMatrix:
        """Build a term frequency matrix without IDF.

        Columns other than ``words`` are passed through to every per-paragraph result.
        """
        source = paragraphs.select(
            struct(*paragraphs.drop("words").columns).alias("paragraph"),
            words_to_terms(col("words"), features).alias("terms"),
        )
        counts = cls(
            source, build_count_blocks, source.dtypes[0][1], features.term_type
        )
        return counts.map_blocks(l1_normalize_rows) if features.relative else counts

    def map_blocks(self, function: Callable[[Block], Block]) -> TermMatrix:
        read = self.read
        return replace(self, read=lambda batch: map(function, read(batch)), shards=None)

    def scaled_by(self, factors: TermVectors) -> TermMatrix:
        """Multiply each entry by its term's scalar factor."""
        scan = self._pair(factors)
        read = scan.read

        def read_scaled(batch: pa.RecordBatch) -> Iterator[Block]:
            return (block.scaled_by_term(factor[:, 0]) for block, factor in read(batch))

        return replace(
            self, source=scan.source, read=read_scaled, located_in=None, shards=None
        )

    def stored(self) -> TermMatrix:
        """Return the matrix with its blocks materialized, assigned IDs and checkpointed."""
        if self.read is deserialize_blocks:
            return self
        read = self.read

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return iter_with_memory_release(
                pa.record_batch(block.to_row())
                for batch in batches
                for block in read(batch)
            )

        blocks_df = self.source.mapInArrow(
            serialize_blocks,
            f"paragraphs array<{self.paragraph_type}>, terms array<{self.term_type}>,"
            " rows array<int>, columns array<int>, values array<double>",
        )
        indexed_df = blocks_df.withColumn("block", monotonically_increasing_id())
        source, metrics = materialize_with_metrics(indexed_df, blocks=count("*"))
        return replace(
            self,
            source=source,
            read=deserialize_blocks,
            located_in=None,
            block_count=metrics["blocks"],
        )

    @contextmanager
    def cached_for(self, vectors: TermVectors) -> Iterator[TermMatrix]:
        """Cache the materialized matrix for a few passes. Lost blocks are recovered from the checkpoint."""
        matrix = self.stored()
        if isinstance(vectors, ReplicatedVectors):
            matrix = matrix._located(vectors)
        else:
            # Partition and sort the blocks by the join key once, so that each pass shuffles only the vectors.
            partitioned_df = matrix.source.repartition(matrix._joining_tasks(), "block")
            matrix = replace(
                matrix, source=partitioned_df.sortWithinPartitions("block")
            )
        matrix.source.persist()
        try:
            yield matrix
        finally:
            matrix.source.unpersist()

    @contextmanager
    def laid_out_for(self, vectors: TermVectors) -> Iterator[TermMatrix]:
        """Like ``cached_for``, but shard large vocabularies, since the cost is amortized over many training passes."""
        if not needs_shards(vectors):
            with self.cached_for(vectors) as matrix:
                yield matrix
            return
        matrix = self.stored()._sharded(vectors)
        matrix.sharded_blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Populate the cache now; doing so in the first pass would start an extra long-lived Python worker per core.
            matrix.sharded_blocks.count()
            yield matrix
        finally:
            matrix.sharded_blocks.unpersist()

    def dealt_to(self, shards: Shards, shard: Column) -> TermMatrix:
        """Return the matrix partitioned by ``shard``. The ``shards`` layout must have been built for these rows."""
        blocks = shards.blocks(self.source.withColumn("shard", shard), self.read)
        return replace(self, shards=shards, sharded_blocks=blocks)

    def placed(self, vectors: TermVectors) -> TermVectors:
        """Co-partition ``vectors`` with this matrix if it is sharded, to avoid repartitioning them on every pass."""
        return self.shards.place(vectors) if self.shards else vectors

    def per_block(self, vectors: TermVectors, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to each block and return its named output columns, with any number of rows per block."""
        if self.shards:
            return self.shards.per_block(self.sharded_blocks, vectors, kernel, schema)
        return self._pair(vectors).run(kernel, schema)

    def per_paragraph(
        self, vectors: TermVectors, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Return each paragraph's passthrough columns plus the named ``kernel`` outputs described by ``schema``."""

        def to_columns(block: Block, term_vectors: np.ndarray) -> dict[str, Any]:
            columns = {"paragraph": block.paragraphs}
            for name, values in kernel(block, term_vectors).items():
                columns[name] = (
                    as_lists(values)
                    if isinstance(values, np.ndarray) and values.ndim == 2
                    else values
                )
            return columns

        result_df = self.per_block(
            vectors, to_columns, f"paragraph {self.paragraph_type}, {schema}"
        )
        return result_df.select("paragraph.*", *result_df.columns[1:])

    def sum_per_term(
        self,
        vectors: TermVectors,
        kernel: Kernel,
        width: int,
        beside: TermVectors | None = None,
    ) -> TermVectors:
        """Apply ``kernel``, which returns ``width`` values per term, and sum the results by term across all blocks.

        The sums are appended to ``vectors``, or to ``beside`` if given, which must have the same terms.
        """
        if self.shards:
            return self.shards.sum_per_term(
                self.sharded_blocks, vectors, kernel, width, beside
            )
        # The vectors change on every pass, so use a dedicated broadcast and destroy it afterwards.
        broadcast = None
        if isinstance(vectors, ReplicatedVectors):
            terms = None if vectors.terms is self.located_in else vectors.terms
            broadcast = vectors.spark.sparkContext.broadcast((terms, vectors.matrix))
        partial_sums_df = self._pair(vectors, broadcast).run(
            lambda block, term_vectors: {
                "term": block.terms,
                "vector": as_lists(kernel(block, term_vectors)),
            },
            f"term {self.term_type}, vector array<double>",
            lambda batches: _partial_sums(batches, width),
        )
        result = (beside or vectors).with_sums(partial_sums_df, width)
        if broadcast:
            broadcast.destroy()
        return result

    def _sharded(self, vectors: TermVectors) -> TermMatrix:
        """Assign the materialized blocks to shards round-robin, largest first."""
        spark = self.source.sparkSession
        sizes = self.source.select("block", size("values").alias("entries")).toArrow()
        block_ids, entry_counts = sizes.sort_by(
            [("entries", "descending"), ("block", "ascending")]
        ).columns
        num_shards = shard_count(vectors, int(entry_counts.to_numpy().sum()))
        assignments_df = spark.createDataFrame(
            pa.table(
                {"block": block_ids, "shard": np.arange(len(block_ids)) % num_shards}
            )
        )
        blocks_df = self.source.join(F.broadcast(assignments_df), "block")
        # Keep partitions small, because a Python task buffers all of its shuffle output in memory.
        partitioned_df = blocks_df.repartition(
            max(num_shards, len(block_ids) // _BLOCKS_PER_REPARTITION_TASK), "block"
        )
        sharded = replace(self, source=partitioned_df).dealt_to(
            Shards(blocks_df, vectors, num_shards), col("shard")
        )
        return replace(sharded, source=self.source)

    def _located(self, vectors: ReplicatedVectors) -> TermMatrix:
        broadcast = vectors.shared

        @arrow_udf("array<int>")
        def find_positions(term_lists: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                term_lists.offsets,
                find_term_indices(term_lists.values, broadcast.value[0]),
            )

        return replace(
            self,
            source=self.source.withColumn("positions", find_positions("terms")),
            located_in=vectors.terms,
        )

    def _pair(
        self, vectors: TermVectors, broadcast: Broadcast | None = None
    ) -> _BlockScan:
        if isinstance(vectors, ReplicatedVectors):
            return self._pair_by_broadcast(
                broadcast or vectors.shared, vectors.terms is self.located_in
            )
        return self._pair_by_join(vectors)

    def _pair_by_broadcast(
        self, broadcast: Broadcast, has_positions: bool
    ) -> _BlockScan:
        read = self.read

        def read_with_vectors(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[Block, np.ndarray]]:
            terms, matrix = broadcast.value
            for i, block in enumerate(read(batch)):
                positions = (
                    batch["positions"][i].values.to_numpy()
                    if has_positions
                    else find_term_indices(block.terms, terms)
                )
                in_vocab = np.flatnonzero(positions >= 0)
                yield block.with_terms_at(in_vocab), matrix[positions[in_vocab]]

        return _BlockScan(self.source, read_with_vectors)

    def _joining_tasks(self) -> int:
        """Return the partition count for the join.

        Each task gets only a few blocks, since Spark sends them to Python in one batch with all their vectors.
        """
        return max(
            shuffle_partitions(self.source.sparkSession),
            self.block_count // _BLOCKS_PER_JOIN_TASK,
        )

    def _pair_by_join(self, vectors: TermVectors) -> _BlockScan:
        matrix = self.stored()
        blocks_df, width = matrix.source, vectors.width
        block_vectors_df = (
            blocks_df.select("block", posexplode("terms").alias("position", "term"))
            .join(vectors.to_frame().hint("merge"), "term")
            .repartition(matrix._joining_tasks(), "block")
            .groupBy("block")
            .agg(collect_list(struct("position", "vector")).alias("served"))
        )

        def read_with_vectors(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[Block, np.ndarray]]:
            for i, block in enumerate(deserialize_blocks(batch)):
                positions, rows = batch["served"].slice(i, 1).flatten().flatten()
                order = np.argsort(positions.to_numpy())
                yield block.with_terms_at(positions.to_numpy()[order]), as_matrix(
                    rows, width
                )[order]

        return _BlockScan(
            blocks_df.join(block_vectors_df.hint("merge"), "block", "left"),
            read_with_vectors,
        )


def get_term_scales(
    frequencies: TermFrequencies, features: FeatureOptions
) -> TermVectors:
    """Return each term's IDF, or 1 if IDF is disabled."""
    scale = col("idf") if features.use_idf else lit(1.0)
    return TermVectors.of(
        frequencies.terms.frame.select("term", array(scale).alias("vector")), 1
    )


def build_weighted_matrix(
    paragraphs: DataFrame, features: FeatureOptions, frequencies: TermFrequencies
) -> TermMatrix:
    """Build the paragraph-by-term matrix with the weighting configured in ``features``."""
    matrix = TermMatrix.of_frequencies(paragraphs.select("label", "words"), features)
    return (
        matrix.scaled_by(get_term_scales(frequencies, features))
        if features.use_idf
        else matrix
    )


def build_sparse_vectors(paragraphs: DataFrame, features: FeatureOptions) -> DataFrame:
    """Return each paragraph's sorted ``terms``, with weights before (``raw_features``) and after IDF scaling.

    The vectors are built block by block, which avoids a shuffle to regroup the postings by paragraph.
    """

    def build_vectors(block: Block, scales: np.ndarray) -> dict[str, pa.Array]:
        return {
            "terms": block.row_lists(block.terms.take(block.columns)),
            "raw_features": block.row_lists(block.values),
            "features": block.row_lists(block.scaled_by_term(scales[:, 0]).values),
        }

    matrix = TermMatrix.of_frequencies(paragraphs, features)
    schema = f"terms array<{matrix.term_type}>, raw_features array<double>, features array<double>"
    return matrix.per_paragraph(
        get_term_scales(TermFrequencies.of(paragraphs, features), features),
        build_vectors,
        schema,
    )
