"""Co-partition blocks and term vectors into shards once, for repeated passes over a large vocabulary.

Each term vector is owned by one of the shards that use it (its ``home``) and sent to the other consumers on each
pass. Most words in a large vocabulary occur in a single shard, so their vectors are never shuffled; the rest are
sent once per shard rather than once per block.

Shards are RDD partitions because a DataFrame loses its partitioning after every Python step. A union of
co-partitioned RDDs gives each task the records of its shard, in RDD order, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from paraloom.functions.matrices import as_lists, as_matrix
from paraloom.functions.memory import iter_with_memory_release
from paraloom.models.blocks import Block, Kernel
from paraloom.models.term_vectors import (
    MatrixFunction,
    PartitionedVectors,
    ReplicatedVectors,
    TermVectors,
    find_term_indices,
)
from paraloom.runtime import core_count, materialize

# Replicated vectors go through the driver to every Python worker on each pass, which only suits small vocabularies.
MAX_REPLICATED_TERMS = 50_000
_VALUES_PER_SHARD = 3_000_000
_ENTRIES_PER_SHARD = 12_000_000
_ROWS_PER_BATCH = 20_000
_PASSES_PER_CHECKPOINT = 8
_RETAINED_PASSES = 2


def needs_shards(vectors: TermVectors) -> bool:
    return (
        not isinstance(vectors, ReplicatedVectors)
        or len(vectors.terms) > MAX_REPLICATED_TERMS
    )


def init_vectors(df: DataFrame, width: int) -> TermVectors:
    """Create the initial ``TermVectors`` for training. Vectors that will be sharded are never collected."""
    return TermVectors.of(df, width, MAX_REPLICATED_TERMS)


def init_random_vectors(terms: DataFrame, seeds: Sequence[int]) -> TermVectors:
    return TermVectors.random(terms, seeds, MAX_REPLICATED_TERMS)


def shard_count(vectors: TermVectors, entry_count: int) -> int:
    """Return a multiple of the core count large enough to bound the vector values and matrix entries per shard."""
    df = vectors.to_frame()
    cores = core_count(df.sparkSession)
    min_shards = max(
        1,
        df.count() * vectors.width / _VALUES_PER_SHARD,
        entry_count / _ENTRIES_PER_SHARD,
    )
    return cores * math.ceil(min_shards / cores)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _as_table(records: Iterable[tuple[int, bytes]], schema: pa.Schema) -> pa.Table:
    batches = [_deserialize_batch(packed) for _, packed in records]
    return pa.Table.from_batches(batches) if batches else schema.empty_table()


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable").astype(np.int32)
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _map_shards(
    function: Callable[[int, Iterator], Iterable], first: RDD, *others: RDD
) -> RDD:
    union_rdd = reduce(RDD.union, others, first)
    return union_rdd.mapPartitionsWithIndex(
        lambda *args: iter_with_memory_release(function(*args)),
        preservesPartitioning=True,
    )


def _apply_steps(steps: tuple[MatrixFunction, ...], matrix: np.ndarray) -> np.ndarray:
    return reduce(lambda rows, step: step(rows), steps, matrix)


class _RoutingTable(NamedTuple):
    """Routing metadata for the ``terms`` that a shard uses or owns, in ascending order.

    ``own`` and ``borrowed`` (keyed by owner shard) index into ``terms``. ``lent`` (keyed by consumer shard) indexes
    into the owned terms.
    """

    terms: pa.Array
    own: np.ndarray
    borrowed: dict[int, np.ndarray]
    lent: dict[int, np.ndarray]

    @classmethod
    def of(cls, shard: int, rows: pa.Table) -> _RoutingTable:
        sorted_rows = rows.sort_by("term")
        terms, owners, consumers = (
            sorted_rows[name].combine_chunks() for name in ("term", "home", "users")
        )
        incoming = _positions_by_value(owners.to_numpy())
        owned = incoming.pop(shard, np.empty(0, np.int32))
        consumers = consumers.take(owned)
        term_indices = consumers.value_parent_indices().to_numpy().astype(np.int32)
        outgoing = {
            dest: term_indices[idx]
            for dest, idx in _positions_by_value(consumers.flatten().to_numpy()).items()
            if dest != shard
        }
        return cls(terms, owned, incoming, outgoing)

    def vectors(self, owned_vectors: np.ndarray, records: Iterator) -> np.ndarray:
        """Assemble one row per term from ``owned_vectors`` and the remote vectors that come next in ``records``."""
        matrix = np.empty((len(self.terms), owned_vectors.shape[1]))
        matrix[self.own] = owned_vectors
        for _ in self.borrowed:
            _, (owner, rows) = next(records)
            matrix[self.borrowed[owner]] = rows
        return matrix


class Shards:
    """Shard layout that assigns each term in ``vectors`` to an owner shard.

    ``rows`` must have a ``terms`` column and a ``shard`` column with values below ``count``.
    """

    def __init__(self, rows: DataFrame, vectors: TermVectors, count: int) -> None:
        self._spark = rows.sparkSession
        self._count = count
        self._passes, self._kept = 0, []
        usage_df = (
            rows.select("shard", explode_outer("terms").alias("term"))
            .distinct()
            .repartition(count, "term")
        )
        consumers_df = usage_df.groupBy("term").agg(
            sort_array(collect_list("shard")).alias("users")
        )
        term_hash = xxhash64("term")
        self._homes = materialize(
            vectors.to_frame()
            .select("term")
            .repartition(count, "term")
            .join(consumers_df.hint("merge"), "term", "left")
            .withColumn(
                "users",
                coalesce("users", array(pmod(term_hash, count))).cast("array<int>"),
            )
            .withColumn(
                "home", get("users", pmod(term_hash, size("users")).cast("int"))
            )
        )
        routes_df = self._homes.withColumn("shard", explode("users"))
        routes_df = routes_df.withColumn(
            "users", when(col("shard") == col("home"), col("users"))
        )
        schema = to_arrow_schema(routes_df.schema)
        routes = _map_shards(
            lambda shard, records: [
                _RoutingTable.of(shard, _as_table(records, schema))
            ],
            self._dealt(routes_df),
        )
        self.routes = routes.persist(StorageLevel.MEMORY_AND_DISK)
        self.term_type = dict(self._homes.dtypes)["term"]

    def place(self, vectors: TermVectors) -> ShardedVectors:
        """Partition ``vectors`` by owner shard. They must have the same terms as this layout."""
        if isinstance(vectors, ShardedVectors) and vectors.shards is self:
            return vectors
        owners_df = self._homes.select("term", col("home").alias("shard")).repartition(
            self._count, "term"
        )
        rows = (
            vectors.to_frame()
            .repartition(self._count, "term")
            .join(owners_df.hint("merge"), "term")
        )
        schema = to_arrow_schema(rows.schema)
        width = vectors.width

        def build_matrix(_: int, records: Iterator) -> list[np.ndarray]:
            return [
                as_matrix(
                    _as_table(records, schema)
                    .sort_by("term")["vector"]
                    .combine_chunks(),
                    width,
                )
            ]

        return ShardedVectors(
            self,
            _map_shards(build_matrix, self._dealt(rows)).persist(
                StorageLevel.MEMORY_AND_DISK
            ),
            width,
        )

    def blocks(
        self, rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[Block]]
    ) -> RDD:
        """Convert any subset of the layout's rows to sharded blocks, each with its shard-local term indices."""

        def index_blocks(
            _: int, records: Iterator
        ) -> Iterator[tuple[Block, np.ndarray]]:
            terms = next(records).terms
            for _, packed in records:
                for block in read(_deserialize_batch(packed)):
                    positions = find_term_indices(block.terms, terms)
                    in_vocab = np.flatnonzero(positions >= 0)
                    yield block.with_terms_at(in_vocab).compacted(), positions[in_vocab]

        return _map_shards(index_blocks, self.routes, self._dealt(rows))

    def per_block(
        self, blocks: RDD, vectors: TermVectors, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block and return its named output columns as a DataFrame."""
        sharded = self.place(vectors)
        steps = sharded.steps

        def apply_kernel(_: int, records: Iterator) -> Iterator[pa.RecordBatch]:
            matrix = next(records).vectors(_apply_steps(steps, next(records)), records)
            return (
                pa.record_batch(kernel(block, matrix[positions]))
                for block, positions in records
            )

        return self.as_frame(
            _map_shards(
                apply_kernel,
                self.routes,
                sharded.matrices,
                self._loans(sharded),
                blocks,
            ),
            schema,
        )

    def sum_per_term(
        self,
        blocks: RDD,
        vectors: TermVectors,
        kernel: Kernel,
        width: int,
        beside: TermVectors | None,
    ) -> ShardedVectors:
        """Sum the output of ``kernel`` by term and append it to ``beside``, which defaults to ``vectors``."""
        sharded = self.place(vectors)
        base = self.place(beside or sharded)
        steps, base_steps = sharded.steps, base.steps

        def compute_partial_sums(
            shard: int, records: Iterator
        ) -> Iterator[tuple[int, Any]]:
            routes = next(records)
            matrix = routes.vectors(_apply_steps(steps, next(records)), records)
            sums = np.zeros((len(matrix), width))
            for block, positions in records:
                sums[positions] += kernel(block, matrix[positions])
            return (
                (owner, (shard, sums[idx]))
                for owner, idx in (routes.borrowed | {shard: routes.own}).items()
            )

        def merge_partial_sums(shard: int, records: Iterator) -> list[np.ndarray]:
            indices_by_consumer = next(records).lent | {shard: slice(None)}
            padded = np.pad(
                _apply_steps(base_steps, next(records)), [(0, 0), (0, width)]
            )
            for _, (consumer, sums) in (
                record for record in records if record[0] == shard
            ):
                padded[indices_by_consumer[consumer], -width:] += sums
            return [padded]

        partial_sums = _map_shards(
            compute_partial_sums,
            self.routes,
            sharded.matrices,
            self._loans(sharded),
            blocks,
        )
        partial_sums.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remote_sums = self._sent(
                _map_shards(
                    lambda shard, sums: (pair for pair in sums if pair[0] != shard),
                    partial_sums,
                )
            )
            merged = self._keep(
                _map_shards(
                    merge_partial_sums,
                    self.routes,
                    base.matrices,
                    partial_sums,
                    remote_sums,
                )
            )
        finally:
            partial_sums.unpersist()
        return ShardedVectors(self, merged, base.width + width)

    def as_frame(self, batches: RDD, schema: str) -> DataFrame:
        serialized_df = self._spark.createDataFrame(
            batches.map(lambda batch: (_serialize_batch(batch),)), "packed binary"
        )
        return serialized_df.mapInArrow(
            lambda rows: (
                _deserialize_batch(value.as_py())
                for batch in rows
                for value in batch[0]
            ),
            schema,
        )

    def _dealt(self, rows: DataFrame) -> RDD:
        """Return the rows as ``(shard, serialized batch)`` pairs, partitioned by ``shard``."""

        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, idx in _positions_by_value(
                    batch["shard"].to_numpy()
                ).items():
                    yield pa.record_batch(
                        {
                            "shard": [shard],
                            "packed": [_serialize_batch(batch.take(idx))],
                        }
                    )

        sorted_df = rows.sortWithinPartitions("shard")
        serialized_df = sorted_df.mapInArrow(
            lambda batches: iter_with_memory_release(split_by_shard(batches)),
            "shard bigint, packed binary",
        )
        return self._sent(serialized_df.rdd)

    def _sent(self, pairs: RDD) -> RDD:
        """Shuffle ``(shard, value)`` pairs to their shards. The ``map`` clears any existing partitioner."""
        return pairs.map(tuple).partitionBy(self._count)

    def _loans(self, vectors: ShardedVectors) -> RDD:
        steps = vectors.steps

        def send_to_consumers(
            shard: int, records: Iterator
        ) -> Iterator[tuple[int, Any]]:
            routes, matrix = records
            owned_vectors = _apply_steps(steps, matrix)
            return (
                (consumer, (shard, owned_vectors[idx]))
                for consumer, idx in routes.lent.items()
            )

        return self._sent(_map_shards(send_to_consumers, self.routes, vectors.matrices))

    def _keep(self, matrices: RDD) -> RDD:
        """Materialize and cache the result of a pass. If lost, it is recomputed from the last checkpoint."""
        self._passes += 1
        self._kept.append(matrices.persist(StorageLevel.MEMORY_AND_DISK))
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            matrices.checkpoint()
        matrices.count()
        if len(self._kept) > _RETAINED_PASSES:
            self._kept.pop(0).unpersist()
        return matrices


@dataclass(frozen=True)
class ShardedVectors(TermVectors):
    """Term vectors stored as one matrix per shard, with a row per owned term. ``steps`` are applied lazily on read."""

    shards: Shards
    matrices: RDD
    width: int
    steps: tuple[MatrixFunction, ...] = ()

    def to_frame(self) -> DataFrame:
        steps = self.steps

        def build_batches(_: int, records: Iterator) -> list[pa.RecordBatch]:
            routes, matrix = records
            columns = {
                "term": routes.terms.take(routes.own),
                "vector": as_lists(_apply_steps(steps, matrix)),
            }
            return pa.table(columns).to_batches(_ROWS_PER_BATCH)

        schema = f"term {self.shards.term_type}, vector array<double>"
        return self.shards.as_frame(
            _map_shards(build_batches, self.shards.routes, self.matrices), schema
        )

    def map(self, function: MatrixFunction, width: int) -> TermVectors:
        return replace(self, width=width, steps=(*self.steps, function))

    def total(self, function: MatrixFunction) -> np.ndarray:
        steps = (*self.steps, function)
        return _map_shards(
            lambda _, records: [_apply_steps(steps, *records)], self.matrices
        ).reduce(np.add)

    def with_sums(self, parts: DataFrame, width: int) -> TermVectors:
        return PartitionedVectors(self.to_frame(), self.width).with_sums(parts, width)
