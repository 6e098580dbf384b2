"""Model parameters stored as one small dense vector per term.

Vectors that fit within the broadcast limit are broadcast to every task. Larger ones stay in a partitioned DataFrame
that is never collected. Training code is written against the interface that both implementations share.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    transform,
    xxhash64,
)

from paraloom.functions.arrays import elementwise_sum
from paraloom.functions.matrices import as_lists, as_matrix
from paraloom.operators.joins import total_bytes
from paraloom.runtime import broadcast_limit, materialize, materialize_with_metrics

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def find_term_indices(query_terms: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each query term in ``terms``, or -1 if missing. Hash tables hold only the query terms."""
    matched_indices = np.flatnonzero(
        pc.is_in(terms, value_set=query_terms).to_numpy(zero_copy_only=False)
    )
    match_positions = (
        pc.index_in(query_terms, value_set=terms.take(matched_indices))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(matched_indices, -1).astype(np.int32)[match_positions]


def seeded_uniform_values(term: Column, seeds: Sequence[int]) -> Column:
    """Return one uniform value in (0, 1) per seed, derived deterministically from the term and the seed."""
    steps = 1 << 30
    return transform(
        lit(list(seeds)), lambda seed: (pmod(xxhash64(term, seed), steps) + 0.5) / steps
    )


class TermVectors(ABC):
    width: int

    @staticmethod
    def of(
        df: DataFrame, width: int, max_replicated_rows: float = math.inf
    ) -> TermVectors:
        """Materialize ``(term, vector)`` rows and choose replicated or partitioned storage based on their size.

        Tables with more than ``max_replicated_rows`` rows stay partitioned even if they fit the broadcast limit.
        """
        # Leave room for the sums and the few statistics that each iteration appends to every vector.
        size_bytes = total_bytes(df.select("term")) + count("*") * (8 * (2 * width + 4))
        vectors_df, metrics = materialize_with_metrics(
            df.select("term", "vector"), size=size_bytes, rows=count("*")
        )
        if (
            metrics["size"] > broadcast_limit(df.sparkSession)
            or metrics["rows"] > max_replicated_rows
        ):
            return PartitionedVectors(vectors_df, width)
        terms, vectors = (
            column.combine_chunks()
            for column in vectors_df.toArrow().sort_by("term").columns
        )
        return ReplicatedVectors(
            df.sparkSession, terms, as_matrix(vectors, width), width
        )

    @staticmethod
    def random(
        terms: DataFrame, seeds: Sequence[int], max_replicated_rows: float = math.inf
    ) -> TermVectors:
        vectors_df = terms.select(
            "term", seeded_uniform_values(col("term"), seeds).alias("vector")
        )
        return TermVectors.of(vectors_df, len(seeds), max_replicated_rows)

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the vectors as a ``(term, vector)`` DataFrame."""

    @abstractmethod
    def map(self, func: MatrixFunction, width: int) -> TermVectors:
        """Map to new vectors of length ``width``. ``func`` must accept any batch size and treat rows independently."""

    @abstractmethod
    def total(self, func: MatrixFunction) -> np.ndarray:
        """Sum ``func`` over arbitrary batches of rows. ``func`` must return a small, fixed-shape array."""

    @abstractmethod
    def with_sums(self, partial_sums: DataFrame, width: int) -> TermVectors:
        """Aggregate ``partial_sums`` by term and append the result to each vector. Unknown terms are not allowed."""

    def column_sums(self) -> np.ndarray:
        return self.total(lambda rows: rows.sum(axis=0))

    def columns(self, start: int, stop: int) -> TermVectors:
        return self.map(lambda rows: rows[:, start:stop], stop - start)


def _sum_by_term(partial_sums: DataFrame, width: int) -> DataFrame:
    return partial_sums.groupBy("term").agg(
        elementwise_sum("vector", width).alias("sums")
    )


@dataclass(frozen=True)
class ReplicatedVectors(TermVectors):
    spark: SparkSession
    terms: pa.Array
    matrix: np.ndarray
    width: int

    @cached_property
    def shared(self) -> Broadcast:
        """Broadcast variable holding the terms and matrix, cached so they are sent to the executors only once."""
        return self.spark.sparkContext.broadcast((self.terms, self.matrix))

    def to_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"term": self.terms, "vector": as_lists(self.matrix)})
        )

    def map(self, func: MatrixFunction, width: int) -> TermVectors:
        return ReplicatedVectors(self.spark, self.terms, func(self.matrix), width)

    def total(self, func: MatrixFunction) -> np.ndarray:
        return func(self.matrix)

    def with_sums(self, partial_sums: DataFrame, width: int) -> TermVectors:
        terms, sums = (
            column.combine_chunks()
            for column in _sum_by_term(partial_sums, width).toArrow().columns
        )
        extended = np.pad(self.matrix, [(0, 0), (0, width)])
        extended[find_term_indices(terms, self.terms), self.width :] = as_matrix(
            sums, width
        )
        return ReplicatedVectors(self.spark, self.terms, extended, self.width + width)


@dataclass(frozen=True)
class PartitionedVectors(TermVectors):
    frame: DataFrame
    width: int

    def to_frame(self) -> DataFrame:
        return self.frame

    def map(self, func: MatrixFunction, width: int) -> TermVectors:
        input_width = self.width

        @arrow_udf("array<double>")
        def map_vectors(vectors: pa.Array) -> pa.Array:
            return as_lists(func(as_matrix(vectors, input_width)))

        return PartitionedVectors(
            self.frame.select("term", map_vectors("vector").alias("vector")), width
        )

    def total(self, func: MatrixFunction) -> np.ndarray:
        input_width = self.width
        zero = func(np.empty((0, self.width)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (func(as_matrix(batch["vector"], input_width)) for batch in batches),
                zero,
            )
            yield pa.record_batch(
                {"at": np.arange(sums.size), "value": sums.ravel().astype(float)}
            )

        partial_sums = self.frame.select("vector").mapInArrow(
            sum_partition, "at bigint, value double"
        )
        totals = partial_sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        return np.bincount(
            totals["at"].to_numpy(), totals["value"].to_numpy(), zero.size
        ).reshape(zero.shape)

    def with_sums(self, partial_sums: DataFrame, width: int) -> TermVectors:
        extended = concat("vector", coalesce("sums", array_repeat(lit(0.0), width)))
        joined_df = self.frame.join(
            _sum_by_term(partial_sums, width).hint("merge"), "term", "left"
        )
        return PartitionedVectors(
            materialize(joined_df.select("term", extended.alias("vector"))),
            self.width + width,
        )
