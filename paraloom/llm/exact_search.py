"""Exact top-k inner product search using columnar branch-and-bound.

Queries and candidates are hash-partitioned into fixed-size blocks. Each pair of blocks is processed independently, so
neither side has to fit in memory. Within a block, candidates use a columnar layout with one array per dimension.
Scores are accumulated a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the product
of the two residual norms. Candidates whose upper bound does not exceed a query's k-th best score are pruned, and the
rest are compacted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from paraloom.llm.columnar import list_lengths, positions_in_runs, run_start_mask
from paraloom.llm.rows import quoted_col
from paraloom.operators.ranking import top_n_per_group
from paraloom.runtime import (
    core_count,
    materialize_with_metrics,
    require_columns,
    shuffle_partitions,
)

_DIMENSIONS_PER_STEP = 8
_MAX_STEPS = 16
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering the individual pairs.
_DENSITY_THRESHOLD = 0.04
# If both squared norms are below this limit, every partial score fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_FLOAT64_EXACT_LIMIT = 2.0**52
_BOUND_SLACK = 1e-9


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each element to ``floor(scale * x)``, or null if that is not representable as a 64-bit integer."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_element)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``count`` candidates per query as ``query_id``, ``rank`` (1-based), the id column and ``score``.

    Both inputs must have integer ids and integer vectors; see ``quantize``. Ties are broken by ascending id, and
    candidates with the query's own id are excluded. Rows are skipped if their id, vector or any element is null, or if
    their squared norm overflows 64 bits. Shorter vectors are zero-padded. Duplicate candidates are ranked separately,
    while queries are deduplicated by id and vector. If either input is empty, so is the result. Other columns are
    ignored.

    Each block holds about ``block_values`` vector elements. This limits task memory and does not affect the result.
    """
    if min(count, block_values) < 1:
        raise ValueError("count and block_values must be positive")
    spark = queries.sparkSession
    valid_queries, query_blocks = _materialize_vectors(
        _filter_valid_vectors(queries, id_column, vector_column).distinct(),
        block_values,
        count,
    )
    valid_candidates, candidate_blocks = _materialize_vectors(
        _filter_valid_vectors(candidates, id_column, vector_column), block_values, 1
    )
    # Split the queries further to use idle cores. Splitting the candidates instead would weaken pruning.
    query_blocks = max(query_blocks, math.ceil(core_count(spark) / candidate_blocks))

    def assign_cells(
        df: DataFrame, query_block: Column, candidate_block: Column, is_query: bool
    ) -> DataFrame:
        with_blocks = df.select(
            "*", query_block.alias("row"), candidate_block.alias("column")
        )
        cell = col("row").cast("long") * candidate_blocks + col("column")
        return with_blocks.select(
            "id",
            "digest",
            "vector",
            cell.alias("cell"),
            lit(is_query).alias("is_query"),
        )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("number"), lit(num_blocks))

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, count)

    num_tasks = min(
        query_blocks * candidate_blocks,
        max(shuffle_partitions(spark), core_count(spark)),
    )
    local_top_k = (
        assign_cells(
            valid_queries,
            hash_to_block(query_blocks),
            replicate_to_blocks(candidate_blocks),
            True,
        )
        .union(
            assign_cells(
                valid_candidates,
                replicate_to_blocks(query_blocks),
                hash_to_block(candidate_blocks),
                False,
            )
        )
        .withColumn("task", (col("cell") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(search, "query_id bigint, digest bigint, id bigint, score bigint")
    )
    ranked = top_n_per_group(
        local_top_k, ["query_id", "digest"], [desc("score"), col("id")], count, "rank"
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    require_columns(vectors, [id_column, vector_column], "vectors")
    df = vectors.select(
        quoted_col(id_column).cast("long"),
        quoted_col(vector_column).cast("array<long>"),
    ).toDF("id", "vector")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    return df.filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _materialize_vectors(
    df: DataFrame, block_values: int, results_per_row: int
) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a unique row ``number`` and a vector ``digest``, and return it with its block count."""
    numbered = df.withColumns(
        {"number": monotonically_increasing_id(), "digest": xxhash64("vector")}
    )
    materialized, metrics = materialize_with_metrics(
        numbered, rows=F.count("*"), width=F.max(size("vector"))
    )
    return materialized, max(
        1,
        math.ceil(
            metrics["rows"] * (metrics["width"] + results_per_row) / block_values
        ),
    )


@dataclass(frozen=True)
class _ColumnarVectors:
    """Vectors stored as ``values[step, dimension, vector]``, with residual norms after each step in ``remaining``."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: pa.Array) -> _ColumnarVectors:
        lengths = list_lengths(vectors)
        width = max(1, lengths.max())
        num_steps = min(_MAX_STEPS, math.ceil(width / _DIMENSIONS_PER_STEP))
        padded = np.zeros((len(ids), num_steps * math.ceil(width / num_steps)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        values = np.ascontiguousarray(padded.T).reshape(num_steps, -1, len(ids))
        suffix_sq_norms = np.cumsum(
            np.einsum("sdv,sdv->sv", values, values)[::-1], axis=0
        )[::-1]
        residual_norms = np.sqrt(
            np.vstack([suffix_sq_norms[1:], np.zeros(len(ids))])
        ) * (1 + _BOUND_SLACK)
        # float64 multiplication is much faster, and is lossless while scores stay within its exact integer range.
        return cls(
            ids,
            (
                values
                if suffix_sq_norms.max() < _FLOAT64_EXACT_LIMIT
                else values.astype(np.int64)
            ),
            residual_norms,
        )

    def part(self, start: int, stop: int) -> _ColumnarVectors:
        return _ColumnarVectors(
            self.ids[start:stop],
            self.values[:, :, start:stop],
            self.remaining[:, start:stop],
        )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by([("is_query", "descending"), ("id", "ascending")])
    vectors = _ColumnarVectors.of(
        cell["id"].to_numpy(), cell["vector"].combine_chunks()
    )
    query_count = pc.sum(cell["is_query"]).as_py()
    digests = cell["digest"].to_numpy()
    candidates = vectors.part(query_count, len(cell))
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, query_count, _QUERY_BATCH_SIZE):
        queries = vectors.part(start, min(start + _QUERY_BATCH_SIZE, query_count))
        query_idx, ids, scores = _top_k_candidates(queries, candidates, k)
        results.append(
            np.stack([queries.ids[query_idx], digests[start + query_idx], ids, scores])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "digest", "id", "score"])


def _iter_growing_batches(
    candidates: _ColumnarVectors, initial_size: int
) -> Iterator[_ColumnarVectors]:
    """Yield batches of increasing size, so pruning thresholds are established before most of the work is done."""
    start = 0
    while start < len(candidates.ids):
        stop = start + min(max(initial_size, start), _CANDIDATE_BATCH_SIZE)
        yield candidates.part(start, stop)
        start = stop


def _top_k_candidates(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, k: int
) -> np.ndarray:
    """Return the top ``k`` matches per query as stacked arrays of query indices, candidate ids and scores.

    Candidates must be sorted by ascending id, since ties are resolved in favor of the earlier candidate.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in _iter_growing_batches(candidates, 4 * k):
        query_idx, candidate_idx, scores = _find_pairs_above_threshold(
            queries, batch, thresholds
        )
        ids_differ = queries.ids[query_idx] != batch.ids[candidate_idx]
        top_k = np.hstack(
            [
                top_k,
                np.stack(
                    [query_idx, batch.ids[candidate_idx], scores.astype(np.int64)]
                )[:, ids_differ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = positions_in_runs(run_start_mask(top_k[0]))
        kth_query_idx, _, kth_scores = top_k[:, ranks == k - 1]
        # Lower the threshold for scores too large for float64 to hold exactly, so rounding never prunes a top-k match.
        thresholds[kth_query_idx] = kth_scores - np.floor(
            np.abs(kth_scores) * _BOUND_SLACK
        )
        top_k = top_k[:, ranks < k]
    return top_k


def _find_pairs_above_threshold(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and scores of the pairs that exceed their query's threshold."""
    steps = iter(range(len(queries.values)))
    partial_scores = np.zeros(
        (len(queries.ids), len(candidates.ids)), queries.values.dtype
    )
    for step in steps:
        partial_scores += queries.values[step].T @ candidates.values[step]
        is_active = (
            partial_scores
            + np.outer(queries.remaining[step], candidates.remaining[step])
            > thresholds[:, None]
        )
        if np.count_nonzero(is_active) <= _DENSITY_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.nonzero(is_active)
    scores = partial_scores[query_idx, candidate_idx]
    for step in steps:
        scores += np.einsum(
            "dp,dp->p",
            queries.values[step][:, query_idx],
            candidates.values[step][:, candidate_idx],
        )
        is_active = (
            scores
            + queries.remaining[step][query_idx]
            * candidates.remaining[step][candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores
