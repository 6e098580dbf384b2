"""Approximate nearest neighbour search in topic space, at the cost of a few sorts.

Paragraphs are sorted along a randomly shifted Z-order curve, which preserves locality. Range partitioning gives
each task a similarly sized segment of the curve, even when many paragraphs have identical topic shares. Each task
splits its segment at medians into small leaves and runs an exact search within each leaf. Combining several curves
recovers neighbours missed at partition and leaf boundaries.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    flatten,
    posexplode,
    size,
    sort_array,
)

from paraloom.functions.matrices import as_matrix
from paraloom.runtime import core_count, materialize_with_metrics

_BITS_PER_TOPIC = 12
_LEAF_ROWS = 512
_MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000


def _z_order_keys(points: np.ndarray, shift: np.ndarray) -> pa.Array:
    """Build binary sort keys by interleaving the bits of the shifted topic shares, most significant first."""
    cells = ((points + shift) * (1 << _BITS_PER_TOPIC - 1)).astype(np.uint16)
    bit_positions = np.arange(_BITS_PER_TOPIC, dtype=np.uint16)[::-1, None]
    keys = np.packbits(
        (cells[:, None, :] >> bit_positions & 1).reshape(len(points), -1), axis=1
    )
    return pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _split_into_leaves(
    points: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield groups of at most ``leaf_size`` row indices, using median splits along random high-variance directions."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= leaf_size:
            yield indices
            continue
        centred = points[indices] - points[indices].mean(axis=0)
        direction = centred.T @ (centred @ rng.standard_normal(points.shape[1]))
        stack += np.array_split(
            indices[np.argsort(centred @ direction, kind="stable")], 2
        )


def _find_nearest_neighbours(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest neighbours within its leaf, excluding the point itself."""
    nearest = np.empty((len(points), k), dtype=np.int64)
    for indices in _split_into_leaves(points, max(_LEAF_ROWS, 4 * k), rng):
        leaf = points[indices]
        distance_scores = (leaf * leaf).sum(axis=1) - 2 * leaf @ leaf.T
        np.fill_diagonal(distance_scores, np.inf)
        for rank in range(k):
            closest = distance_scores.argmin(axis=1)
            nearest[indices, rank] = indices[closest]
            distance_scores[np.arange(len(indices)), closest] = np.inf
    return nearest


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each has at least ``_MIN_TASK_ROWS`` rows, unless the whole input is smaller."""
    ready, pending = [], []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _MIN_TASK_ROWS:
            if ready:
                yield pa.concat_batches(ready)
            ready, pending = pending, []
    if ready or pending:
        yield pa.concat_batches(ready + pending)


def _search_along_curve(
    points: DataFrame, width: int, k: int, num_partitions: int, seed: int
) -> DataFrame:
    shift = np.random.default_rng(seed).random(width)

    @arrow_udf("binary")
    def encode_z_order(shares: pa.Array) -> pa.Array:
        return _z_order_keys(as_matrix(shares, width), shift)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            shares = as_matrix(batch["shares"], width)
            effective_k = min(k, len(batch) - 1)
            nearest = _find_nearest_neighbours(
                shares, effective_k, np.random.default_rng(seed)
            )
            distances = np.sqrt(
                np.square(shares[:, None, :] - shares[nearest]).sum(axis=2)
            )
            pairs = pa.StructArray.from_arrays(
                [distances.ravel(), batch["label"].take(nearest.ravel())],
                ["distance", "neighbour"],
            )
            candidates = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * effective_k, pairs
            )
            yield pa.record_batch({"label": batch["label"], "found": candidates})

    return (
        points.withColumn("position", encode_z_order("shares"))
        .repartitionByRange(num_partitions, "position", "label")
        .sortWithinPartitions("position", "label")
        .drop("position")
        .mapInArrow(
            search_partition,
            "label string, found array<struct<distance: double, neighbour: string>>",
        )
    )


def find_topic_neighbours(
    mixtures: DataFrame, k: int, num_curves: int = 4
) -> DataFrame:
    """Return ``(label, neighbour_rank, neighbour, distance)`` rows, skipping paragraphs with null or all-zero shares."""
    points, metrics = materialize_with_metrics(
        mixtures.filter(exists("shares", lambda share: share != 0)).select(
            "label", "shares"
        ),
        rows=count("*"),
        width=F.max(size("shares")),
    )
    parallelism = min(
        core_count(mixtures.sparkSession), metrics["rows"] // _MIN_TASK_ROWS
    )
    num_partitions = max(1, parallelism, metrics["rows"] // _MAX_TASK_ROWS)
    candidates = (
        _search_along_curve(points, metrics["width"], k, num_partitions, seed)
        for seed in range(num_curves)
    )
    top_k = F.slice(array_distinct(sort_array(flatten(collect_list("found")))), 1, k)
    return (
        reduce(DataFrame.union, candidates)
        .groupBy("label")
        .agg(top_k.alias("closest"))
        .select("label", posexplode("closest").alias("position", "pair"))
        .select(
            "label",
            (col("position") + 1).alias("neighbour_rank"),
            "pair.neighbour",
            "pair.distance",
        )
    )
