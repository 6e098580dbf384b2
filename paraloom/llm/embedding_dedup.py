"""Clusters near-duplicate embeddings using locality-sensitive filtering with spherical caps.

A *filter* is a random direction, and a vector matches it if it lies in the spherical cap around that direction.
Similar vectors share many filters, while dissimilar ones share almost none. The directions form random product codes
(Becker et al., "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving", 2016): each
concatenates one codeword from every subspace. All of a vector's matching filters, out of billions, can therefore be
enumerated from a few thousand inner products. Vectors are bucketed by filter, and the candidate pairs in each bucket
are verified by exact cosine similarity.

Identical vectors are deduplicated first, and vectors are shuffled only to buckets with more than one member. Pairs
are never shuffled: each task returns a link count per vector and spanning edges that preserve the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from paraloom.functions.matrices import as_matrix
from paraloom.llm.columnar import (
    group_offsets,
    list_lengths,
    make_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rebatch_by_group,
)
from paraloom.llm.components import (
    EDGE_SCHEMA,
    compute_spanning_edges,
    with_component_leaders,
)
from paraloom.llm.rows import quoted_col
from paraloom.llm.tiles import TILE_KEYS, partition_into_tiles
from paraloom.operators.joins import salted_join
from paraloom.runtime import materialize, require_columns, shuffle_partitions

_MIN_SUBVECTOR_WIDTH = 20
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class SphericalCapFilters:
    """Configuration for ``codes`` independent product codes, each with ``codewords ** sections`` directions.

    The number of directions should not be much smaller than the row count.

    The cap height is set so that a random vector matches ``per_code`` filters of each code on average. If a vector
    would match fewer, its threshold is lowered until it matches that many. With the defaults, the false negative rate
    at a cosine similarity of exactly 0.98 is 1 in 20 per code, or 1 in 160,000 across all four. Lower similarity
    thresholds need more codes.
    """

    codes: int = 4
    sections: int = 3
    codewords: int = 1024
    per_code: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.codes, self.sections) < 1
            or not 1 <= self.per_code <= self.codewords
        ):
            raise ValueError(
                "codes and sections must be positive, and per_code must lie between 1 and codewords"
            )

    def for_width(self, width: int) -> list[ProductCode]:
        return [ProductCode(self, width, code_idx) for code_idx in range(self.codes)]


class ProductCode:
    """A random product code for vectors of a given width. Its filter ids are prefixed with the code's ``number``."""

    def __init__(self, filters: SphericalCapFilters, width: int, number: int):
        rng = np.random.default_rng([filters.seed, width, number])
        subvector_width = max(_MIN_SUBVECTOR_WIDTH, math.ceil(width / filters.sections))
        # A random isometry spreads any vector, even a sparse or low-dimensional one, evenly across the subspaces.
        isometry, _ = np.linalg.qr(
            rng.standard_normal((filters.sections * subvector_width, width))
        )
        codewords = rng.standard_normal(
            (filters.sections, subvector_width, filters.codewords)
        )
        self.filters, self.number = filters, number
        self.to_sections = isometry.reshape(
            filters.sections, subvector_width, width
        ).transpose(0, 2, 1)
        self.codewords = (
            codewords
            / np.linalg.norm(codewords, axis=1, keepdims=True)
            / math.sqrt(filters.sections)
        )
        self.cap_height = _cap_height(
            len(isometry), filters.per_code / filters.codewords**filters.sections
        )

    def list_decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all filter matches in ``unit_vectors``, ordered by row."""
        scores = unit_vectors @ self.to_sections @ self.codewords
        max_scores = scores.max(axis=2, keepdims=True)
        thresholds = (
            np.minimum(
                self.cap_height, _top_k_sums(scores, self.filters.per_code).min(axis=1)
            )
            - 1e-12
        )
        # A filter matches if the gaps between its codeword scores and the subspace maxima sum to at most this.
        max_gap = max_scores.sum(axis=0).ravel() - thresholds
        rows = np.arange(len(unit_vectors))
        filter_ids = np.full(len(unit_vectors), self.number)
        slack = max_gap
        for gaps in max_scores - scores:
            candidate_rows, candidates = np.nonzero(gaps <= max_gap[:, None])
            counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            prefix = lengths_to_segment_ids(counts[rows])
            codeword = candidates[
                concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            slack = slack[prefix] - gaps[rows[prefix], codeword]
            is_feasible = slack >= 0
            rows = rows[prefix[is_feasible]]
            slack = slack[is_feasible]
            filter_ids = (
                filter_ids[prefix[is_feasible]] * self.filters.codewords
                + codeword[is_feasible]
            )
        return rows, filter_ids


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height (cosine threshold) of the cap covering ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20001)
    area_above = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return heights[np.searchsorted(area_above, area_fraction * area_above[-1])]


def _top_k_sums(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's ``k`` largest sums formed by taking one score from every subspace."""
    sums = np.zeros((scores.shape[1], 1))
    for top_scores in np.partition(scores, -k, axis=2)[:, :, -k:]:
        sums = np.partition(
            (sums[:, :, None] + top_scores[:, None, :]).reshape(len(sums), -1), -k
        )[:, -k:]
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    scaled = np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.sqrt(np.einsum("vd,vd->v", scaled, scaled))[:, None]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    filters: SphericalCapFilters = SphericalCapFilters(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    stripe_rows: int = 768,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row with its id, ``n_links``, ``component_id`` (the component's smallest id) and ``kept``.

    Two rows are linked if they share a filter and their cosine similarity, in double precision, is at least
    ``min_cosine``. Their vectors must have the same dimension and, if ``group_column`` is set, the same non-null group.
    Vectors that are null, empty or all zero, or that contain a null or non-finite element, are never linked.

    Rows are not deduplicated by id: duplicate rows link to each other, and all are ``kept`` if their id equals
    ``component_id``. ``component_id`` is null only if every member's id is null. Other columns are ignored.
    ``stripe_rows`` limits how many vectors a task compares at once and does not affect the result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    require_columns(
        embeddings,
        [id_column, vector_column, *filter(None, [group_column])],
        "embeddings",
    )
    is_float32 = (
        embeddings.schema[vector_column].dataType.simpleString() == "array<float>"
    )
    vectors = embeddings.select(
        quoted_col(id_column).alias("id"),
        (quoted_col(group_column).cast("string") if group_column else lit("")).alias(
            "group"
        ),
        quoted_col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("group").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    ).eqNullSafe(True)
    digest = struct(
        *(xxhash64(lit(seed), "group", "vector") for seed in range(2))
    ).alias("digest")

    # Repartition explicitly because decoding is CPU-intensive relative to the size of the data.
    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy("group", "vector")
        .agg(count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.select("*", digest)
        .repartition(shuffle_partitions(embeddings.sparkSession), "digest")
        .withColumns(
            {"node": monotonically_increasing_id(), "buckets": _assign_buckets(filters)}
        )
    )
    edges = materialize(_verify_candidate_pairs(nodes, min_cosine, stripe_rows))

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    link_counts = nodes.join(degrees, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    members = salted_join(
        vectors.filter(is_valid).select(struct("id").alias("key"), digest),
        link_counts,
        ["digest"],
    )
    components = with_component_leaders(
        members.drop("digest"), edges.select("node", "parent")
    )
    return (
        components.select("key.id", "n_links", col("leader.id").alias("component_id"))
        .union(vectors.filter(~is_valid).select("id", lit(0), "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
        .withColumnRenamed("id", id_column)
    )


def _assign_buckets(filters: SphericalCapFilters) -> Column:
    """Return an array column with one bucket key per matching filter, scoped by group and vector width."""

    def compute_filter_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_codes = cache(filters.for_width)
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                vectors = batch.slice(start, _VECTOR_BATCH_SIZE)
                widths, decoded = list_lengths(vectors), []
                for width in np.unique(widths).tolist():
                    indices = np.flatnonzero(widths == width)
                    unit_vectors = _l2_normalize(
                        as_matrix(vectors.take(indices), width)
                    )
                    matches = (
                        code.list_decode(unit_vectors) for code in get_codes(width)
                    )
                    decoded += [
                        np.stack([indices[rows], filter_ids])
                        for rows, filter_ids in matches
                    ]
                rows, filter_ids = np.hstack(decoded)
                yield make_list_array(
                    filter_ids[np.argsort(rows, kind="stable")],
                    lengths_to_offsets(np.bincount(rows)),
                )

    filter_ids = arrow_udf(compute_filter_ids, "array<bigint>")("vector")
    return transform(
        filter_ids, lambda number: xxhash64(number, size("vector"), "group")
    )


def _verify_candidate_pairs(
    nodes: DataFrame, min_cosine: float, stripe_rows: int
) -> DataFrame:
    """Verify the candidate pairs in each bucket by exact cosine similarity.

    Each output row has a ``node``, a ``parent`` in the same component, and a partial count of the node's ``links`` to
    rows with a different vector.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .filter(col("bucket_size") > 1)
    )
    shared_buckets = salted_join(node_buckets, bucket_sizes, ["bucket"]).groupBy("node")
    shared_buckets = shared_buckets.agg(
        collect_list(struct("bucket", "bucket_size")).alias("shared")
    )
    members = (
        nodes.join(shared_buckets, "node")
        .select(
            "node",
            "group",
            "vector",
            "copies",
            col("shared.bucket").alias("earlier"),
            inline("shared"),
        )
        .withColumns(
            {
                "earlier": F.filter("earlier", lambda other: other < col("bucket")),
                "width": size("vector"),
            }
        )
    )
    tiles = partition_into_tiles(members, stripe_rows, "group", "width")
    return tiles.mapInArrow(
        partial(_verify_tiles, min_cosine=min_cosine), f"{EDGE_SCHEMA}, links bigint"
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    keys = [*TILE_KEYS, "group", "width"]
    for tiles in rebatch_by_group(batches, keys):
        nodes, copies, stripes = (
            tiles[name].to_numpy() for name in ("node", "copies", "stripe")
        )
        is_cross_stripe = (
            tiles["low_stripe"].to_numpy() != tiles["high_stripe"].to_numpy()
        )
        values = tiles["vector"].flatten().to_numpy()
        value_offsets = lengths_to_offsets(list_lengths(tiles["vector"]))
        prior_buckets = tiles["earlier"].flatten().to_numpy()
        prior_offsets = lengths_to_offsets(list_lengths(tiles["earlier"]))
        link_counts = np.zeros(len(tiles), np.int64)
        parents = nodes.copy()
        for start, stop in pairwise(group_offsets(tiles, keys).tolist()):
            unit_vectors = _l2_normalize(
                values[value_offsets[start] : value_offsets[stop]].reshape(
                    stop - start, -1
                )
            )
            adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
            if is_cross_stripe[start]:
                adjacency &= stripes[start:stop, None] != stripes[start:stop]
            if adjacency.any():
                # Count each pair only in its first shared bucket to avoid double counting.
                adjacency &= ~_pairwise_overlap(
                    prior_buckets, prior_offsets[start : stop + 1]
                )
            if adjacency.any():
                link_counts[start:stop] = (adjacency | adjacency.T) @ copies[start:stop]
                children, roots = compute_spanning_edges(*np.nonzero(adjacency))
                parents[start + children] = nodes[start + roots]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)


def _pairwise_overlap(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which lists in ``values``, delimited by ``offsets``, share an element."""
    _, inverse, counts = np.unique(
        values[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    incidence = np.zeros((len(offsets) - 1, np.count_nonzero(is_shared)), np.float32)
    incidence[
        lengths_to_segment_ids(np.diff(offsets))[is_shared[inverse]],
        lengths_to_offsets(is_shared)[inverse[is_shared[inverse]]],
    ] = 1
    return incidence @ incidence.T > 0
