"""Spherical k-means (Dhillon and Modha, 2001): hard clustering of paragraphs by TF-IDF cosine similarity.

Assignments are never stored. For each term, the state holds the previous centres followed by the current ones. The
previous centres determine each paragraph's cluster, and the current centres are the means of those clusters.
"""

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from paraloom.functions.matrices import divide_or_zero
from paraloom.models.blocks import Block, l2_normalize_rows
from paraloom.models.shards import init_vectors
from paraloom.models.term_matrix import TermMatrix, build_weighted_matrix
from paraloom.models.term_vectors import TermVectors
from paraloom.operators.features import TermFrequencies
from paraloom.options import EXACT_TFIDF, require

logger = logging.getLogger(__name__)

_COSINE_TOLERANCE = 1e-12


class Clustering(NamedTuple):
    """``members`` has columns ``(label, cluster_no, similarity)``; ``centres`` has ``(word, idf, centres)``.

    Each centre has unit L2 norm.
    """

    members: DataFrame
    centres: DataFrame


def _compute_fingerprints(block: Block) -> np.ndarray:
    """Hash each paragraph's vector. Equal vectors get the same fingerprint, and zero vectors get 0."""
    term_hashes = pd.util.hash_array(
        block.terms.to_numpy(zero_copy_only=False), categorize=False
    )
    row_hashes = np.zeros(len(block.paragraphs), dtype=np.uint64)
    np.add.at(
        row_hashes,
        block.rows,
        term_hashes[block.columns] * np.rint(block.values * 1e6).astype(np.uint64),
    )
    return (row_hashes >> 8).astype(np.int64)


def _assign_clusters(block: Block, cosines: np.ndarray) -> np.ndarray:
    """Assign each paragraph to its nearest centre.

    Paragraphs that share no term with any centre are distributed by hash to avoid skew towards the first cluster.
    """
    nearest = cosines.argmax(axis=1)
    is_unmatched = ~cosines.any(axis=1)
    return (
        np.where(is_unmatched, _compute_fingerprints(block) % cosines.shape[1], nearest)
        if is_unmatched.any()
        else nearest
    )


def _assigned_cosines(cosines: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    return cosines[np.arange(len(cosines)), assignments]


def _normalize_centres(state: TermVectors) -> tuple[TermVectors, np.ndarray]:
    """Return the L2-normalised centres and the indices of the currently empty clusters."""
    norms = np.sqrt(state.total(lambda rows: np.square(rows).sum(axis=0)))
    normalized = state.map(lambda rows: divide_or_zero(rows, norms), state.width)
    return normalized, np.flatnonzero(norms[state.width // 2 :] == 0)


def _seed_empty_clusters(
    matrix: TermMatrix, state: TermVectors, empty_clusters: np.ndarray
) -> TermVectors | None:
    """Seed empty clusters with the distinct vectors farthest from all centres. Return None if there are no candidates."""
    num_clusters = state.width // 2

    def compute_max_similarity(
        block: Block, centres: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "fingerprint": _compute_fingerprints(block),
            "cosine": block.times(centres[:, num_clusters:]).max(axis=1),
        }

    farthest = (
        matrix.per_paragraph(
            state, compute_max_similarity, "fingerprint bigint, cosine double"
        )
        .where((col("fingerprint") != 0) & (col("cosine") < 1 - _COSINE_TOLERANCE))
        .groupBy("fingerprint")
        .agg(F.min("cosine").alias("cosine"))
        .orderBy("cosine", "fingerprint")
        .take(len(empty_clusters))
    )
    if not farthest:
        return None
    seed_fingerprints = np.full(num_clusters, -1)
    seed_fingerprints[empty_clusters[: len(farthest)]] = [
        row.fingerprint for row in farthest
    ]

    def sum_seed_vectors(block: Block, _: np.ndarray) -> np.ndarray:
        return block.transposed_times(
            _compute_fingerprints(block)[:, None] == seed_fingerprints
        )

    def add_seeds(rows: np.ndarray) -> np.ndarray:
        previous, current, seed_vectors = np.hsplit(rows, 3)
        return np.hstack([previous, current + seed_vectors])

    return _normalize_centres(
        matrix.sum_per_term(state, sum_seed_vectors, num_clusters).map(
            add_seeds, 2 * num_clusters
        )
    )[0]


def _update_centres(
    matrix: TermMatrix, state: TermVectors
) -> tuple[TermVectors, float]:
    """Recompute each centre from its members. Return the new state and the fraction of paragraphs reassigned."""
    num_clusters = state.width // 2

    def compute_cluster_stats(block: Block, centres: np.ndarray) -> np.ndarray:
        previous_cosines, current_cosines = np.hsplit(block.times(centres), 2)
        is_reassigned = (
            current_cosines.max(axis=1)
            > _assigned_cosines(
                current_cosines, _assign_clusters(block, previous_cosines)
            )
            + _COSINE_TOLERANCE
        )
        # The squared components of a unit vector sum to 1, so these two columns sum to paragraph counts.
        squares = block.values**2
        count_columns = [
            block.term_sums(squares * is_reassigned[block.rows]),
            block.term_sums(squares),
        ]
        return np.column_stack(
            [
                block.transposed_times(
                    np.eye(num_clusters)[_assign_clusters(block, current_cosines)]
                ),
                *count_columns,
            ]
        )

    aggregated = matrix.sum_per_term(state, compute_cluster_stats, num_clusters + 2)
    num_reassigned, num_paragraphs = aggregated.total(
        lambda rows: rows[:, -2:].sum(axis=0)
    )
    return aggregated.columns(num_clusters, 3 * num_clusters), num_reassigned / max(
        num_paragraphs, 1
    )


def _compute_membership(block: Block, centres: np.ndarray) -> dict[str, np.ndarray]:
    previous_cosines, current_cosines = np.hsplit(block.times(centres), 2)
    assignments = _assign_clusters(block, previous_cosines)
    return {
        "cluster_no": assignments.astype(np.int32),
        "similarity": np.minimum(_assigned_cosines(current_cosines, assignments), 1),
    }


def cluster_by_cosine(
    paragraphs: DataFrame,
    count: int,
    max_reassigned_fraction: float = 0.02,
    max_iterations: int = 100,
) -> Clustering:
    """Run spherical k-means until at most ``max_reassigned_fraction`` of the paragraphs would change cluster."""
    require(
        count >= 1 and max_iterations >= 1, "clusters and iterations must be at least 1"
    )
    frequencies = TermFrequencies.of(paragraphs, EXACT_TFIDF)
    terms = frequencies.terms.frame
    state = init_vectors(
        terms.select("term", array_repeat(lit(0.0), 2 * count).alias("vector")),
        2 * count,
    )
    empty_clusters = np.arange(count)
    with build_weighted_matrix(paragraphs, EXACT_TFIDF, frequencies).map_blocks(
        l2_normalize_rows
    ).laid_out_for(state) as matrix:
        for iteration in range(1, max_iterations + 1):
            seeded_state = (
                _seed_empty_clusters(matrix, state, empty_clusters)
                if len(empty_clusters)
                else None
            )
            updated_state, reassigned_fraction = _update_centres(
                matrix, seeded_state or state
            )
            logger.info(
                "pass %d: %.2f%% of the paragraphs changed their cluster",
                iteration,
                100 * reassigned_fraction,
            )
            if seeded_state is None and reassigned_fraction <= max_reassigned_fraction:
                break
            state, empty_clusters = _normalize_centres(updated_state)
        else:
            raise ArithmeticError(
                f"the clusters have not settled after {max_iterations} passes"
            )

    members = matrix.per_paragraph(
        state, _compute_membership, "cluster_no int, similarity double"
    )
    centres = state.columns(count, 2 * count).to_frame().join(terms, "term")
    return Clustering(
        members.where(col("similarity") > 0),
        centres.select(
            col("term").alias("word"), "idf", col("vector").alias("centres")
        ),
    )
