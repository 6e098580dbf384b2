"""Latent semantic analysis: the leading singular vectors of the row-normalised TF-IDF matrix A.

Uses subspace iteration on A^T A with Rayleigh-Ritz steps (Saad, "Numerical Methods for Large Eigenvalue Problems").
Each iteration is one pass over the paragraphs, and only subspace-sized matrices are decomposed.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paraloom.models.blocks import Block, l2_normalize_rows
from paraloom.models.shards import init_random_vectors
from paraloom.models.term_matrix import build_weighted_matrix
from paraloom.models.term_vectors import TermVectors
from paraloom.operators.features import TermFrequencies
from paraloom.options import EXACT_TFIDF, require

logger = logging.getLogger(__name__)

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_EIGENVALUE_TOLERANCE = 1e-11
# Extra subspace dimensions, which speed up convergence when singular values are close together.
_NUM_OVERSAMPLES = 22


class PrincipalAxes(NamedTuple):
    """``loadings`` has columns ``(word, loadings)``, ``coordinates`` has ``(label, coordinates)``; signs are arbitrary."""

    singular_values: list[float]
    row_count: int
    loadings: DataFrame
    coordinates: DataFrame


class _EigenEstimate(NamedTuple):
    eigenvalues: np.ndarray
    rotation: np.ndarray
    relative_errors: np.ndarray


def _significant_eigenpairs(
    symmetric_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the noise threshold in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    significant = np.flatnonzero(
        eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvalues[significant], eigenvectors[:, significant]


def _rayleigh_ritz(gram_matrix: np.ndarray) -> _EigenEstimate:
    """Estimate eigenpairs within the span of a basis V, given the Gram matrix of [V, A^T A V]."""
    (basis_gram, cross_gram), (_, image_gram) = (
        np.hsplit(half, 2) for half in np.vsplit(gram_matrix, 2)
    )
    basis_eigenvalues, basis_eigenvectors = _significant_eigenpairs(basis_gram)
    whitening = basis_eigenvectors / np.sqrt(basis_eigenvalues)
    eigenvalues, eigenvectors = _significant_eigenpairs(
        whitening.T @ cross_gram @ whitening
    )
    rotation = whitening @ eigenvectors
    squared_residuals = (
        np.einsum("ia,ij,ja->a", rotation, image_gram, rotation) / eigenvalues**2 - 1
    )
    return _EigenEstimate(eigenvalues, rotation, np.sqrt(np.abs(squared_residuals)))


def _gram_product(block: Block, basis: np.ndarray) -> np.ndarray:
    """Compute the block's contribution to A^T A V and to A's squared Frobenius norm (its non-zero row count)."""
    return np.column_stack(
        [block.transposed_times(block.times(basis)), block.term_sums(block.values**2)]
    )


def _linear_combination(vectors: TermVectors, *coefficients: np.ndarray) -> TermVectors:
    """Multiply the leading columns of ``vectors`` by the vertically stacked ``coefficients``."""
    stacked = np.vstack(coefficients)
    return vectors.map(lambda rows: rows[:, : len(stacked)] @ stacked, stacked.shape[1])


def compute_principal_axes(
    paragraphs: DataFrame,
    count: int,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> PrincipalAxes:
    """Compute up to ``count`` leading axes. Singular values are accurate to about ``tolerance`` squared."""
    require(
        count >= 1 and max_iterations >= 1, "axes and iterations must be at least 1"
    )
    frequencies = TermFrequencies.of(paragraphs, EXACT_TFIDF)
    subspace_dim = count + _NUM_OVERSAMPLES
    basis = init_random_vectors(frequencies.terms.frame, range(subspace_dim)).map(
        lambda uniform: uniform - 0.5, subspace_dim
    )
    with build_weighted_matrix(paragraphs, EXACT_TFIDF, frequencies).map_blocks(
        l2_normalize_rows
    ).laid_out_for(basis) as matrix:
        for iteration in range(1, max_iterations + 1):
            basis_and_image = matrix.sum_per_term(basis, _gram_product, basis.width + 1)
            eigenvalues, rotation, residuals = _rayleigh_ritz(
                basis_and_image.total(lambda rows: rows[:, :-1].T @ rows[:, :-1])
            )
            logger.info(
                "pass %d: largest relative residual %.2g",
                iteration,
                residuals[:count].max(initial=0),
            )
            if (residuals[:count] < tolerance).all():
                break
            # Centring the unwanted eigenvalues on zero damps them faster than unshifted power iteration.
            shift = eigenvalues[-1] / 2 if len(eigenvalues) == subspace_dim else 0
            scaled_rotation = rotation / (eigenvalues - shift)
            basis = _linear_combination(
                basis_and_image, -shift * scaled_rotation, scaled_rotation
            )
        else:
            raise ArithmeticError(
                f"the axes have not converged after {max_iterations} passes"
            )

    num_axes = min(count, len(eigenvalues))
    axes = _linear_combination(
        basis_and_image, np.pad(rotation[:, :num_axes], [(0, 0), (0, count - num_axes)])
    )
    projections = matrix.per_paragraph(
        axes,
        lambda block, loadings: {
            "squared_length": block.row_sums(block.values**2),
            "along": block.times(loadings),
        },
        "squared_length double, along array<double>",
    )
    return PrincipalAxes(
        np.sqrt(eigenvalues[:num_axes]).tolist(),
        int(np.rint(basis_and_image.column_sums()[-1])),
        axes.to_frame().select(
            col("term").alias("word"), F.slice("vector", 1, num_axes).alias("loadings")
        ),
        projections.filter(col("squared_length") > 0).select(
            "label", F.slice("along", 1, num_axes).alias("coordinates")
        ),
    )
