import numpy as np
import pytest

from paraloom.llm import queries
from paraloom.llm.embedding_dedup import (
    SphericalCapFilters,
    find_near_duplicate_vectors,
)
from tests.llm.plain import min_reachable_ids, stored, table, with_clashing_columns
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    unit_vectors = normalize_vectors(np.array(vectors, float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = min_reachable_ids(ids, adjacency)
    return [
        (vec_id, int(degree) - 1, root, vec_id == root)
        for vec_id, degree, root in zip(ids, adjacency.sum(axis=1), roots)
    ]


@pytest.mark.parametrize("stripe_rows", [8, 768])
def test_matches_brute_force(spark, stripe_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 32))[[*range(40), *[0] * 60, *range(20)]]
    vectors = (
        centres + rng.normal(size=centres.shape) * rng.uniform(0.02, 0.2, (120, 1))
    ).tolist()
    rows = [(500 - n, vector, int(n % 5 == 4)) for n, vector in enumerate(vectors)]
    rows += [rows[0], rows[0], (600, vectors[0], 0), (500, vectors[30], 0)]
    rows += [(None, vectors[1], 0), (None, vectors[2], 7)]
    singletons = [
        (700, None, 0),
        (701, vectors[0], None),
        (702, vectors[0], None),
        (703, [], 0),
        (704, vectors[0][:-1], 0),
    ]
    singletons += [
        (710 + n, [[0.0, None, np.nan, np.inf][n // 2], 0.0], 0) for n in range(8)
    ]
    extreme_norm_rows = [(800, [1e300, 2e300], 0), (801, [1e-300, 2e-300], 0)]

    embeddings_df = with_clashing_columns(
        table(spark, rows + singletons + extreme_norm_rows, VECTORS_SCHEMA)
    )
    expected = brute_force_dedup(rows) + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in singletons
    ]
    result_df = find_near_duplicate_vectors(
        embeddings_df, group_column="label", stripe_rows=stripe_rows
    )
    assert_same_rows(result_df, [*expected, (800, 1, 800, True), (801, 1, 800, False)])


def test_list_decode_returns_exactly_the_filters_above_cap_height():
    code = SphericalCapFilters(sections=3, codewords=16, per_code=6).for_width(10)[0]
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(50, 10)))
    first, second, third = vectors @ code.to_sections @ code.codewords
    scores = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    ).reshape(50, -1)
    thresholds = np.minimum(code.cap_height, np.sort(scores)[:, -6])
    assert np.array_equal(
        code.list_decode(vectors), np.nonzero(scores >= thresholds[:, None])
    )


@pytest.mark.parametrize("width", [8, 64, 384])
def test_filter_recall_at_similarity_threshold(width):
    rng = np.random.default_rng(2)
    codes = SphericalCapFilters().for_width(width)
    n_pairs = 3000
    left = normalize_vectors(rng.normal(size=(n_pairs, width)))
    noise = rng.normal(size=(n_pairs, width))
    right = 0.98 * left + np.sqrt(1 - 0.98**2) * normalize_vectors(
        noise - left * (left * noise).sum(axis=1, keepdims=True)
    )
    collisions = (
        set(zip(*code.list_decode(left))) & set(zip(*code.list_decode(right)))
        for code in codes
    )
    assert (
        len({pair_index for pair_index, _ in set.union(*collisions)}) >= 0.999 * n_pairs
    )


def test_job_matches_reference_on_corpus(spark, corpus_dir):
    result_df = queries.embedding_dedup(spark, corpus_dir)
    assert_schema(
        result_df, "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    assert_same_rows(
        result_df,
        brute_force_dedup(
            stored(corpus_dir, "embeddings", "vec_id", "embedding", "label")
        ),
    )


def test_empty_input(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)))
        == []
    )
