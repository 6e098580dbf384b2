"""Approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from paraloom.plans import estimates
from tests.support.compare import assert_schema, collect_rows


def test_vocabulary_sizes(spark, tables):
    result = estimates.approx_vocabulary_size(spark, tables.folder)
    assert_schema(result, "site string, occurrences bigint, distinct_words bigint")
    site_by_label = dict(tables.rows("paragraph_words", "label", "site"))
    counts = defaultdict(Counter)
    for label, words in tables.archive.items():
        counts[site_by_label[label]].update(words)
        counts["(all)"].update(words)
    expected = [
        (site, words.total(), pytest.approx(len(words), rel=0.05))
        for site, words in sorted(counts.items())
    ]
    assert sorted(collect_rows(result)) == expected


def test_frequent_words(spark, tables):
    result = estimates.approx_frequent_words(spark, tables.folder)
    assert_schema(result, "word string, estimate bigint, total bigint")
    counts = Counter(word for words in tables.archive.values() for word in words)
    rows = collect_rows(result)
    total = counts.total()
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        word for word, _, _ in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total and counts[word] >= total / 2000 >= abs(
            estimate - counts[word]
        )


def test_hit_counts(spark, tables):
    result = estimates.approx_hit_counts(spark, tables.folder)
    assert_schema(result, "request_id bigint, estimate bigint")
    requests = {
        request_id: set(terms or [])
        for request_id, _, terms in tables.rows("search_requests")
    }
    paragraphs = tables.archive.values()
    exact = {
        key: sum(not terms.isdisjoint(words) for words in paragraphs)
        for key, terms in requests.items()
    }
    assert sorted(collect_rows(result)) == [
        (key, pytest.approx(count, rel=0.05)) for key, count in sorted(exact.items())
    ]


def assert_near_neighbours(result, tables) -> None:
    assert_schema(
        result, "label string, neighbour_rank int, neighbour string, distance double"
    )
    shares = {
        label: np.array(row)
        for label, row in tables.rows("topic_mixes")
        if any(row or [])
    }
    points = np.array(list(shares.values()))
    neighbours_by_label = defaultdict(list)
    within_tolerance = []
    for label, *rest in sorted(collect_rows(result)):
        neighbours_by_label[label].append(rest)
    assert neighbours_by_label.keys() == shares.keys()
    k = min(5, len(shares) - 1)
    squared_norms = np.square(points).sum(axis=1)
    for label, rows in neighbours_by_label.items():
        ranks, neighbours, distances = map(list, zip(*rows))
        assert ranks == list(range(1, k + 1)) and len({label, *neighbours}) == k + 1
        assert distances == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(shares[label] - shares[other]) for other in neighbours]
        )
        nearest_indices = np.argpartition(
            squared_norms - points @ (2 * shares[label]), k
        )[: k + 1]
        exact_distances = np.sort(
            np.linalg.norm(points[nearest_indices] - shares[label], axis=1)
        )[1:]
        within_tolerance += list(distances <= 0.01 + 1.25 * exact_distances)
    assert np.mean(within_tolerance) >= 0.9


def test_topic_neighbours(spark, tables):
    assert_near_neighbours(
        estimates.approx_topic_neighbours(spark, tables.folder), tables
    )


@pytest.mark.parametrize("size", [3, 18_000])
def test_topic_neighbours_with_duplicate_vectors(spark, tables_with, size):
    points = np.random.default_rng(1).dirichlet([0.3] * 10, size)
    points[::3] = points[0]
    tables = tables_with(
        topic_mixes=[(f"s/f/{i}", row) for i, row in enumerate(points.tolist(), 1)]
    )
    assert_near_neighbours(
        estimates.approx_topic_neighbours(spark, tables.folder), tables
    )
