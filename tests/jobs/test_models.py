"""Inference and evaluation with the stored model match a per-paragraph reference implementation."""

from collections import defaultdict
from functools import cache

import numpy as np

from paraloom.plans import models
from tests.support.compare import (
    assert_schema,
    assert_same_rows,
    collect_rows,
    read_output_json,
    read_output_lines,
)
from tests.support.plain_models import (
    Lda,
    Vectors,
    dirichlet_divergence,
    hashed,
    tfidf,
    topics_above_threshold,
)


@cache
def infer_expected_shares(tables) -> tuple[Lda, Vectors, dict[str, list[float]]]:
    model = Lda(dict(tables.rows("topic_model")))
    vectors = tfidf(hashed(tables.archive))
    return (
        model,
        vectors,
        {label: model.shares(vector) for label, vector in vectors.items()},
    )


def test_inferred_topics(spark, tables):
    result = models.model_infer_topics(spark, tables.folder)
    assert_schema(result, "label string, shares array<double>, topics array<int>")
    rows, (model, vectors, shares) = collect_rows(result), infer_expected_shares(tables)
    assert_same_rows([row[:2] for row in rows], shares.items(), tolerance=1e-6)
    assert all(
        topics == topics_above_threshold(row_shares) for _, row_shares, topics in rows
    )
    assert all(
        row[1:] == ([0.1] * 10, [])
        for row in rows
        if not model.known(vectors[row[0]])[1].any()
    )


def test_evaluation(spark, tables):
    result = models.model_evaluate(spark, tables.folder)
    assert_schema(
        result,
        "paragraphs bigint, mass double, corpus_bound double, log_likelihood double, log_perplexity double",
    )
    model, vectors, _ = infer_expected_shares(tables)
    mass = sum(model.known(vector)[1].sum() for vector in vectors.values())
    bound = sum(map(model.bound, vectors.values()))
    log_likelihood = bound - sum(
        dirichlet_divergence(topic, 1.1) for topic in model.weights.T
    )
    assert_same_rows(
        result,
        [(len(vectors), mass, bound, log_likelihood, -log_likelihood / mass)],
        tolerance=1e-8,
    )


def test_fit_by_site(spark, tables):
    result = models.model_fit_by_site(spark, tables.folder)
    assert_schema(
        result,
        "site string, paragraphs bigint, mass double, log_likelihood double, log_perplexity double",
    )
    (model, vectors, shares), site_by_label = infer_expected_shares(tables), dict(
        tables.rows("paragraph_words", "label", "site")
    )
    sums = defaultdict(lambda: np.zeros(3))
    for label, vector in vectors.items():
        indices, values = model.known(vector)
        for site in (site_by_label[label], "(all)"):
            sums[site] += [
                1,
                values.sum(),
                values @ np.log(model.probabilities[indices] @ shares[label]),
            ]
    expected = [
        (site, int(n), mass, loglik, -loglik / mass if mass else None)
        for site, (n, mass, loglik) in sums.items()
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


def test_migration(spark, tables):
    result = models.model_topic_migration(spark, tables.folder)
    assert_schema(result, "old_topic int, new_topic int, mass double, fraction double")
    *_, new = infer_expected_shares(tables)
    masses = sum(
        np.outer(old, new[label])
        for label, old in tables.rows("topic_mixes")
        if old and label in new
    )
    totals = masses.sum(axis=1)
    expected = [
        (i, j, mass, mass / totals[i] if totals[i] else None)
        for (i, j), mass in np.ndenumerate(masses)
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


def test_topic_words_are_written_by_topic_as_json_or_text(spark, tables_with, tmp_path):
    tables = tables_with(
        paragraph_words=[("a/f/1", "a", None, ["a", "ab"])],
        topic_model=[(227410, [2.0, 1.0]), (202107, [1.0, 3.0]), (5, [9.0, 9.0])],
    )
    first = {"word": "a", "bucket": 227410}
    second = {"word": "ab", "bucket": 202107}
    models.model_topic_words(spark, tables.folder, str(tmp_path))
    assert read_output_json(tmp_path / "topic-word") == [
        (0, [first, second]),
        (1, [second, first]),
    ]
    models.model_topic_words(spark, tables.folder, str(tmp_path), as_text=True)
    assert read_output_lines(tmp_path / "topic-word") == [
        "0\ta:227410\tab:202107",
        "1\tab:202107\ta:227410",
    ]


def test_explanation_assigns_each_word_to_its_most_probable_topic(spark, tables):
    result = models.explain_paragraph_topics(spark, tables.folder)
    assert_schema(
        result,
        "label string, word string, weight double, topic int, probability double",
    )
    rows = collect_rows(result)
    model = Lda(dict(tables.rows("topic_model")))
    buckets = hashed(tables.archive)
    word_posteriors, expected = {}, []
    for label, vector in tfidf(buckets).items():
        term_posteriors = model.parts(vector)
        for word, term in dict(zip(tables.archive[label], buckets[label])).items():
            word_posteriors[label, word] = term_posteriors.get(term)
            weight = (
                vector[term]
                * tables.archive[label].count(word)
                / buckets[label].count(term)
            )
            expected.append(
                (
                    label,
                    word,
                    weight,
                    term_posteriors[term].max() if term in term_posteriors else None,
                )
            )
    assert_same_rows([(*row[:3], row[4]) for row in rows], expected, tolerance=1e-5)
    assigned = [
        (*row[:3], None if row[3] is None else word_posteriors[row[:2]][row[3]])
        for row in rows
    ]
    assert_same_rows(assigned, expected, tolerance=1e-5)
