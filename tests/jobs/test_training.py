"""Trained models are checked against exact results where these are defined, and by topic quality otherwise."""

import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, pmod

from paraloom.models.axes import compute_principal_axes
from paraloom.models.clusters import cluster_by_cosine
from paraloom.models.topic_model import TopicModel
from paraloom.models.training import train_topic_model
from paraloom.options import COUNT_TRAINING, EXACT_TFIDF, WORD_COUNTS
from paraloom.plans import training
from paraloom.sources.tables import read_paragraphs
from tests.support import plain_models
from tests.support.compare import (
    assert_schema,
    assert_same_rows,
    collect_rows,
    read_output_lines,
)
from tests.support.plain_models import Lda, hashed, tfidf, topics_above_threshold


def read_saved_rows(path, *columns: str) -> list[tuple]:
    return collect_rows(pq.read_table(path, columns=list(columns)))


def assert_valid_topic_distributions(
    probabilities: dict, paragraphs: dict[str, list]
) -> None:
    assert probabilities.keys() == {
        term for terms in paragraphs.values() for term in terms
    }
    matrix = np.array(list(probabilities.values()))
    assert (matrix > 0).all() and matrix.sum(axis=0) == pytest.approx([1] * 10)


def assert_topics_coherent(probabilities: dict, paragraphs: dict[str, list]) -> None:
    assert plain_models.perplexity_ratio(tfidf(paragraphs), probabilities) <= 0.6
    assert (
        plain_models.coherence_ratio(paragraphs, plain_models.top_terms(probabilities))
        >= 1.3
    )


def test_em_saves_model_and_fit_metrics(spark, tables, tmp_path):
    result = training.train_topics_em(spark, tables.folder, str(tmp_path))
    assert_schema(result, "bucket bigint, probabilities array<double>")
    assert_valid_topic_distributions(dict(collect_rows(result)), hashed(tables.archive))
    assert TopicModel.load(spark, str(tmp_path / "lda-model")).topic_count == 10
    with pytest.raises(ValueError, match="was made for"):
        TopicModel.load(spark, str(tmp_path / "lda-model"), EXACT_TFIDF)
    metrics = json.loads(*read_output_lines(tmp_path / "model-fit"))
    assert math.isfinite(metrics["log_likelihood"]) and math.isfinite(
        metrics["log_perplexity"]
    )


def test_em_recovers_topics(spark, themed_tables):
    probabilities = dict(
        collect_rows(training.train_topics_em(spark, themed_tables.folder))
    )
    assert_topics_coherent(probabilities, hashed(themed_tables.archive))


def test_em_preserves_term_mass_across_arrow_batches(
    spark, themed_tables, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    probabilities = dict(
        collect_rows(
            training.train_topics_em(spark, themed_tables.folder, str(tmp_path))
        )
    )
    assert_topics_coherent(probabilities, hashed(themed_tables.archive))
    masses = Counter()
    for vector in tfidf(hashed(themed_tables.archive)).values():
        masses.update(vector)
    weights = read_saved_rows(tmp_path / "lda-model", "bucket_no", "weights")
    assert_same_rows(
        [(term, sum(weight - 0.1 for weight in row)) for term, row in weights],
        masses.items(),
    )


def test_training_on_large_corpus_preserves_mass_and_separates_topics(spark):
    true_topic = col("id") % 2
    num_paragraphs = 170_000
    words = array(
        *(
            concat_ws("-", true_topic, pmod(F.hash("id", lit(position)), 20))
            for position in range(6)
        )
    )
    paragraphs = spark.range(num_paragraphs).select(
        col("id").cast("string").alias("label"), words.alias("words")
    )
    options = replace(COUNT_TRAINING, topic_count=2, max_iterations=15, tolerance=0)
    weights = dict(
        collect_rows(train_topic_model(paragraphs, WORD_COUNTS, options).table)
    )
    assert sum(sum(row) - 0.2 for row in weights.values()) == pytest.approx(
        6 * num_paragraphs
    )
    assert {(word[0], np.argmax(row)) for word, row in weights.items()} in (
        {("0", 0), ("1", 1)},
        {("0", 1), ("1", 0)},
    )


@pytest.mark.parametrize("fit", [cluster_by_cosine, compute_principal_axes])
def test_fit_raises_if_not_converged(spark, themed_tables, fit):
    with pytest.raises(ArithmeticError, match="after 1 passes"):
        fit(read_paragraphs(spark, themed_tables.folder), 3, max_iterations=1)


def test_online_training_saves_vocabulary(spark, tables, tmp_path):
    result = training.train_topics_online(spark, tables.folder, str(tmp_path))
    assert_schema(result, "word string, probabilities array<double>")
    probabilities = dict(collect_rows(result))
    assert_valid_topic_distributions(probabilities, tables.archive)
    assert_same_rows(
        read_saved_rows(tmp_path / "lda-model", "word_id", "word"),
        enumerate(sorted(probabilities)),
    )


def test_online_training_recovers_topics(spark, themed_tables):
    assert_topics_coherent(
        dict(collect_rows(training.train_topics_online(spark, themed_tables.folder))),
        themed_tables.archive,
    )


def test_scoring_uses_saved_model_and_training_set_idf(spark, tables, tmp_path):
    result = training.train_save_load_score(spark, tables.folder, str(tmp_path))
    assert_schema(
        result,
        "label string, trained_on boolean, shares array<double>, topics array<int>",
    )
    rows = collect_rows(result)
    train_set = hashed(tables.older_archive)
    model = Lda(dict(read_saved_rows(tmp_path / "lda-model", "bucket_no", "weights")))
    assert model.row_of.keys() == {
        term for terms in train_set.values() for term in terms
    }
    vectors = tfidf(hashed(tables.archive), frozen_at=train_set)
    expected = [
        (label, label in train_set, model.shares(vector))
        for label, vector in vectors.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected, tolerance=1e-6)
    assert all(topics == topics_above_threshold(shares) for *_, shares, topics in rows)


def test_held_out_paragraphs_with_same_topic_share_more_words(spark, themed_tables):
    rows = collect_rows(training.train_save_load_score(spark, themed_tables.folder))
    held_out = [
        (set(themed_tables.archive[label]), topics[0])
        for label, trained_on, _, topics in rows
        if topics and not trained_on
    ]
    overlaps = {True: [], False: []}
    for i, (words, topic) in enumerate(held_out):
        for other_words, other_topic in held_out[:i]:
            overlaps[topic == other_topic].append(len(words & other_words))
    assert np.mean(overlaps[True]) > np.mean(overlaps[False])


def test_refinement_matches_five_reference_iterations(spark, tables, tmp_path):
    result = training.refine_stored_model(spark, tables.folder, str(tmp_path))
    assert_schema(result, "bucket bigint, weights array<double>")
    vectors = tfidf(hashed(tables.archive))
    weights = {
        term: [1.0] * 10 for vector in vectors.values() for term in vector
    } | dict(tables.rows("topic_model"))
    for _ in range(5):
        weights = Lda(weights).refined(vectors)
    assert_same_rows(result, weights.items(), tolerance=1e-5)
    assert_same_rows(
        read_saved_rows(tmp_path / "refined-model", "bucket_no", "weights"),
        weights.items(),
        tolerance=1e-5,
    )


def test_refinement_resumes_from_last_completed_iteration(spark, odd_tables, tmp_path):
    expected = collect_rows(
        training.refine_stored_model(spark, odd_tables.folder, passes=3)
    )
    training.refine_stored_model(spark, odd_tables.folder, str(tmp_path), passes=2)
    checkpoint_files = set((tmp_path / "refinement").rglob("part-*"))
    assert_same_rows(
        training.refine_stored_model(spark, odd_tables.folder, str(tmp_path), passes=3),
        expected,
    )
    assert checkpoint_files < set((tmp_path / "refinement").rglob("part-*"))
    assert len(list((tmp_path / "refinement").rglob("_SUCCESS"))) == 3


def test_refinement_ignores_checkpoint_when_word_counts_change(
    spark, tables_with, tmp_path
):
    before, after = (
        tables_with(
            paragraph_words=[
                ("s/f/1", "s", None, ["a"] * repeats),
                ("s/f/2", "s", None, ["b"]),
            ]
        )
        for repeats in (1, 50)
    )
    training.refine_stored_model(spark, before.folder, str(tmp_path), passes=1)
    weights = dict(
        collect_rows(
            training.refine_stored_model(spark, after.folder, str(tmp_path), passes=1)
        )
    )
    assert sum(weights[plain_models.hash_bucket("a")]) == pytest.approx(
        11 + 50 * math.log(3 / 2)
    )


def test_topic_count_is_selected_by_held_out_perplexity(spark, tables, tmp_path):
    result = training.choose_topic_count(spark, tables.folder, str(tmp_path))
    assert_schema(
        result,
        "topic_count int, train_paragraphs bigint, test_paragraphs bigint, scored_words bigint, baseline double,"
        " perplexity double, chosen boolean",
    )
    train_set = tables.older_archive
    counts = Counter(word for words in train_set.values() for word in words)
    test_set = [
        words for label, words in tables.archive.items() if label not in train_set
    ]
    log_probs = [
        math.log(counts[word] / counts.total())
        for words in test_set
        for word in words[1::2]
        if word in counts
    ]
    rows = collect_rows(result)
    expected_stats = (
        len(train_set),
        len(test_set),
        len(log_probs),
        math.exp(-np.mean(log_probs)),
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(topic_count, *expected_stats) for topic_count in (5, 10, 20)],
    )
    best = min(rows, key=lambda row: (row[5], row[0]))
    assert [row for row in rows if row[6]] == [best]
    model = TopicModel.load(spark, str(tmp_path / "lda-model"), WORD_COUNTS)
    assert (model.topic_count, model.table.count()) == (best[0], len(counts))


def test_selected_topic_count_beats_unigram_baseline(spark, themed_tables):
    chosen = (
        training.choose_topic_count(spark, themed_tables.folder)
        .filter("chosen")
        .first()
    )
    assert chosen.perplexity < chosen.baseline


def test_well_separated_topics_are_stable_across_random_initializations(
    spark, themed_tables
):
    rows = training.topic_stability(spark, themed_tables.folder).collect()
    assert sorted(row.topic for row in rows) == list(range(10))
    assert all(
        0 <= row.min_similarity <= row.mean_similarity < 1 and len(row.top_words) == 10
        for row in rows
    )
    assert all(row.stable == (row.min_similarity >= 0.8) for row in rows)
    assert any(row.stable for row in rows)


def test_cluster_assignments_are_consistent_with_centroids(spark, tables, tmp_path):
    result = training.cluster_paragraphs(spark, tables.folder, str(tmp_path))
    assert_schema(result, "label string, cluster_no int, similarity double")
    (labels, words, matrix), rows = plain_models.normalized_tfidf_matrix(
        tables.archive
    ), collect_rows(result)
    cluster_by_label = {label: cluster for label, cluster, _ in rows}
    clusters = np.array([cluster_by_label[label] for label in labels])
    assert set(clusters) == set(range(10))
    centroids = np.array(
        [matrix[clusters == cluster].mean(axis=0) for cluster in range(10)]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    similarities = matrix @ centroids.T
    assigned_similarities = similarities[np.arange(len(labels)), clusters]
    assert_same_rows(
        rows, zip(labels, clusters.tolist(), assigned_similarities.tolist())
    )
    assert np.mean(assigned_similarities >= similarities.max(axis=1) - 1e-12) >= 0.95
    bags_of_words = [tuple(sorted(tables.archive[label])) for label in labels]
    assert len(set(zip(bags_of_words, clusters))) == len(set(bags_of_words))
    assert_same_rows(
        read_saved_rows(tmp_path / "cluster-centres", "word", "centres"),
        zip(words, centroids.T.tolist()),
    )


def test_latent_semantic_axes_match_dense_decomposition(spark, tables, tmp_path):
    result = training.latent_semantic_axes(spark, tables.folder, str(tmp_path))
    assert_schema(result, "axis_no int, singular_value double, explained double")
    labels, words, matrix = plain_models.normalized_tfidf_matrix(tables.archive)
    singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:10]).tolist()
    assert_same_rows(
        result,
        [
            (i, value, value**2 / len(labels))
            for i, value in enumerate(singular_values, 1)
        ],
        1e-5,
    )
    loadings_by_word = dict(
        read_saved_rows(tmp_path / "word-loadings", "word", "loadings")
    )
    loadings = np.array([loadings_by_word[word] for word in words])
    assert loadings.T @ loadings == pytest.approx(np.eye(10), abs=1e-8)
    coordinates = read_saved_rows(
        tmp_path / "paragraph-coordinates", "label", "coordinates"
    )
    assert_same_rows(coordinates, zip(labels, (matrix @ loadings).tolist()))


def test_cluster_and_axis_counts_are_capped_by_distinct_paragraphs(spark, tables_with):
    paragraphs = [
        ["all", "a"],
        ["all", "b", "c"],
        ["c", "b", "all"],
        ["all", "d"],
        ["all"],
    ]
    tables = tables_with(
        paragraph_words=[
            (f"s/f/{i}", "s", None, words) for i, words in enumerate(paragraphs, 1)
        ]
    )
    clusters = collect_rows(training.cluster_paragraphs(spark, tables.folder))
    assert len(clusters) == 4 and len({cluster for _, cluster, _ in clusters}) == 3
    axes = training.latent_semantic_axes(spark, tables.folder)
    assert_same_rows(axes, [(1, math.sqrt(2), 0.5), (2, 1.0, 0.25), (3, 1.0, 0.25)])
