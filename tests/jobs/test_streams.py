"""Streaming jobs produce the correct final result, including after a mid-stream failure and restart."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from paraloom.plans import streams
from paraloom.streaming.collection import word_frequency_job
from paraloom.streaming.feeds import replay_table, watch_folder
from paraloom.streaming.job import StreamJob
from paraloom.streaming.topics import trend_job
from tests.support.compare import assert_schema, assert_same_rows, collect_rows
from tests.support.plain_models import (
    Lda,
    hashed,
    perplexity_ratio,
    tfidf,
    topics_above_threshold,
)


def test_streaming_scoring_uses_frozen_idf(spark, tables):
    result = streams.stream_topic_scoring(spark, tables.folder)
    assert_schema(result, "label string, shares array<double>, topics array<int>")
    rows = collect_rows(result)
    model = Lda(dict(tables.rows("topic_model")))
    vectors = tfidf(hashed(tables.archive), frozen_at=hashed(tables.older_archive))
    expected = [(label, model.shares(vector)) for label, vector in vectors.items()]
    assert_same_rows([row[:2] for row in rows], expected, tolerance=1e-6)
    assert all(topics == topics_above_threshold(shares) for _, shares, topics in rows)


def test_streaming_training_counts_every_vocabulary_word(spark, tables):
    result = streams.stream_train_topics(spark, tables.folder)
    assert_schema(
        result, "word string, occurrences bigint, probabilities array<double>"
    )
    rows = collect_rows(result)
    counts = Counter(word for words in tables.archive.values() for word in words)
    vocabulary = tables.column("saved_vocabulary", "word")
    assert_same_rows(
        [row[:2] for row in rows], [(word, counts[word]) for word in vocabulary]
    )
    matrix = np.array([probabilities for *_, probabilities in rows])
    assert (matrix > 0).all() and matrix.sum(axis=0) == pytest.approx([1] * 10)


def test_streaming_training_recovers_topics(spark, themed_tables):
    topics = {
        word: row
        for word, _, row in collect_rows(
            streams.stream_train_topics(spark, themed_tables.folder)
        )
    }
    counts = {
        label: Counter(filter(topics.__contains__, words))
        for label, words in themed_tables.archive.items()
    }
    assert perplexity_ratio(counts, topics) <= 0.75


def test_new_files_in_watched_folder_are_ingested_incrementally(
    spark, tables_with, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    job = word_frequency_job(
        watch_folder(spark, str(input_dir), "paragraph_words", 5), str(tmp_path / "out")
    )
    for i, words, counts in (
        (1, ["a", "b", "a"], {"a": 2, "b": 1}),
        (2, ["b"], {"a": 2, "b": 2}),
    ):
        batch_tables = tables_with(paragraph_words=[(f"s/f/{i}", "s", None, words)])
        shutil.copy(batch_tables.path("paragraph_words"), input_dir / f"{i}.parquet")
        assert_same_rows(job.catch_up().select("word", "occurrences"), counts.items())


def test_matched_labels_are_evicted_from_state(spark, tables_with, tmp_path):
    paragraphs = [(label, "s", datetime(2024, 1, 1), []) for label in "abcd"]
    tables = tables_with(
        paragraph_words=paragraphs, topic_mixes=[(x, [1.0]) for x in "ecba"]
    )
    root = str(tmp_path)
    job = trend_job(
        *(
            replay_table(spark, tables.folder, n, root, 2)
            for n in ("paragraph_words", "topic_mixes")
        ),
        root,
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [4, 2]
    assert collect_rows(job.read_result().select("paragraphs")) == [(3,)]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_file_paragraphs,
        streams.stream_document_frequency,
        streams.stream_topic_scoring,
        streams.stream_search_requests,
        streams.stream_standing_searches,
        streams.stream_topic_trends,
        streams.stream_train_topics,
    ],
)
def test_job_recovers_from_failure_between_batch_write_and_commit(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    expected = collect_rows(job(spark, odd_tables.folder))
    written_batch_ids = []
    original_start = StreamJob.start

    def start_and_fail_once(stream_job, **trigger):
        def store_batch(batch_df, batch_id):
            stream_job.store_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise InterruptedError

        return original_start(replace(stream_job, store_batch=store_batch), **trigger)

    monkeypatch.setattr(StreamJob, "start", start_and_fail_once)
    with pytest.raises(StreamingQueryException):
        job(spark, odd_tables.folder, str(tmp_path))
    assert_same_rows(job(spark, odd_tables.folder, str(tmp_path)), expected)
    assert written_batch_ids == [0, 1, 1, 2]


def test_labels_sharing_a_state_bucket_are_joined_correctly(
    spark, tables_with, tmp_path
):
    paragraphs = [(str(i), "s", datetime(2024, 1, 1 + i % 2), []) for i in range(200)]
    mixes = [
        (str(i), [0.0, 1.0] if i % 2 else [0.5, 0.0]) for i in reversed(range(200))
    ]
    tables = tables_with(paragraph_words=paragraphs, topic_mixes=mixes)
    root = str(tmp_path)
    sources = (
        replay_table(spark, tables.folder, name, root, 2)
        for name in ("paragraph_words", "topic_mixes")
    )
    job = trend_job(*sources, root, buckets=3)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [3, 0]
    trends = job.read_result().select(
        "topic", "paragraphs", "mean_share", "day_fraction"
    )
    assert_same_rows(trends, [(0, 100, 0.5, 1.0), (1, 100, 1.0, 1.0)])
