"""Training with a vocabulary too large to broadcast gives the same results without transferring it every iteration."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, timestamp_seconds

from paraloom.models import scoring, shards
from paraloom.models.term_matrix import TermMatrix
from paraloom.models.term_vectors import (
    PartitionedVectors,
    ReplicatedVectors,
    TermVectors,
)
from paraloom.models.topic_model import TopicModel
from paraloom.models.training import train_topic_model
from paraloom.options import (
    COUNT_TRAINING,
    ONLINE_TRAINING,
    WORD_COUNTS,
    TrainingOptions,
)
from paraloom.plans import training
from paraloom.runtime import BROADCAST_LIMIT_SETTING
from paraloom.sources.tables import read_repartitioned_paragraphs
from tests.support.compare import assert_same_rows, collect_rows

FEW_PASSES = TrainingOptions(max_iterations=2)


@pytest.fixture
def assert_same_in_shards(spark, odd_tables, settings, monkeypatch):
    """Assert that a job's default and sharded runs match, and that no sharded iteration joins or collects vectors."""

    def check(job, fits_broadcast=False, tables=odd_tables, **options):
        expected = collect_rows(job(spark, tables.folder, **options))
        if fits_broadcast:
            monkeypatch.setattr(shards, "MAX_REPLICATED_TERMS", 3)
        else:
            settings({BROADCAST_LIMIT_SETTING: 0})
        for vectors_cls in (PartitionedVectors, ReplicatedVectors):
            monkeypatch.setattr(
                vectors_cls,
                "with_sums",
                lambda *_: pytest.fail("a pass moved the whole vocabulary"),
            )
        assert expected
        assert_same_rows(job(spark, tables.folder, **options), expected)

    return check


@pytest.fixture
def two_themes(tables_with):
    texts = [
        "a b",
        "a a b c",
        "a b b b",
        "a c",
        "x y",
        "x x x y z",
        "y z z",
        "x y y y y",
    ]
    return tables_with(
        paragraph_words=[
            (f"s/f/{i}", "s", None, text.split()) for i, text in enumerate(texts)
        ]
    )


def test_shards_exchange_only_shared_terms_and_recompute_unpersisted_results(
    spark, nothing_is_small
):
    words = array(lit("common"), lit("unknown"), col("id").cast("string"))
    paragraphs = spark.range(100).select("id", words.alias("words"))
    terms = spark.range(1).select(
        explode(lit(["common", "unused", *map(str, range(100))])).alias("term")
    )
    vectors = TermVectors.of(terms.withColumn("vector", array(lit(2.0))), 1)
    with TermMatrix.of_frequencies(paragraphs, WORD_COUNTS).laid_out_for(
        vectors
    ) as matrix:
        summed = matrix.sum_per_term(
            vectors,
            lambda block, weights: block.transposed_times(block.times(weights)),
            1,
        )
        routes = matrix.shards.routes.collect()
    remote_terms = [
        term
        for route in routes
        for idx in route.borrowed.values()
        for term in route.terms.take(idx).to_pylist()
    ]
    assert remote_terms == ["common"] * (len(routes) - 1)
    summed.matrices.unpersist(blocking=True)
    expected = {"common": [2.0, 400.0], "unused": [2.0, 0.0]} | {
        str(i): [2.0, 4.0] for i in range(100)
    }
    assert_same_rows(summed.to_frame(), expected.items())
    assert np.array_equal(summed.column_sums(), [204, 800])


def test_sharded_topic_count_selection(assert_same_in_shards, monkeypatch):
    monkeypatch.setattr(shards, "_PASSES_PER_CHECKPOINT", 2)
    assert_same_in_shards(
        training.choose_topic_count, options=replace(COUNT_TRAINING, max_iterations=4)
    )


def test_sharded_topic_stability(assert_same_in_shards):
    assert_same_in_shards(training.topic_stability, options=FEW_PASSES)


def test_sharded_latent_semantic_axes(assert_same_in_shards, two_themes):
    assert_same_in_shards(training.latent_semantic_axes, tables=two_themes)


def test_sharded_clustering(assert_same_in_shards, two_themes):
    assert_same_in_shards(training.cluster_paragraphs, tables=two_themes, count=2)


def test_large_hashed_vocabulary_is_not_broadcast_every_iteration(
    assert_same_in_shards,
):
    assert_same_in_shards(
        training.train_save_load_score, fits_broadcast=True, options=FEW_PASSES
    )


def test_sharded_online_training(assert_same_in_shards):
    assert_same_in_shards(
        training.train_topics_online,
        options=replace(ONLINE_TRAINING, min_batches=2, min_updates=3),
    )


def test_training_distributes_vectors_to_shards_once(
    assert_same_in_shards, monkeypatch
):
    distributed_widths = []
    original_place = shards.Shards.place

    def place_spy(self, vectors):
        sharded_vectors = original_place(self, vectors)
        if sharded_vectors is not vectors:
            distributed_widths.append(vectors.width)
        return sharded_vectors

    monkeypatch.setattr(shards.Shards, "place", place_spy)
    assert_same_in_shards(training.topic_stability, options=FEW_PASSES)
    assert distributed_widths == [30]


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (4, False)])
def test_archive_is_repartitioned_only_if_cores_would_be_idle(
    spark, tmp_path, files, is_shuffled
):
    columns = {
        "label": col("id").cast("string"),
        "site": lit("s"),
        "fetched_at": timestamp_seconds("id"),
    }
    archive = spark.range(1000, 1400, numPartitions=files).withColumns(
        columns | {"words": array(lit("a"))}
    )
    archive.write.parquet(str(tmp_path / "paragraph_words.parquet"))
    paragraphs = read_repartitioned_paragraphs(spark, str(tmp_path)).rdd
    assert (b"Shuffled" in paragraphs.toDebugString()) == is_shuffled
    partitions = paragraphs.glom().collect()
    assert len(partitions) == 4 and all(partitions)
    assert sorted(row.label for partition in partitions for row in partition) == [
        str(i) for i in range(1000, 1400)
    ]


def test_large_model_is_joined_with_limited_blocks_per_task(
    spark, settings, monkeypatch
):
    word = col("id").cast("string")
    table = spark.range(50).select(
        word.alias("term"), array(col("id") + 1.0, lit(9.0)).alias("weights")
    )
    model = TopicModel(table, WORD_COUNTS, 2)
    paragraphs = spark.range(60, numPartitions=4).select(
        "id", array(word, word, lit("7")).alias("words")
    )
    expected = collect_rows(scoring.TopicScorer(model).shares(paragraphs))

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    monkeypatch.setattr(scoring, "_MAX_REPLICATED_TERMS", 49, raising=False)
    monkeypatch.setattr(
        ReplicatedVectors,
        "shared",
        property(lambda _: pytest.fail("every worker got the model")),
    )
    shares = scoring.TopicScorer(model).shares(paragraphs)
    assert shares.rdd.getNumPartitions() == 10
    assert_same_rows(shares, expected)


def test_blocks_are_materialized_once_before_first_iteration(
    spark, nothing_is_small, monkeypatch
):
    block_count = spark.sparkContext.accumulator(0)
    original_blocks = shards.Shards.blocks

    def blocks_spy(*args):
        return original_blocks(*args).map(
            lambda block: block_count.add(1) or block, preservesPartitioning=True
        )

    monkeypatch.setattr(shards.Shards, "blocks", blocks_spy)
    paragraphs = spark.range(8, numPartitions=4).select(
        "id", array(lit("a")).alias("words")
    )
    vectors = TermVectors.of(
        spark.range(1).select(lit("a").alias("term"), array(lit(2.0)).alias("vector")),
        1,
    )
    with TermMatrix.of_frequencies(paragraphs, WORD_COUNTS).laid_out_for(
        vectors
    ) as matrix:
        assert block_count.value == 4
        summed = matrix.sum_per_term(
            vectors,
            lambda block, weights: block.transposed_times(block.times(weights)),
            1,
        )
    assert block_count.value == 4
    assert np.array_equal(summed.column_sums(), [2, 16])


@pytest.mark.parametrize(
    "options", [FEW_PASSES, replace(ONLINE_TRAINING, min_batches=1, min_updates=1)]
)
def test_sharded_training_does_not_collect_initial_vectors(
    assert_same_in_shards, monkeypatch, options
):
    def train_weights(spark, data_dir):
        table = train_topic_model(
            read_repartitioned_paragraphs(spark, data_dir), WORD_COUNTS, options
        ).table
        monkeypatch.setattr(
            ReplicatedVectors,
            "__init__",
            lambda *_: pytest.fail("the second fit collected vectors"),
        )
        return table

    assert_same_in_shards(train_weights, fits_broadcast=True)
