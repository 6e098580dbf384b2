"""Spark ML can train on the library's vectors, and the library can load saved Spark ML models."""

import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array

from paraloom.models.scoring import TopicScorer
from paraloom.models.term_matrix import build_sparse_vectors
from paraloom.models.topic_model import TopicModel
from paraloom.options import FeatureOptions
from paraloom.runtime import BROADCAST_LIMIT_SETTING, materialize
from paraloom.sources.spark_ml import as_ml_vectors
from paraloom.sources.tables import read_paragraphs
from tests.support.compare import assert_same_rows, collect_rows

FEATURES = FeatureOptions(bucket_count=512)


@pytest.fixture(scope="module")
def paragraphs(spark, odd_tables):
    return read_paragraphs(spark, odd_tables.folder)


@pytest.fixture(scope="module")
def vectors(paragraphs):
    return materialize(
        as_ml_vectors(build_sparse_vectors(paragraphs, FEATURES), FEATURES.bucket_count)
    )


def test_idf_matches_spark_ml(vectors):
    scaled_df = (
        IDF(inputCol="rawFeatures", outputCol="scaled").fit(vectors).transform(vectors)
    )
    expected = collect_rows(scaled_df.select("label", vector_to_array("scaled")))
    assert_same_rows(vectors.select("label", vector_to_array("features")), expected)


@pytest.mark.parametrize("optimizer", ["em", "online"])
def test_loaded_spark_ml_model_gives_same_topic_distributions(
    spark, paragraphs, vectors, tmp_path, settings, optimizer
):
    settings({BROADCAST_LIMIT_SETTING: 0})
    spark_model = LDA(
        k=2,
        maxIter=5,
        optimizer=optimizer,
        docConcentration=[6.0],
        subsamplingRate=1.0,
        seed=1,
    ).fit(vectors)
    spark_model.save(str(tmp_path / "model"))
    expected = collect_rows(
        spark_model.transform(vectors).select(
            "label", vector_to_array("topicDistribution")
        )
    )
    model = TopicModel.load(spark, str(tmp_path / "model"), FEATURES)
    distributions = dict(
        collect_rows(TopicScorer.for_collection(model, paragraphs).shares(paragraphs))
    )
    # Spark ML returns an all-zero distribution for a zero-weight paragraph, and stops iterating earlier.
    expected = [
        (label, distribution) for label, distribution in expected if any(distribution)
    ]
    assert_same_rows(
        [(label, distributions[label]) for label, _ in expected],
        expected,
        tolerance=1e-3,
    )
