"""Jobs that apply the stored topic model to the archive and evaluate its fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.models import diagnostics
from paraloom.models.publishing import publish_topic_words
from paraloom.models.scoring import TopicScorer
from paraloom.models.topic_model import read_stored_model
from paraloom.operators.features import TermFrequencies
from paraloom.operators.topic_reports import get_topic_count
from paraloom.operators.topic_search import with_topic_list
from paraloom.options import TOPIC_THRESHOLD
from paraloom.runtime import resolve_output_folder
from paraloom.sources.tables import (
    read_paragraphs,
    read_repartitioned_paragraphs,
    read_table,
)


def model_topic_words(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    count: int = 10,
    as_text: bool = False,
) -> DataFrame:
    """Write each stored topic's top buckets and the archive words that hash to them to ``topic-word/``."""
    model = read_stored_model(spark, data_dir)
    paragraphs = read_paragraphs(spark, data_dir)
    return publish_topic_words(
        model, paragraphs, resolve_output_folder(spark, output_root), count, as_text
    )


def model_distinctive_words(
    spark: SparkSession, data_dir: str, count: int = 10, distinctness: float = 0.4
) -> DataFrame:
    """Return each stored topic's top words, down-weighting words common to all topics to help tell topics apart."""
    model = read_stored_model(spark, data_dir)
    paragraphs = read_paragraphs(spark, data_dir)
    return diagnostics.top_terms_with_words(
        model, paragraphs, count, distinctness
    ).withColumnRenamed("term", "bucket")


def model_infer_topics(
    spark: SparkSession, data_dir: str, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Infer each archived paragraph's topic mixture and assigned topics using the stored model."""
    paragraphs = read_paragraphs(spark, data_dir)
    mixtures = TopicScorer.for_collection(
        read_stored_model(spark, data_dir), paragraphs
    ).shares(paragraphs)
    return with_topic_list(mixtures, threshold)


def explain_paragraph_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each paragraph's topics: return each word's weight, most likely topic and that topic's probability."""
    model = read_stored_model(spark, data_dir)
    paragraphs = read_repartitioned_paragraphs(spark, data_dir)
    frequencies = TermFrequencies.of(paragraphs, model.features)
    word_topics = frequencies.with_idf(
        TopicScorer(model.with_idf(frequencies)).explain(paragraphs)
    )
    weight = col("occurrences") * col("idf")
    return word_topics.select(
        "label", "word", weight.alias("weight"), "topic", "probability"
    )


def model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's variational log likelihood and log perplexity on the whole archive."""
    paragraphs = read_paragraphs(spark, data_dir)
    return TopicScorer.for_collection(
        read_stored_model(spark, data_dir), paragraphs
    ).evaluate(paragraphs)


def model_fit_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's log perplexity per site, to identify sites that it fits poorly."""
    paragraphs = read_paragraphs(spark, data_dir, "site")
    return TopicScorer.for_collection(
        read_stored_model(spark, data_dir), paragraphs
    ).fit_by_site(paragraphs)


def model_topic_coherence(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compute each stored topic's coherence from the co-occurrence of its top terms in the archive's paragraphs."""
    return diagnostics.coherence(
        read_stored_model(spark, data_dir), read_paragraphs(spark, data_dir), count
    )


def model_coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly counts of tokens missing from the stored model and vocabulary, to help decide when to retrain."""
    model = read_stored_model(spark, data_dir)
    vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    return diagnostics.weekly_coverage(
        model, vocabulary, read_paragraphs(spark, data_dir, "fetched_at")
    )


def model_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the previous model's topics to the stored model's topics, so topic names can be migrated."""
    model = read_stored_model(spark, data_dir)
    paragraphs = read_paragraphs(spark, data_dir)
    old_mixtures = read_table(spark, data_dir, "topic_mixes")
    new_mixtures = TopicScorer.for_collection(model, paragraphs).shares(paragraphs)
    return diagnostics.migration(
        old_mixtures,
        new_mixtures,
        get_topic_count(old_mixtures) or model.topic_count,
        model.topic_count,
    )
