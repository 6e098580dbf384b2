"""Streaming jobs, backfilled from a collection's stored tables.

Each job replays its input tables in ``batches`` micro-batches and returns the final result. Rerunning with the same
``output_root`` resumes from the last checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.functions.dates import is_before
from paraloom.models.topic_model import read_stored_model
from paraloom.operators.features import TermFrequencies
from paraloom.operators.topic_search import paragraph_topics
from paraloom.plans.training import TRAINING_CUTOFF
from paraloom.runtime import resolve_output_folder
from paraloom.sources.tables import read_paragraphs, read_segmenter, read_table
from paraloom.streaming import collection, searches, topics
from paraloom.streaming.feeds import replay_table

BATCHES = 3


def stream_file_paragraphs(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the paragraphs of each file's latest version from the crawler's change stream."""
    root = resolve_output_folder(spark, output_root)
    changes = replay_table(spark, data_dir, "file_changes", root, batches)
    return collection.paragraph_table_job(
        changes, read_segmenter(spark, data_dir), root
    ).catch_up()


def stream_document_frequency(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update each word's counts, IDF and first/last seen timestamps as paragraphs arrive."""
    root = resolve_output_folder(spark, output_root)
    paragraphs = replay_table(spark, data_dir, "paragraph_words", root, batches)
    return collection.word_frequency_job(paragraphs, root).catch_up()


def stream_topic_scoring(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score incoming paragraphs with the stored topic model, using a fixed IDF from those fetched before ``cutoff``."""
    root = resolve_output_folder(spark, output_root)
    model = read_stored_model(spark, data_dir)
    idf_corpus = read_paragraphs(spark, data_dir, "fetched_at").filter(
        is_before(col("fetched_at"), cutoff)
    )
    scoring_model = model.with_idf(TermFrequencies.of(idf_corpus, model.features))
    return topics.scoring_job(
        replay_table(spark, data_dir, "paragraph_words", root, batches),
        scoring_model,
        root,
    ).catch_up()


def stream_search_requests(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Answer each incoming search request once from a static index, returning the top hit per topic list."""
    root = resolve_output_folder(spark, output_root)
    requests = replay_table(spark, data_dir, "search_requests", root, batches)
    topic_lists = paragraph_topics(read_table(spark, data_dir, "topic_mixes"))
    return searches.answering_job(
        requests, read_paragraphs(spark, data_dir), topic_lists, root
    ).catch_up()


def stream_standing_searches(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit alerts when newly fetched paragraphs match the keywords of a saved search."""
    root = resolve_output_folder(spark, output_root)
    paragraphs = replay_table(spark, data_dir, "paragraph_words", root, batches)
    return searches.alerting_job(
        paragraphs, read_table(spark, data_dir, "search_requests"), root
    ).catch_up()


def stream_topic_trends(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute daily volume per topic from a stream-stream join of paragraphs and their topic shares."""
    root = resolve_output_folder(spark, output_root)
    paragraphs, mixes = (
        replay_table(spark, data_dir, name, root, batches)
        for name in ("paragraph_words", "topic_mixes")
    )
    return topics.trend_job(paragraphs, mixes, root).catch_up()


def stream_train_topics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally train a topic model on incoming paragraphs, using the saved vocabulary."""
    root = resolve_output_folder(spark, output_root)
    paragraphs = replay_table(spark, data_dir, "paragraph_words", root, batches)
    return topics.training_job(
        paragraphs, read_table(spark, data_dir, "saved_vocabulary"), root
    ).catch_up()
