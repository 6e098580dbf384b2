"""Jobs that analyse the archive's precomputed topic shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from paraloom.functions.shares import format_topic_list
from paraloom.operators import topic_reports
from paraloom.operators.topic_search import paragraph_topics
from paraloom.options import TOPIC_THRESHOLD
from paraloom.runtime import materialize, resolve_output_folder
from paraloom.sources.sinks import write_json_lines, write_text_lines
from paraloom.sources.tables import read_paragraphs, read_table


def topic_lists(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """List each paragraph's topics by descending share. Writes ``document-topic/`` and ``document-topic-text/``."""
    root = resolve_output_folder(spark, output_root)
    topics = materialize(
        paragraph_topics(read_table(spark, data_dir, "topic_mixes"), threshold)
    )
    write_json_lines(topics, f"{root}/document-topic")
    line = concat_ws("\t", "label", format_topic_list(col("topics")))
    write_text_lines(topics, line, f"{root}/document-topic-text")
    return topics


def topic_clusters(
    spark: SparkSession,
    data_dir: str,
    word_count: int = 5,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """Group paragraphs by topic list and return each cluster's size, site count and top words."""
    paragraphs = read_paragraphs(spark, data_dir, "site")
    mixes = read_table(spark, data_dir, "topic_mixes")
    return topic_reports.summarize_clusters(paragraphs, mixes, word_count, threshold)


def topic_exemplars(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """Return each topic's most representative paragraphs, at most one per file, for manual topic labelling."""
    return topic_reports.select_exemplars(
        read_table(spark, data_dir, "topic_mixes"), count, threshold
    )


def topic_overlap(
    spark: SparkSession, data_dir: str, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Compute pairwise topic co-occurrence within paragraphs to identify topics that should be merged."""
    return topic_reports.compute_topic_overlap(
        read_table(spark, data_dir, "topic_mixes"), threshold
    )


def topic_threshold_report(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 10, 15, 20, 30, 50),
) -> DataFrame:
    """Report cluster statistics for each candidate topic threshold to help select one."""
    return topic_reports.build_threshold_report(
        read_table(spark, data_dir, "topic_mixes"), percents
    )


def file_topic_profiles(
    spark: SparkSession, data_dir: str, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Aggregate paragraph topic shares into file-level shares and topic lists."""
    mixes = read_table(spark, data_dir, "topic_mixes")
    return topic_reports.build_file_profiles(
        read_paragraphs(spark, data_dir), mixes, threshold
    )


def topic_sections(
    spark: SparkSession, data_dir: str, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Merge each file's consecutive paragraph chunks with the same dominant topic into sections."""
    return topic_reports.sections(read_table(spark, data_dir, "topic_mixes"), threshold)
