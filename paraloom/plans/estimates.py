"""Approximate jobs that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from paraloom.operators import sketches
from paraloom.operators.joins import LookupTable
from paraloom.operators.neighbours import find_topic_neighbours
from paraloom.operators.search import extract_request_keywords
from paraloom.runtime import resolve_output_folder
from paraloom.sources.sharded_table import ShardedTable
from paraloom.sources.tables import read_paragraphs, read_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per site and for the whole archive, to size the feature space in advance."""
    return sketches.estimate_vocabulary_sizes(read_paragraphs(spark, data_dir, "site"))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the most frequent words with approximate counts, without keeping a counter for every word."""
    return sketches.estimate_frequent_words(read_paragraphs(spark, data_dir), one_in)


def approx_hit_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write per-word sketches to ``word-sketches/``, then estimate each request's hit count from the sketches alone."""
    sketch_path = f"{resolve_output_folder(spark, output_root)}/word-sketches"
    sketch_table = ShardedTable(
        spark, sketch_path, "word", "word string, sketch binary"
    )
    sketch_table.replace(
        sketches.build_paragraph_sketches(read_paragraphs(spark, data_dir))
    )
    requests = read_table(spark, data_dir, "search_requests")
    keywords = LookupTable.measured(extract_request_keywords(requests))
    return sketches.estimate_hit_counts(
        sketch_table.read_for(keywords.frame), keywords, requests
    )


def approx_topic_neighbours(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each paragraph's approximate nearest neighbours in topic space, for use as precomputed suggestions."""
    return find_topic_neighbours(read_table(spark, data_dir, "topic_mixes"), count)
