"""Jobs for word segmentation and for maintaining the lexicon and stop word list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.functions import han
from paraloom.functions.terms import hash_bucket
from paraloom.operators import word_statistics
from paraloom.operators.lexicon_learning import learn_lexicon, weigh_entries
from paraloom.operators.search import KeywordMatches, parse_keyword_lines
from paraloom.runtime import materialize, resolve_output_folder
from paraloom.sources.sinks import write_text_lines
from paraloom.sources.tables import (
    read_paragraphs,
    read_segmenter,
    read_repartitioned_paragraphs,
    read_table,
)


def segment_smart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each plain text into non-overlapping words by longest dictionary match, and count its stop words."""
    texts = read_table(spark, data_dir, "plain_texts")
    return (
        read_segmenter(spark, data_dir)
        .cut(texts, "body")
        .select("file_path", "words", "stopped")
    )


def segment_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all dictionary words from each plain text, including overlapping matches, to maximize recall."""
    texts = read_table(spark, data_dir, "plain_texts")
    return (
        read_segmenter(spark, data_dir)
        .cut(texts, "body", han.fine_words)
        .select("file_path", "words")
    )


def segment_disambiguated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plain text's most likely segmentation by corpus word frequency, without splitting quantities."""
    texts = read_table(spark, data_dir, "plain_texts")
    segmenter = weigh_entries(texts, read_segmenter(spark, data_dir))
    return segmenter.cut(texts, "body", han.disambiguated_words).select(
        "file_path", "words", "stopped"
    )


def segment_learned(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Segment the plain texts with a lexicon learned from them alone. Writes the lexicon to ``learned-lexicon/``."""
    texts = read_table(spark, data_dir, "plain_texts")
    segmenter = learn_lexicon(texts)
    write_text_lines(
        segmenter.entries.frame,
        col("word"),
        f"{resolve_output_folder(spark, output_root)}/learned-lexicon",
    )
    return segmenter.cut(texts, "body", han.segment_most_likely).select(
        "file_path", "words"
    )


def keyword_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword file's terms found in the archive, with repeat count, hash bucket and document frequency."""
    keywords = parse_keyword_lines(
        read_table(spark, data_dir, "keyword_lines"), read_segmenter(spark, data_dir)
    )
    matched_keywords = (
        KeywordMatches.find(read_paragraphs(spark, data_dir), keywords)
        .known_keywords()
        .frame
    )
    return matched_keywords.select(
        "word", "repeats", hash_bucket(col("word")).alias("bucket"), "df"
    )


def lexicon_candidates(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    min_files: int = 2,
) -> DataFrame:
    """Find recurring out-of-vocabulary Han words. Writes them in dictionary format to ``lexicon-candidates/``."""
    texts = read_table(spark, data_dir, "plain_texts")
    candidates = materialize(
        word_statistics.find_lexicon_candidates(
            texts, read_segmenter(spark, data_dir), min_files
        )
    )
    write_text_lines(
        candidates,
        col("candidate"),
        f"{resolve_output_folder(spark, output_root)}/lexicon-candidates",
    )
    return candidates


def stop_word_candidates(
    spark: SparkSession, data_dir: str, min_percent: int = 2
) -> DataFrame:
    """Find candidate stop words that occur in at least ``min_percent`` percent of the archive's paragraphs."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_statistics.find_stop_word_candidates(
        read_paragraphs(spark, data_dir, "site"), stop_words, min_percent
    )


def collocations(
    spark: SparkSession, data_dir: str, min_occurrences: int = 5
) -> DataFrame:
    """Score the archive's bigrams by pointwise mutual information (PMI) to find candidate compound terms."""
    return word_statistics.find_collocations(
        read_repartitioned_paragraphs(spark, data_dir), min_occurrences
    )
