"""Jobs that build vocabularies, term weights, feature vectors and an inverted index from the tokenized archive."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.models.term_matrix import build_sparse_vectors
from paraloom.operators import features, vocabulary
from paraloom.options import BUCKET_COUNT, FeatureOptions
from paraloom.runtime import resolve_output_folder
from paraloom.sources.search_index import build_numbered_postings
from paraloom.sources.sharded_table import ShardedTable
from paraloom.sources.sinks import write_report, write_table
from paraloom.sources.tables import (
    read_paragraphs,
    read_repartitioned_paragraphs,
    read_table,
)

logger = logging.getLogger(__name__)


def vocabulary_ids(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the exact vocabulary (dense IDs and frequencies) to ``vocabulary/`` with its size and paragraph count."""
    vocab = vocabulary.build_vocabulary(read_paragraphs(spark, data_dir))
    properties = {"size": vocab.size, "paragraph_count": vocab.paragraph_count}
    return write_table(
        vocab.words,
        f"{resolve_output_folder(spark, output_root)}/vocabulary",
        properties,
    )


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Append the archive's new words to the saved vocabulary and write the result to ``merged-vocabulary/``."""
    saved_vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    merged = vocabulary.extend_vocabulary(
        saved_vocabulary, read_paragraphs(spark, data_dir)
    )
    return write_table(
        merged, f"{resolve_output_folder(spark, output_root)}/merged-vocabulary"
    )


def hash_vocabulary(
    spark: SparkSession, data_dir: str, bucket_count: int = BUCKET_COUNT
) -> DataFrame:
    """Map each word to its hash bucket, so keywords and topic terms can be joined to hashed features."""
    return vocabulary.bucket_vocabulary(read_paragraphs(spark, data_dir), bucket_count)


def hash_width_report(
    spark: SparkSession,
    data_dir: str,
    widths_in_bits: Sequence[int] = (10, 14, 16, 18, 20, 22),
) -> DataFrame:
    """Report hash collisions among the archive's words at several hash widths, to help choose a bucket count."""
    return vocabulary.build_collision_report(
        read_paragraphs(spark, data_dir), widths_in_bits
    )


def tfidf_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative term frequency and TF-IDF of each word in each paragraph."""
    term_weights = features.tfidf(read_paragraphs(spark, data_dir))
    return term_weights.select("label", col("term").alias("word"), "tf", "tfidf")


def tfidf_hashed_vectors(
    spark: SparkSession, data_dir: str, bucket_count: int = BUCKET_COUNT
) -> DataFrame:
    """Build sparse count and TF-IDF vectors for each paragraph using feature hashing."""
    vectors = build_sparse_vectors(
        read_paragraphs(spark, data_dir), FeatureOptions(bucket_count)
    )
    return vectors.withColumnRenamed("terms", "buckets")


def tfidf_weighted_vectors(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build sparse vectors over the saved vocabulary from weighted word rows.

    Counts of rejected rows by reason are written to ``unusable-rows/``.
    """
    word_rows = read_table(spark, data_dir, "word_rows")
    saved_vocabulary = read_table(spark, data_dir, "saved_vocabulary")
    vectors, rejected_counts = features.build_weighted_vectors(
        word_rows, saved_vocabulary
    )
    logger.info("unusable word rows by reason: %s", rejected_counts)
    write_report(
        spark,
        rejected_counts,
        f"{resolve_output_folder(spark, output_root)}/unusable-rows",
    )
    return vectors.withColumnRenamed("terms", "word_ids")


def inverted_index(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each word's positional postings, ranked by TF-IDF, to ``inverted-index/`` and read the index back."""
    schema = "word string, label string, positions array<int>, tfidf double, posting_no bigint"
    index = ShardedTable(
        spark,
        f"{resolve_output_folder(spark, output_root)}/inverted-index",
        "word",
        schema,
    )
    index.replace_clustered(
        build_numbered_postings(read_repartitioned_paragraphs(spark, data_dir)),
        "posting_no",
    )
    return index.read()


def file_key_words(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each file's top keywords, ranked by TF-IDF summed over its paragraphs."""
    return features.extract_file_keywords(
        read_repartitioned_paragraphs(spark, data_dir), count
    )
