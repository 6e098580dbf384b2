"""Vocabulary builders: dense IDs for exact features and hash buckets for hashed features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from paraloom.functions.arrays import term_counts
from paraloom.functions.terms import hash_bucket, smoothed_idf
from paraloom.operators.features import TermFrequencies, explode_words
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import number_rows
from paraloom.options import BUCKET_COUNT, EXACT_TFIDF
from paraloom.runtime import materialize, materialize_with_metrics


class Vocabulary(NamedTuple):
    words: DataFrame
    size: int
    paragraph_count: int


def build_vocabulary(paragraphs: DataFrame) -> Vocabulary:
    """Build a vocabulary with columns ``(word, word_id, occurrences, df, idf)``.

    IDs are assigned in code point order, so they are deterministic across runs.
    """
    word_counts, metrics = materialize_with_metrics(
        paragraphs.select(
            posexplode(term_counts(col("words"))).alias("position", "count")
        )
        .groupBy(col("count.term").alias("word"))
        .agg(
            F.sum("count.occurrences").alias("occurrences"),
            count("*").alias("df"),
            count_if(col("position") == 0).alias("leading"),
        ),
        size=count("*"),
        paragraphs=F.sum("leading"),
    )
    words = number_rows(word_counts, [], [col("word")], "word_id", start=0).select(
        "word",
        "word_id",
        "occurrences",
        "df",
        smoothed_idf(col("df"), metrics["paragraphs"]).alias("idf"),
    )
    return Vocabulary(words, metrics["size"], metrics["paragraphs"])


def extend_vocabulary(saved_vocabulary: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Append new words to the saved vocabulary, preserving existing IDs.

    New IDs start after the highest saved ID. ``status`` is ``kept``, ``unused`` or ``new``.
    """
    current_words = TermFrequencies.of(paragraphs, EXACT_TFIDF).terms.frame.select(
        col("term").alias("word"), "df"
    )
    merged, metrics = materialize_with_metrics(
        saved_vocabulary.select("word", "word_id")
        .join(current_words, "word", "full")
        .fillna({"df": 0}),
        next_id=F.max("word_id") + 1,
    )
    existing_words = merged.filter(isnotnull("word_id"))
    unmatched_words = merged.filter(isnull("word_id")).drop("word_id")
    new_words = number_rows(
        unmatched_words, [], [col("word")], "word_id", start=metrics["next_id"]
    )
    return (
        existing_words.withColumn(
            "status", when(col("df") > 0, "kept").otherwise("unused")
        )
        .unionByName(new_words.withColumn("status", lit("new")))
        .select("word", "word_id", "status", "df")
    )


def count_words(paragraphs: DataFrame) -> DataFrame:
    return (
        explode_words(paragraphs).groupBy("word").agg(count("*").alias("occurrences"))
    )


def bucket_vocabulary(
    paragraphs: DataFrame, bucket_count: int = BUCKET_COUNT
) -> DataFrame:
    """Return each distinct word with its hash ``bucket`` and that bucket's word count, ``bucket_words``."""
    words = materialize(
        count_words(paragraphs).select(
            "word", hash_bucket(col("word"), bucket_count).alias("bucket")
        )
    )
    bucket_sizes = words.groupBy("bucket").agg(count("*").alias("bucket_words"))
    return (
        LookupTable.bounded(bucket_sizes, bucket_count)
        .attach_to(words, "bucket")
        .select("word", "bucket", "bucket_words")
    )


def build_collision_report(
    paragraphs: DataFrame, widths_in_bits: Sequence[int]
) -> DataFrame:
    """Count the words and occurrences affected by hash collisions for each bucket count ``2 ** bits``."""
    bits_col = explode(lit(sorted(set(widths_in_bits)))).alias("bits")
    bucket_stats = (
        count_words(paragraphs)
        .select("word", "occurrences", bits_col)
        .groupBy("bits", hash_bucket(col("word"), F.pow(2, "bits").cast("long")))
        .agg(count("*").alias("words"), F.sum("occurrences").alias("occurrences"))
    )
    has_collision = col("words") > 1
    report = bucket_stats.groupBy("bits").agg(
        F.sum("words").alias("words"),
        count("*").alias("used_buckets"),
        F.sum(when(has_collision, col("words"))).alias("colliding_words"),
        F.sum(when(has_collision, col("occurrences"))).alias("colliding_occurrences"),
        F.max("words").alias("fullest"),
    )
    return (
        paragraphs.sparkSession.range(1)
        .select(bits_col)
        .join(report, "bits", "left")
        .fillna(0)
    )
