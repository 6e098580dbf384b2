"""Term frequencies and TF-IDF weights.

Throughout the operators, "paragraphs" are rows with a unique ``label`` and a non-empty array of non-empty
``words``. Terms are counted within each row, so only per-term totals are shuffled, never the postings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from paraloom.functions.arrays import term_counts, term_positions
from paraloom.functions.terms import score_sort_keys, smoothed_idf, words_to_terms
from paraloom.functions.text import file_path_from_label
from paraloom.operators.joins import LookupTable, salted_join, total_bytes
from paraloom.operators.ranking import top_n_per_group
from paraloom.options import EXACT_TFIDF, FeatureOptions
from paraloom.runtime import materialize_with_metrics, require_columns

UNUSABLE_REASONS = ("unknown_word", "missing_weight", "bad_words_count")


def _with_length(paragraphs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the paragraphs with a ``length`` column, and the names of the columns to retain after an explode."""
    df = paragraphs.withColumn("length", size("words"))
    return df, [name for name in df.columns if name != "words"]


def explode_words(paragraphs: DataFrame) -> DataFrame:
    """Explode to one row per ``word``, with its zero-based ``position``, paragraph ``length`` and the other columns."""
    df, passthrough_cols = _with_length(paragraphs)
    # An inner explode makes Spark infer a filter that evaluates the word arrays a second time.
    exploded_df = df.select(
        *passthrough_cols, posexplode_outer("words").alias("position", "word")
    )
    return exploded_df.filter(col("word").isNotNull())


def postings(
    paragraphs: DataFrame,
    features: FeatureOptions = EXACT_TFIDF,
    with_positions: bool = False,
) -> DataFrame:
    """Return one row per paragraph and distinct ``term``, with its ``occurrences`` and the paragraph's ``length``."""
    df, passthrough_cols = _with_length(paragraphs)
    group_terms = term_positions if with_positions else term_counts
    return df.select(
        *passthrough_cols, inline(group_terms(words_to_terms(col("words"), features)))
    )


@dataclass(frozen=True)
class TermFrequencies:
    """Corpus statistics: a ``(term, df, idf)`` lookup table, the paragraph count and the posting count."""

    terms: LookupTable
    paragraph_count: int
    posting_count: int

    @classmethod
    def of(cls, paragraphs: DataFrame, features: FeatureOptions) -> TermFrequencies:
        return cls.of_term_sets(
            paragraphs.select(
                array_distinct(words_to_terms(col("words"), features)).alias("terms")
            )
        )

    @classmethod
    def of_term_sets(cls, term_sets: DataFrame) -> TermFrequencies:
        """Compute the statistics in a single pass, given one non-empty array of distinct ``terms`` per paragraph."""
        doc_freqs = (
            term_sets.select(posexplode_outer("terms").alias("position", "term"))
            .groupBy("term")
            .agg(
                count("*").alias("df"), count_if(col("position") == 0).alias("leading")
            )
        )
        materialized_df, metrics = materialize_with_metrics(
            doc_freqs,
            paragraphs=F.sum("leading"),
            postings=F.sum("df"),
            size=total_bytes(doc_freqs),
        )
        terms = materialized_df.select(
            "term", "df", smoothed_idf(col("df"), metrics["paragraphs"]).alias("idf")
        )
        return cls(
            LookupTable(terms, metrics["size"]),
            metrics["paragraphs"],
            metrics["postings"],
        )

    def with_idf(self, df: DataFrame) -> DataFrame:
        """Join ``idf`` on ``term``. If a shuffle is required, document frequencies determine which terms to salt."""
        idf = self.terms.frame.select("term", "idf")
        if self.terms.is_small:
            return df.join(broadcast(idf), "term")
        return salted_join(
            df,
            idf,
            ["term"],
            key_counts=self.terms.frame.select("term", col("df").alias("count")),
        )


def tfidf(
    paragraphs: DataFrame,
    features: FeatureOptions = EXACT_TFIDF,
    frequencies: TermFrequencies | None = None,
    with_positions: bool = False,
) -> DataFrame:
    """Return ``postings`` with ``tf`` and ``tfidf``. By default, ``frequencies`` is computed from ``paragraphs``."""
    frequencies = frequencies or TermFrequencies.of(paragraphs, features)
    tf = (
        col("occurrences") / col("length")
        if features.relative
        else col("occurrences").cast("long")
    )
    postings_df = frequencies.with_idf(postings(paragraphs, features, with_positions))
    return postings_df.withColumns({"tf": tf, "tfidf": tf * col("idf")})


def bucket_counts_to_tfidf(paragraphs: DataFrame) -> DataFrame:
    """Compute ``(label, bucket, tf, tfidf)`` from paragraphs whose ``counts`` hold per-bucket ``term_counts``."""
    frequencies = TermFrequencies.of_term_sets(
        paragraphs.select(col("counts.term").alias("terms"))
    )
    tf = col("occurrences").cast("long")
    return frequencies.with_idf(paragraphs.select("label", inline("counts"))).select(
        "label",
        col("term").alias("bucket"),
        tf.alias("tf"),
        (tf * col("idf")).alias("tfidf"),
    )


def assemble_vectors(tfidf_df: DataFrame) -> DataFrame:
    """Aggregate ``(label, term, tf, tfidf)`` rows into ``(label, terms, raw_features, features)``, sorted by term."""
    entry = struct("term", col("tf").cast("double").alias("tf"), "tfidf")
    grouped_df = tfidf_df.groupBy("label").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return grouped_df.select(
        "label",
        col("entries.term").alias("terms"),
        col("entries.tf").alias("raw_features"),
        col("entries.tfidf").alias("features"),
    )


def build_weighted_vectors(
    word_rows: DataFrame, vocabulary: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Build vectors indexed by the given vocabulary's ids from ``(label, words_count, word, weight)`` rows.

    Also returns the rejected row count for each of ``UNUSABLE_REASONS``. Only a row's first matching reason counts.
    """
    require_columns(
        word_rows, ["label", "words_count", "word", "weight"], "the table of word rows"
    )
    require_columns(vocabulary, ["word", "word_id"], "the vocabulary")
    word_ids = LookupTable.measured(
        vocabulary.select("word", col("word_id").alias("term"))
    )
    reject_conditions = (
        isnull("term"),
        isnull("weight"),
        coalesce("words_count", lit(0)) <= 0,
    )
    reason = coalesce(
        *(
            when(condition, name)
            for condition, name in zip(reject_conditions, UNUSABLE_REASONS)
        )
    )
    is_valid = isnull("reason")
    aggregated_df, rejected_counts = materialize_with_metrics(
        word_ids.attach_to(word_rows, "word", "left")
        .withColumn("reason", reason)
        .groupBy(
            "reason",
            *(when(is_valid, col(name)).alias(name) for name in ("label", "term")),
        )
        .agg(
            count("*").alias("rows"),
            F.sum(try_divide("weight", "words_count")).alias("tf"),
        ),
        **{
            name: F.sum(when(col("reason") == name, col("rows")))
            for name in UNUSABLE_REASONS
        },
    )
    valid_df = aggregated_df.filter(is_valid).select("label", "term", "tf")
    label_count = valid_df.select("label").distinct().count()
    idf = valid_df.groupBy("term").agg(
        smoothed_idf(count_if(col("tf") > 0), label_count).alias("idf")
    )
    tfidf_df = (
        word_ids.derive(idf)
        .attach_to(valid_df, "term")
        .withColumn("tfidf", col("tf") * col("idf"))
    )
    return assemble_vectors(tfidf_df), rejected_counts


def extract_file_keywords(paragraphs: DataFrame, k: int) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF summed over its paragraphs, keeping only positive scores."""
    tfidf_df = tfidf(
        paragraphs.select(
            file_path_from_label(col("label")).alias("file_path"), "words"
        )
    )
    scores = tfidf_df.groupBy("file_path", col("term").alias("word")).agg(
        F.sum("tfidf").alias("score")
    )
    top_df = top_n_per_group(
        scores.filter(col("score") > 0),
        ["file_path"],
        score_sort_keys("score", "word"),
        k,
        "word_rank",
    )
    return top_df.select("file_path", "word_rank", "word", "score")
