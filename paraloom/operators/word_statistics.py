"""Word statistics for maintaining the lexicon and the stop word list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    ln,
    posexplode,
    size,
    when,
)

from paraloom.functions.arrays import term_counts
from paraloom.functions.han import find_unknown_spans
from paraloom.operators.joins import LookupTable
from paraloom.operators.segmenter import Segmenter, parse_word_list
from paraloom.runtime import materialize_with_metrics


def find_lexicon_candidates(
    texts: DataFrame, segmenter: Segmenter, min_files: int
) -> DataFrame:
    """Find out-of-dictionary Han character spans that occur in the ``body`` of at least ``min_files`` files."""
    unknown_spans = segmenter.cut(
        texts, "body", find_unknown_spans, keep_stop_words=True
    )
    return (
        unknown_spans.select("site", inline(term_counts(col("words"))))
        .groupBy(col("term").alias("candidate"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("files"),
            count_distinct("site").alias("sites"),
        )
        .filter(col("files") >= min_files)
    )


def find_stop_word_candidates(
    paragraphs: DataFrame, stop_words: DataFrame, min_percent: int
) -> DataFrame:
    """Find words not in ``stop_words`` that occur in at least ``min_percent`` percent of paragraphs.

    ``site_entropy`` measures how evenly each word is distributed across sites.
    """
    site_word_stats = (
        paragraphs.select(
            "site", posexplode(term_counts(col("words"))).alias("position", "count")
        )
        .groupBy(col("count.term").alias("word"), "site")
        .agg(
            count("*").alias("df"),
            F.sum("count.occurrences").alias("occurrences"),
            count_if(col("position") == 0).alias("leading"),
        )
    )
    word_stats, metrics = materialize_with_metrics(
        site_word_stats.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("df", "occurrences", "leading")),
            count("*").alias("sites"),
            F.sum(col("df") * ln("df")).alias("concentration"),
        ),
        paragraphs=F.sum("leading"),
        occurrences=F.sum("occurrences"),
    )
    entropy = ln("df") - col("concentration") / col("df")
    frequent_words = word_stats.filter(
        col("df") * 100 >= min_percent * metrics["paragraphs"]
    )
    return frequent_words.join(parse_word_list(stop_words), "word", "left_anti").select(
        "word",
        "df",
        "sites",
        (col("occurrences") / metrics["occurrences"]).alias("token_share"),
        when(col("sites") > 1, entropy).otherwise(0.0).alias("site_entropy"),
    )


def diff_word_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after counts for words whose ``occurrences`` or ``df`` differ between two paragraph sets."""
    sides = {"before": before, "after": after}
    before_words, after_words = (
        df.select(lit(side).alias("side"), "words") for side, df in sides.items()
    )
    agg_exprs = [
        F.sum(when(col("side") == side, value).otherwise(0)).alias(f"{name}_{side}")
        for name, value in (("occurrences", col("occurrences")), ("df", lit(1)))
        for side in sides
    ]
    word_counts = before_words.union(after_words).select(
        "side", inline(term_counts(col("words")))
    )
    is_changed = (col("occurrences_before") != col("occurrences_after")) | (
        col("df_before") != col("df_after")
    )
    return (
        word_counts.groupBy(col("term").alias("word"))
        .agg(*agg_exprs)
        .filter(is_changed)
    )


def find_collocations(paragraphs: DataFrame, min_occurrences: int) -> DataFrame:
    """Return bigrams that occur at least ``min_occurrences`` times, with their pointwise mutual information."""
    bigram_count = size("words") - 1
    bigrams = arrays_zip(
        F.slice("words", 1, bigram_count).alias("first_word"),
        F.slice("words", 2, bigram_count).alias("second_word"),
    )
    bigram_stats, metrics = materialize_with_metrics(
        paragraphs.select(inline(term_counts(bigrams)))
        .groupBy("term.first_word", "term.second_word")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("paragraphs")),
        occurrences=F.sum("occurrences"),
    )
    frequent_bigrams = bigram_stats.filter(col("occurrences") >= min_occurrences)
    for join_key in ("first_word", "second_word"):
        marginal_counts = bigram_stats.groupBy(join_key).agg(
            F.sum("occurrences").alias(f"{join_key}_total")
        )
        frequent_bigrams = LookupTable.measured(marginal_counts).attach_to(
            frequent_bigrams, join_key
        )
    lift = (col("occurrences") / col("first_word_total")) * (
        metrics["occurrences"] / col("second_word_total")
    )
    return frequent_bigrams.select(*bigram_stats.columns, ln(lift).alias("pmi"))
