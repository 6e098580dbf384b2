"""Spelling suggestions for out-of-vocabulary keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    desc,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
)

from paraloom.functions.text import normalize_width_and_case
from paraloom.operators.features import TermFrequencies
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import top_n_per_group
from paraloom.options import EXACT_TFIDF
from paraloom.runtime import materialize_with_metrics


def _deletion_variants(word_col: str) -> Column:
    """Explode a word into itself and its single-character deletions. Words one edit apart share a variant."""
    deletions = transform(
        sequence(lit(1), length(word_col)),
        lambda pos: overlay(word_col, lit(""), pos, 1),
    )
    return explode(array_union(array(word_col), deletions))


def suggest_spellings(paragraphs: DataFrame, keywords: DataFrame, n: int) -> DataFrame:
    """For each unknown keyword, suggest up to ``n`` vocabulary words within one edit of its normalized form.

    Rank by edit distance, then descending document frequency. ``requests`` counts the requests with the keyword.
    """
    vocabulary = TermFrequencies.of(paragraphs, EXACT_TFIDF).terms.frame
    unknown_terms, metrics = materialize_with_metrics(
        keywords.groupBy(col("word").alias("term"))
        .agg(count("*").alias("requests"))
        .join(vocabulary, "term", "left_anti")
        .withColumn("folded", normalize_width_and_case(col("term"))),
        longest=F.max(length("folded")),
    )
    candidates = vocabulary.filter(length("term") <= metrics["longest"] + 1)
    variants = candidates.select(
        col("term").alias("suggestion"),
        "df",
        _deletion_variants("term").alias("variant"),
    )
    suggestions = (
        LookupTable.measured(
            unknown_terms.withColumn("variant", _deletion_variants("folded"))
        )
        .attach_to(variants, "variant")
        .select(
            "term",
            "requests",
            "suggestion",
            levenshtein("folded", "suggestion").alias("edits"),
            "df",
        )
        .filter(col("edits") <= 1)
        .distinct()
    )
    return top_n_per_group(
        suggestions,
        ["term"],
        [col("edits"), desc("df"), col("suggestion")],
        n,
        "suggestion_rank",
    )
