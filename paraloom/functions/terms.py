"""Expressions for feature hashing, term weighting and sorting by score."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, pmod, rint, transform

from paraloom.options import BUCKET_COUNT, FeatureOptions


def drop_empty_words(words: Column) -> Column:
    """Remove null and empty words from an array."""
    return F.filter(words, lambda word: word != "")


def hash_bucket(word: Column, bucket_count: int | Column = BUCKET_COUNT) -> Column:
    """Return a word's hash bucket, using Spark SQL's Murmur3 with seed 42.

    Stored models depend on this variant. ``HashingTF`` used it until Spark 3 and now hashes most words differently.
    """
    return pmod(F.hash(word), bucket_count).cast("long")


def word_to_term(word: Column, features: FeatureOptions) -> Column:
    return hash_bucket(word, features.bucket_count) if features.hashed else word


def words_to_terms(words: Column, features: FeatureOptions) -> Column:
    return (
        transform(words, lambda word: word_to_term(word, features))
        if features.hashed
        else words
    )


def smoothed_idf(doc_freq: Column, paragraph_count: int | Column) -> Column:
    """Compute the smoothed IDF, which is 0 for a term that occurs in every paragraph."""
    return ln((paragraph_count + 1) / (doc_freq + 1))


def round_score(score: Column) -> Column:
    """Round a score to ranking precision, so that floating-point summation order does not break ties.

    ``F.round`` would convert to ``BigDecimal`` on every sort comparison.
    """
    return rint(score * 1e9) / 1e9


def score_sort_keys(score: str, tie_break: str) -> list[Column]:
    """Return ascending sort keys that put the highest score first."""
    return [-round_score(col(score)), col(tie_break)]
