"""Pseudo-relevance feedback: extract query expansion keywords from a search's top hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paraloom.functions.terms import score_sort_keys
from paraloom.operators.features import TermFrequencies, tfidf
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import top_n_per_group
from paraloom.operators.search import KeywordMatches, top_hits
from paraloom.options import EXACT_TFIDF


def get_feedback_words(
    paragraphs: DataFrame, keywords: DataFrame, hit_count: int, word_count: int
) -> DataFrame:
    """Return each request's top ``word_count`` non-query words by TF-IDF summed over its top ``hit_count`` hits."""
    matches = KeywordMatches.find(paragraphs, keywords)
    hit_lookup = LookupTable.measured(
        top_hits(matches.hits(), hit_count).select("request_id", "label")
    )
    tfidf_df = tfidf(
        hit_lookup.attach_to(paragraphs, "label"),
        frequencies=TermFrequencies.of(paragraphs, EXACT_TFIDF),
    )
    scores = tfidf_df.groupBy("request_id", col("term").alias("word")).agg(
        F.sum("tfidf").alias("score")
    )
    candidates = matches.keywords.attach_to(
        scores.filter(col("score") > 0), ["request_id", "word"], "left_anti"
    )
    top_df = top_n_per_group(
        candidates,
        ["request_id"],
        score_sort_keys("score", "word"),
        word_count,
        "word_rank",
    )
    return top_df.select("request_id", "word_rank", "word", "score")
