"""Jobs that run all stored search requests against the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paraloom.functions.text import extract_words, normalize_whitespace
from paraloom.models.similarity import find_similar_paragraphs
from paraloom.operators import feedback, search, topic_search
from paraloom.operators.pages import split_paragraphs
from paraloom.operators.search import KeywordMatches
from paraloom.operators.spelling import suggest_spellings
from paraloom.options import (
    EXACT_TFIDF,
    HASHED_TFIDF,
    TOPIC_THRESHOLD,
    FeatureOptions,
    SplitRule,
)
from paraloom.runtime import materialize, resolve_output_folder, create_small_dataframe
from paraloom.sources.search_index import SearchIndex
from paraloom.sources.sinks import write_json_lines
from paraloom.sources.tables import read_paragraphs, read_table


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.extract_request_keywords(
        read_table(spark, data_dir, "search_requests")
    )


def _find_matches(
    spark: SparkSession, data_dir: str, features: FeatureOptions = EXACT_TFIDF
) -> KeywordMatches:
    return KeywordMatches.find(
        read_paragraphs(spark, data_dir), _read_keywords(spark, data_dir), features
    )


def document_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("the", "de", "the", "und"),
    split_type: str = "100+",
) -> DataFrame:
    """Run a single keyword search over plain-text documents and return ranked paragraphs.

    The documents must use a writing system that can be tokenized without a dictionary.
    """
    texts = read_table(spark, data_dir, "documents").withColumn(
        "body", normalize_whitespace(col("text"))
    )
    chunks = split_paragraphs(texts, SplitRule.parse(split_type), key="doc_id")
    paragraphs = chunks.withColumn("words", extract_words(col("paragraph")))
    raw_request = create_small_dataframe(
        spark, [(0, " ".join(keywords))], "request_id bigint, line_text string"
    )
    request = raw_request.withColumn("terms", extract_words(col("line_text")))
    return search.rank_hits(
        KeywordMatches.find(paragraphs, search.extract_request_keywords(request)).hits()
    ).drop("request_id")


def search_ranked_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paragraphs containing any of a request's terms, ranked by TF-IDF over the exact vocabulary."""
    return search.rank_hits(_find_matches(spark, data_dir).hits())


def search_ranked_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paragraphs matching the hash bucket of any in-vocabulary request term, ranked by hashed TF-IDF."""
    return search.rank_hits(_find_matches(spark, data_dir, HASHED_TFIDF).hits())


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paragraphs containing every term of a request, ranked by TF-IDF."""
    return search.rank_hits(_find_matches(spark, data_dir).hits_with_all_keywords())


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paragraphs matching a request as an exact phrase, with the match count and first position."""
    return search.find_phrase_matches(
        read_paragraphs(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def search_bm25(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each request's top hits by BM25, which keeps very short or repetitive paragraphs from dominating."""
    top_hits = search.top_hits(
        _find_matches(spark, data_dir).bm25_scores(), count, score="score"
    )
    return top_hits.select("request_id", "hit_rank", "label", "score")


def search_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's matching files by total hit score and include each file's top paragraph."""
    return search.rank_files(_find_matches(spark, data_dir).hits())


def search_top_from_index(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Build ``search-index/``, then serve each request's first result page, with snippets, from the index alone."""
    index = SearchIndex(
        spark, f"{resolve_output_folder(spark, output_root)}/search-index"
    )
    index.build(read_paragraphs(spark, data_dir))
    return index.first_page(_read_keywords(spark, data_dir), page_size)


def search_hash_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's out-of-vocabulary terms and the number of false positives caused by hash collisions."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.count_collision_hits(
        requests, _find_matches(spark, data_dir, HASHED_TFIDF)
    )


def search_mode_agreement(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compare each request's top hits under hashed and exact features, to help choose a feature mode."""
    hashed_matches = _find_matches(spark, data_dir, HASHED_TFIDF)
    return search.compare_rankings(
        hashed_matches.as_exact().hits(), hashed_matches.hits(), count
    )


def search_spelling(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Suggest spelling corrections for out-of-vocabulary request terms, which a search would otherwise ignore."""
    return suggest_spellings(
        read_paragraphs(spark, data_dir), _read_keywords(spark, data_dir), count
    )


def search_feedback_words(
    spark: SparkSession, data_dir: str, hit_count: int = 10, word_count: int = 5
) -> DataFrame:
    """Suggest query expansion terms for each request from its top hits (pseudo-relevance feedback)."""
    return feedback.get_feedback_words(
        read_paragraphs(spark, data_dir),
        _read_keywords(spark, data_dir),
        hit_count,
        word_count,
    )


def search_more_like_best(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the paragraphs with the highest cosine similarity to each request's top hit."""
    paragraphs = read_paragraphs(spark, data_dir)
    top_hits = materialize(
        search.top_hits(
            KeywordMatches.find(paragraphs, _read_keywords(spark, data_dir)).hits(), 1
        )
    )
    similar_paragraphs = find_similar_paragraphs(
        paragraphs, top_hits, count
    ).withColumnRenamed("example", "best_label")
    results = top_hits.select("request_id", col("label").alias("best_label")).join(
        similar_paragraphs, "best_label"
    )
    return results.select("request_id", "similar_rank", "best_label", "label", "cosine")


def search_best_per_topic_list(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """Diversify each request's results by keeping the top hit per topic list, and write them to ``search-result/``."""
    topics = topic_search.paragraph_topics(
        read_table(spark, data_dir, "topic_mixes"), threshold
    )
    hits = topic_search.with_topics(_find_matches(spark, data_dir).hits(), topics)
    top_hits = materialize(topic_search.best_per_topic_list(hits))
    write_json_lines(
        top_hits, f"{resolve_output_folder(spark, output_root)}/search-result"
    )
    return top_hits


def search_topic_facets(
    spark: SparkSession, data_dir: str, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Aggregate each request's hits into topic facets for drill-down."""
    topics = topic_search.paragraph_topics(
        read_table(spark, data_dir, "topic_mixes"), threshold
    )
    return topic_search.compute_topic_facets(
        _find_matches(spark, data_dir).hits(), topics
    )


def search_related_paragraphs(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    threshold: float = TOPIC_THRESHOLD,
) -> DataFrame:
    """For each hit, count the paragraphs that share a topic with it and suggest the most representative ones."""
    mixtures = read_table(spark, data_dir, "topic_mixes")
    topics = topic_search.paragraph_topics(mixtures, threshold)
    hits = topic_search.with_topics(_find_matches(spark, data_dir).hits(), topics)
    return topic_search.with_suggestions(
        topic_search.with_related_count(hits, topics), mixtures, count, threshold
    )


def search_by_topic_mix(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find paragraphs missed by a request's keywords whose topic mixtures are similar to those of its hits."""
    mixtures = read_table(spark, data_dir, "topic_mixes")
    return topic_search.find_matches_by_topic_mix(
        _find_matches(spark, data_dir).hits(), mixtures, count
    )
