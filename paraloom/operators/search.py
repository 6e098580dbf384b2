"""Keyword search for a batch of requests in one pass over the paragraphs.

Words are filtered to the query terms before any shuffle, so after the initial scan the cost scales with the
number of matches rather than the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    when,
)

from paraloom.functions.arrays import array_or_empty, term_counts
from paraloom.functions.han import SEGMENTER_BY_GRANULARITY
from paraloom.functions.terms import (
    score_sort_keys,
    smoothed_idf,
    word_to_term,
    drop_empty_words,
)
from paraloom.functions.text import file_path_from_label
from paraloom.operators.features import explode_words
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import first_by, number_rows, top_n_per_group
from paraloom.operators.segmenter import Segmenter
from paraloom.options import EXACT_TFIDF, FeatureOptions
from paraloom.runtime import materialize_with_metrics


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Remove null and empty entries from ``terms`` and deduplicate requests delivered more than once."""
    return requests.select(
        "request_id", array_or_empty(drop_empty_words(col("terms"))).alias("terms")
    ).distinct()


def extract_request_keywords(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, word, repeats)``: each request's distinct terms and their counts."""
    keyword_counts = deduplicate_requests(requests).select(
        "request_id", inline(term_counts(col("terms")))
    )
    return keyword_counts.toDF("request_id", "word", "repeats")


def parse_keyword_lines(
    keyword_lines: DataFrame, segmenter: Segmenter, granularity: str = "smart"
) -> DataFrame:
    """Parse a keyword file as a single request, with the same columns as ``extract_request_keywords``."""
    segmented = segmenter.cut(
        keyword_lines, "line_text", SEGMENTER_BY_GRANULARITY[granularity]
    )
    keyword_counts = (
        explode_words(segmented.select("words"))
        .groupBy("word")
        .agg(count("*").alias("repeats"))
    )
    return keyword_counts.select(
        lit(0).cast("long").alias("request_id"), "word", "repeats"
    )


@dataclass(frozen=True)
class KeywordMatches:
    """Postings and corpus statistics for a set of keywords, shared by all scoring methods.

    ``keywords`` has ``(request_id, word, repeats, term)``. ``postings`` has ``(label, length, word, occurrences,
    term)`` for every word that maps to a keyword's term, which includes collisions when features are hashed.
    """

    keywords: LookupTable
    postings: DataFrame
    features: FeatureOptions
    paragraph_count: int
    word_count: int

    @classmethod
    def find(
        cls,
        paragraphs: DataFrame,
        keywords: DataFrame,
        features: FeatureOptions = EXACT_TFIDF,
    ) -> KeywordMatches:
        term = word_to_term(col("word"), features)
        keyword_lookup = LookupTable.measured(keywords.withColumn("term", term))
        query_terms = keyword_lookup.derive(
            keyword_lookup.frame.select("term", lit(True).alias("wanted")).distinct()
        )
        occurrences = explode_words(paragraphs.select("label", "words")).withColumn(
            "term", term
        )

        # Keep each paragraph's first word to compute corpus totals in the same pass. Unless it is a query term,
        # its grouping keys are set to null, so partial aggregation reduces these words to one row per task.
        is_query_term = col("wanted")
        is_first = col("position") == 0
        counts, totals = materialize_with_metrics(
            query_terms.attach_to(occurrences, "term", "left")
            .filter(is_query_term | is_first)
            .groupBy(
                *(
                    when(is_query_term, col(name)).alias(name)
                    for name in ("label", "word")
                )
            )
            .agg(
                F.max("length").alias("length"),
                count("*").alias("occurrences"),
                count_if(is_first).alias("paragraphs"),
                F.sum(when(is_first, col("length"))).alias("words"),
            ),
            paragraphs=F.sum("paragraphs"),
            words=F.sum("words"),
        )
        postings = counts.filter(isnotnull("word")).select(
            "label", "length", "word", "occurrences", term.alias("term")
        )
        return cls(
            keyword_lookup, postings, features, totals["paragraphs"], totals["words"]
        )

    def as_exact(self) -> KeywordMatches:
        """Return the matches for exact features. They are a subset of the current matches, so no rescan is needed."""
        keywords = LookupTable.measured(
            self.keywords.frame.withColumn("term", col("word"))
        )
        postings = keywords.attach_to(
            self.postings.withColumn("term", col("word")), "term", "left_semi"
        )
        return replace(self, keywords=keywords, postings=postings, features=EXACT_TFIDF)

    def known_keywords(self) -> LookupTable:
        """Return the keywords that occur in the corpus, with their term's document frequency (``df``)."""
        keywords = self.keywords.frame
        doc_freq = count("*")
        if self.features.hashed:
            keywords = keywords.join(self.postings.select("word").distinct(), "word")
            doc_freq = count_distinct("label")
        frequencies = self.keywords.derive(
            self.postings.groupBy("term").agg(doc_freq.alias("df"))
        )
        return self.keywords.derive(frequencies.attach_to(keywords, "term"))

    def _summed(
        self, term_weight: Column, posting_weight: Column, score_col: str
    ) -> DataFrame:
        keywords = self.known_keywords()
        weights = keywords.frame.select(
            "request_id", "term", (col("repeats") * term_weight).alias("weight")
        )
        return (
            keywords.derive(weights)
            .attach_to(self.postings, "term")
            .groupBy("request_id", "label")
            .agg(
                F.sum(col("weight") * posting_weight).alias(score_col),
                count("*").alias("matched"),
            )
        )

    def _tfidf_sums(self) -> DataFrame:
        idf = (
            smoothed_idf(col("df"), self.paragraph_count)
            if self.features.use_idf
            else lit(1.0)
        )
        tf = (
            col("occurrences") / col("length")
            if self.features.relative
            else col("occurrences")
        )
        return self._summed(idf, tf, "hit")

    def hits(self) -> DataFrame:
        """Return ``(request_id, label, hit)`` where the TF-IDF summed over a request's keywords is positive."""
        return self._tfidf_sums().filter(col("hit") > 0).drop("matched")

    def hits_with_all_keywords(self) -> DataFrame:
        """Like ``hits``, but require paragraphs to contain all of a request's keywords. Scores may be 0."""
        if self.features.hashed:
            raise ValueError(
                "hashed features cannot tell whether a paragraph holds a keyword"
            )
        keyword_counts = self.keywords.frame.groupBy("request_id").agg(
            count("*").alias("matched")
        )
        full_matches = self.keywords.derive(keyword_counts).attach_to(
            self._tfidf_sums(), ["request_id", "matched"], "left_semi"
        )
        return full_matches.drop("matched")

    def bm25_scores(self, k1: float = 1.2, b: float = 0.75) -> DataFrame:
        """Return Okapi BM25 ``(request_id, label, score)`` with TF saturation ``k1`` and length normalization ``b``."""
        mean_length = self.word_count / max(1, self.paragraph_count)
        idf = log1p((self.paragraph_count - col("df") + 0.5) / (col("df") + 0.5))
        length_norm = k1 * (1 - b + b * col("length") / mean_length)
        tf = (k1 + 1) * col("occurrences") / (col("occurrences") + length_norm)
        return self._summed(idf, tf, "score").drop("matched")


def rank_hits(hits: DataFrame) -> DataFrame:
    """Add ``hit_rank`` to all hits of each request."""
    return number_rows(
        hits, ["request_id"], score_sort_keys("hit", "label"), "hit_rank"
    )


def top_hits(hits: DataFrame, n: int, score: str = "hit") -> DataFrame:
    """Return the top ``n`` hits per request, with ``hit_rank``."""
    return top_n_per_group(
        hits, ["request_id"], score_sort_keys(score, "label"), n, "hit_rank"
    )


def best_hit() -> Column:
    """Return an aggregate that selects ``(label, hit)`` from the highest-scoring hit in a group."""
    return first_by(score_sort_keys("hit", "label"), "label", "hit")


def rank_files(hits: DataFrame) -> DataFrame:
    """Aggregate each request's hits by file and rank by total score, keeping each file's best paragraph label."""
    files = hits.groupBy(
        "request_id", file_path_from_label(col("label")).alias("file_path")
    ).agg(
        count("*").alias("paragraphs"),
        F.sum("hit").alias("total_hit"),
        best_hit()["label"].alias("best_label"),
    )
    return number_rows(
        files, ["request_id"], score_sort_keys("total_hit", "file_path"), "file_rank"
    )


def find_phrase_matches(paragraphs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the exact phrase match count and first match position (1-based) per request and paragraph.

    Each occurrence of a term followed by the expected next term, if any, implies a candidate start position.
    A candidate is a match when every term in the phrase implies it.
    """

    def explode_bigrams(words_col: str) -> Column:
        bigrams = arrays_zip(
            col(words_col).alias("word"),
            F.slice(words_col, 2, size(words_col)).alias("successor"),
        )
        return posexplode(bigrams).alias("position", "pair")

    query_bigrams = (
        deduplicate_requests(requests)
        .withColumn("length", size("terms"))
        .select("request_id", "length", explode_bigrams("terms"))
        .select("request_id", "length", "position", "pair.*")
        .toDF("request_id", "length", "offset", "word", "next_term")
    )
    occurrences = paragraphs.select("label", explode_bigrams("words")).select(
        "label", "position", "pair.*"
    )
    return (
        LookupTable.measured(query_bigrams)
        .attach_to(occurrences, "word")
        .filter(isnull("next_term") | (col("next_term") == col("successor")))
        .repartition("request_id", "label")
        .groupBy(
            "request_id",
            "label",
            "length",
            (col("position") - col("offset") + 1).alias("start"),
        )
        .count()
        .filter(col("count") == col("length"))
        .groupBy("request_id", "label")
        .agg(
            count("*").cast("int").alias("matches"),
            F.min("start").alias("first_position"),
        )
    )


def count_collision_hits(requests: DataFrame, matches: KeywordMatches) -> DataFrame:
    """Report each request's out-of-vocabulary terms and the number of false hits caused by hash collisions."""
    known_keywords = matches.known_keywords()
    keyword_lookup = known_keywords.derive(
        known_keywords.frame.select("request_id", "term", col("word").alias("keyword"))
    )
    hit_counts = (
        keyword_lookup.attach_to(matches.postings, "term")
        .groupBy("request_id", "label")
        .agg(bool_or(col("word") == col("keyword")).alias("by_word"))
        .groupBy("request_id")
        .agg(count_if("by_word").alias("word_hits"), count("*").alias("bucket_hits"))
    )
    unknown_terms = (
        matches.keywords.frame.join(
            matches.postings.select("word").distinct(), "word", "left_anti"
        )
        .groupBy("request_id")
        .agg(sort_array(collect_list("word")).alias("unknown_terms"))
    )
    return (
        requests.select("request_id")
        .distinct()
        .join(unknown_terms, "request_id", "left")
        .join(hit_counts, "request_id", "left")
        .fillna(0)
        .withColumn("unknown_terms", array_or_empty(col("unknown_terms")))
        .withColumn("false_hits", col("bucket_hits") - col("word_hits"))
    )


def compare_rankings(
    exact_hits: DataFrame, hashed_hits: DataFrame, n: int
) -> DataFrame:
    """Compare the top ``n`` exact and hashed hits per request: counts, overlap, and whether the top hit is the same."""
    exact, hashed = (
        top_hits(hits, n).select("request_id", "label", col("hit_rank").alias(name))
        for name, hits in (("exact", exact_hits), ("hashed", hashed_hits))
    )
    rank_sum = col("exact") + col("hashed")
    return (
        exact.join(hashed, ["request_id", "label"], "full")
        .groupBy("request_id")
        .agg(
            count("exact").alias("exact_hits"),
            count("hashed").alias("hashed_hits"),
            count(rank_sum).alias("shared_hits"),
            (count_if(rank_sum == 2) > 0).alias("same_best"),
        )
    )
