"""A persisted inverted index, sharded so that a search reads only the shards containing its keywords."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    count,
    greatest,
    lit,
    row_number,
    transform,
)

from paraloom.functions.terms import score_sort_keys
from paraloom.operators.features import TermFrequencies, tfidf
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import number_rows
from paraloom.operators.search import top_hits
from paraloom.options import EXACT_TFIDF
from paraloom.runtime import materialize, shuffle_partitions
from paraloom.sources.sharded_table import ShardedTable


def build_postings(paragraphs: DataFrame) -> DataFrame:
    """Return ``(word, label, tfidf)`` plus any extra columns of ``paragraphs``."""
    return (
        tfidf(paragraphs)
        .withColumnRenamed("term", "word")
        .drop("length", "occurrences", "idf", "tf")
    )


def build_numbered_postings(paragraphs: DataFrame) -> DataFrame:
    """Return ``(word, label, positions, tfidf, posting_no)``, partitioned by word and ranked by descending TF-IDF.

    Most words are ranked with a window. Only hot keys, which exceed half an average partition, use a range sort.
    """
    frequencies = TermFrequencies.of(paragraphs, EXACT_TFIDF)
    sort_keys = score_sort_keys("tfidf", "label")
    weighted = tfidf(paragraphs, frequencies=frequencies, with_positions=True)
    postings = weighted.select(col("term").alias("word"), "label", "positions", "tfidf")
    posting_rank = (
        row_number().over(Window.partitionBy("word").orderBy(*sort_keys)).cast("long")
    )

    is_hot = col("df") > frequencies.posting_count / (
        2 * shuffle_partitions(paragraphs.sparkSession)
    )
    hot_words = LookupTable.measured(
        frequencies.terms.frame.filter(is_hot).select(col("term").alias("word"))
    )
    if not hot_words.size_bytes:
        return postings.withColumn("posting_no", posting_rank)
    postings = materialize(postings)
    regular_postings = hot_words.attach_to(postings, "word", "left_anti").withColumn(
        "posting_no", posting_rank
    )
    hot_postings = number_rows(
        hot_words.attach_to(postings, "word", "left_semi"),
        ["word"],
        sort_keys,
        "posting_no",
    )
    return regular_postings.unionByName(hot_postings)


def hits_from_index(
    postings: ShardedTable, keywords: LookupTable, *extra_aggs: Column
) -> DataFrame:
    """Return ``(request_id, label, hit)`` from the index, plus ``extra_aggs`` over the matching postings."""
    return (
        keywords.attach_to(postings.read_for(keywords.frame), "word")
        .groupBy("request_id", "label")
        .agg(F.sum(col("repeats") * col("tfidf")).alias("hit"), *extra_aggs)
        .filter(col("hit") > 0)
    )


class SearchIndex:
    """Stores postings by word and paragraphs by label, to serve result pages without reading the collection."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = ShardedTable(
            spark, f"{path}/postings", "word", "word string, label string, tfidf double"
        )
        self.paragraphs = ShardedTable(
            spark, f"{path}/paragraphs", "label", "label string, words array<string>"
        )

    def build(self, paragraphs: DataFrame) -> None:
        paragraphs = paragraphs.select("label", "words")
        self.postings.replace(build_postings(paragraphs))
        self.paragraphs.replace(paragraphs)

    def first_page(
        self, keywords: DataFrame, page_size: int = 10, context_size: int = 3
    ) -> DataFrame:
        """Return each request's top hits with its ``total_hits`` and a ``snippet`` around the first keyword match."""
        keyword_lookup = LookupTable.measured(keywords)
        hits = materialize(hits_from_index(self.postings, keyword_lookup))
        hit_counts = hits.groupBy("request_id").agg(count("*").alias("total_hits"))
        terms = keyword_lookup.frame.groupBy("request_id").agg(
            collect_list("word").alias("terms")
        )
        page = LookupTable.measured(
            top_hits(hits, page_size)
            .join(hit_counts, "request_id")
            .join(terms, "request_id")
        )
        first_match = array_position(
            transform("words", lambda word: array_contains("terms", word)), True
        ).cast("int")
        start = greatest(col("first") - context_size, lit(1))
        return (
            page.attach_to(self.paragraphs.read_for(page.frame), "label")
            .withColumn("first", first_match)
            .withColumn(
                "snippet",
                F.slice("words", start, col("first") + context_size - start + 1),
            )
            .select("request_id", "hit_rank", "label", "hit", "total_hits", "snippet")
        )
