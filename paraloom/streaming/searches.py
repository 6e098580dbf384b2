"""Streaming search: match incoming requests against a static index, and saved requests against incoming paragraphs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    isnotnull,
    sort_array,
    struct,
)

from paraloom.functions.arrays import collect_in_order, array_or_empty
from paraloom.functions.terms import score_sort_keys, drop_empty_words
from paraloom.operators.features import explode_words
from paraloom.operators.joins import LookupTable
from paraloom.operators.search import extract_request_keywords
from paraloom.operators.topic_search import best_per_topic_list
from paraloom.runtime import materialize, repartition_if_small
from paraloom.sources.batch_tables import AppendTable
from paraloom.sources.search_index import hits_from_index, build_postings
from paraloom.sources.sharded_table import ShardedTable
from paraloom.sources.tables import clean_paragraphs
from paraloom.streaming.job import StreamJob


def _get_or_build_topic_index(
    paragraphs: DataFrame, topics: DataFrame, path: str
) -> ShardedTable:
    """Return the index, building it if missing. Topics are denormalized into it to avoid a large query-time join."""
    schema = "word string, label string, tfidf double, topics array<int>"
    index = ShardedTable(paragraphs.sparkSession, path, "word", schema)
    if not index.exists():
        postings = build_postings(paragraphs.join(topics, "label", "left"))
        index.replace(postings.filter(isnotnull("topics")))
    return index


def _answer_requests(requests: DataFrame, index: ShardedTable) -> DataFrame:
    hits = hits_from_index(
        index,
        LookupTable.measured(extract_request_keywords(requests)),
        first("topics").alias("topics"),
    )
    answers = (
        best_per_topic_list(hits)
        .groupBy("request_id")
        .agg(
            collect_in_order(
                struct("label", "hit"), *score_sort_keys("hit", "label")
            ).alias("best")
        )
    )
    return requests.join(answers, "request_id", "left").select(
        "request_id",
        "asked_at",
        array_or_empty(col("best.label")).alias("labels"),
        array_or_empty(col("best.hit")).alias("hits"),
    )


def answering_job(
    requests: DataFrame, paragraphs: DataFrame, topics: DataFrame, output_root: str
) -> StreamJob:
    """Deduplicate requests by ID and append each request's top hit per topic list to ``answers/``."""
    index = _get_or_build_topic_index(paragraphs, topics, f"{output_root}/topic-index")
    schema = "request_id bigint, asked_at timestamp, labels array<string>, hits array<double>"
    answers = AppendTable(requests.sparkSession, f"{output_root}/answers", schema)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers.append(_answer_requests(materialize(batch_df), index), batch_id)

    return StreamJob(
        requests.dropDuplicates(["request_id"]), output_root, store_batch, answers.read
    )


def alerting_job(
    archive: DataFrame, requests: DataFrame, output_root: str
) -> StreamJob:
    """Append to ``alerts/`` each paragraph that contains a request's term and was fetched at or after that request."""
    terms = explode(drop_empty_words(col("terms"))).alias("word")
    request_terms = LookupTable.measured(
        requests.select("request_id", "asked_at", terms).distinct()
    )
    schema = "request_id bigint, label string, fetched_at timestamp, matched array<string>, occurrences bigint"
    alerts = AppendTable(archive.sparkSession, f"{output_root}/alerts", schema)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = (
            request_terms.attach_to(
                explode_words(repartition_if_small(batch_df, "label")), "word"
            )
            .filter(col("fetched_at") >= col("asked_at"))
            .groupBy("request_id", "label", "fetched_at")
            .agg(
                sort_array(collect_set("word")).alias("matched"),
                count("*").alias("occurrences"),
            )
        )
        alerts.append(matches, batch_id)

    return StreamJob(
        clean_paragraphs(archive).drop("site"), output_root, store_batch, alerts.read
    )
