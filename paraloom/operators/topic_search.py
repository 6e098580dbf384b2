"""Topic-aware search: deduplication of hits by topic list, facets, and related paragraphs."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)

from paraloom.functions.arrays import collect_in_order
from paraloom.functions.matrices import as_matrix, top_k_per_row
from paraloom.functions.shares import NO_TOPIC, rank_topic_shares, topic_list
from paraloom.functions.terms import score_sort_keys
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import top_n_per_group
from paraloom.operators.search import best_hit
from paraloom.options import TOPIC_THRESHOLD
from paraloom.runtime import materialize_with_metrics

TOPIC_SETS_PER_BLOCK = 20_000
_PROFILES_PER_PASS = 10_000
_MAX_SCORES_PER_CHUNK = 2_000_000


def with_topic_list(
    topic_mixes: DataFrame, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Add the ``topics`` whose ``shares`` exceed the threshold."""
    return topic_mixes.withColumn("topics", topic_list(col("shares"), threshold))


def paragraph_topics(
    topic_mixes: DataFrame, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Convert ``(label, shares)`` to ``(label, topics)``."""
    return with_topic_list(topic_mixes, threshold).select("label", "topics")


def with_topics(hits: DataFrame, topics: DataFrame) -> DataFrame:
    """Inner join hits to their ``topics``. Small hit sets are broadcast to avoid shuffling the topics."""
    return (
        LookupTable.measured(hits)
        .attach_to_unique(topics, "label")
        .select(*hits.columns, "topics")
    )


def best_per_topic_list(hits: DataFrame) -> DataFrame:
    """Return the best hit and the hit count for each request and distinct ordered list of ``topics``."""
    groups = hits.groupBy("request_id", "topics").agg(
        best_hit().alias("best"), count("*").alias("group_hits")
    )
    return groups.select("request_id", "best.label", "best.hit", "topics", "group_hits")


def compute_topic_facets(hits: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate hits by request and topic. A hit counts under each of its topics, or ``NO_TOPIC`` if it has none."""
    hit_lookup = LookupTable.measured(hits)
    hit_topics = hit_lookup.derive(hit_lookup.frame.select("label")).attach_to_unique(
        topics, "label", "left_semi"
    )
    return (
        hit_lookup.frame.join(hit_topics, "label", "left")
        .withColumn("topic", explode_outer("topics"))
        .fillna({"topic": NO_TOPIC})
        .groupBy("request_id", "topic")
        .agg(
            count("*").alias("hits"),
            F.sum("hit").alias("total_hit"),
            best_hit()["label"].alias("best_label"),
        )
    )


def _count_overlapping(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
    """For each ``topic_set`` in ``query_block``, sum ``count`` over the sets in ``corpus_block`` that overlap it."""
    query_sets, corpus_sets = (
        table["topic_set"].combine_chunks() for table in (query_block, corpus_block)
    )
    topics = corpus_sets.flatten().to_numpy()
    num_topics = 1 + max(
        topics.max(initial=0), query_sets.flatten().to_numpy().max(initial=0)
    )
    membership = np.zeros((num_topics, len(corpus_block)), bool)
    counts = corpus_block["count"].to_numpy()
    membership[topics, corpus_sets.value_parent_indices().to_numpy()] = True
    sums = [
        counts @ membership[topic_set].any(axis=0)
        for topic_set in query_sets.to_pylist()
    ]
    return pa.table(
        {
            "topic_set": query_sets.cast(pa.list_(pa.int32())),
            "count": pa.array(sums, pa.int64()),
        }
    )


def with_related_count(
    hits: DataFrame, topics: DataFrame, sets_per_block: int = TOPIC_SETS_PER_BLOCK
) -> DataFrame:
    """Add ``related_count``, the number of other paragraphs sharing a topic with each hit. Drop hits with none.

    To avoid joining hits to individual paragraphs, both sides are reduced to distinct topic sets and split into
    blocks. Each pair of hit and paragraph blocks is compared in a task that returns one sum per hit topic set.
    """
    topic_set = sort_array("topics").alias("topic_set")

    def partition_topic_sets(df: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Return distinct topic sets with their ``count``, a block ID column, and a column exploding all block IDs."""
        set_counts, totals = materialize_with_metrics(
            df.groupBy(topic_set).count(), sets=count("*")
        )
        num_blocks = 1 + totals["sets"] // sets_per_block
        return (
            set_counts,
            pmod(F.hash("topic_set"), num_blocks),
            explode(sequence(lit(0), lit(num_blocks - 1))),
        )

    (query_sets, row_block, all_row_blocks), (
        corpus_sets,
        col_block,
        all_col_blocks,
    ) = partition_topic_sets(hits), partition_topic_sets(topics)
    related_counts = (
        query_sets.select(
            "topic_set", row_block.alias("row"), all_col_blocks.alias("column")
        )
        .groupBy("row", "column")
        .cogroup(
            corpus_sets.select(
                "*", all_row_blocks.alias("row"), col_block.alias("column")
            ).groupBy("row", "column")
        )
        .applyInArrow(_count_overlapping, "topic_set array<int>, count bigint")
        .groupBy("topic_set")
        .agg((F.sum("count") - 1).alias("related_count"))
        .filter(col("related_count") > 0)
    )
    joined = LookupTable.measured(related_counts).attach_to(
        hits.select("*", topic_set), "topic_set"
    )
    return joined.select(*hits.columns, "related_count")


def with_suggestions(
    hits: DataFrame, topic_mixes: DataFrame, n: int, threshold: float = TOPIC_THRESHOLD
) -> DataFrame:
    """Add ``suggested``: the ``n`` other paragraphs with the largest share of the hit's first topic."""
    assignments = topic_mixes.select(
        "label", inline(rank_topic_shares(col("shares"), threshold))
    )
    exemplars = (
        top_n_per_group(
            assignments, ["topic"], [desc("share"), col("label")], n + 1, "rank"
        )
        .groupBy("topic")
        .agg(collect_in_order(col("label"), col("rank")).alias("typical"))
    )
    joined = LookupTable.measured(exemplars).attach_to(
        hits.withColumn("topic", get("topics", 0)), "topic"
    )
    other_labels = array_remove("typical", col("label"))
    return joined.select(*hits.columns, F.slice(other_labels, 1, n).alias("suggested"))


def _top_matches_in_batch(
    batch: pa.RecordBatch, request_ids: np.ndarray, profiles: np.ndarray, n: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's top ``n`` rows per request, excluding its hits. ``request_ids`` must be sorted ascending."""
    labels = batch["label"]
    shares = as_matrix(batch["shares"], profiles.shape[1])
    hit_row_idx = batch["hit_of"].value_parent_indices().to_numpy()
    hit_request_idx = np.searchsorted(request_ids, batch["hit_of"].flatten().to_numpy())
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(shares))
    for start in range(0, len(profiles), chunk_size):
        scores = np.einsum("pt,rt->pr", profiles[start : start + chunk_size], shares)
        in_chunk = (start <= hit_request_idx) & (hit_request_idx < start + chunk_size)
        scores[hit_request_idx[in_chunk] - start, hit_row_idx[in_chunk]] = 0
        request_idx, row_idx = top_k_per_row(scores, labels, n)
        yield pa.record_batch(
            {
                "request_id": request_ids[start + request_idx],
                "label": labels.take(row_idx),
                "score": scores[request_idx, row_idx],
            }
        )


def _score_profile_candidates(
    topic_mixes: DataFrame, hits: DataFrame, profiles: DataFrame, n: int
) -> DataFrame:
    """Score all paragraphs against a bounded set of profiles, keeping each batch's top ``n`` per request."""
    profile_table = profiles.toArrow().sort_by("request_id")
    profiles_bc = topic_mixes.sparkSession.sparkContext.broadcast(
        (
            profile_table["request_id"].to_numpy(),
            np.array(profile_table["profile"].to_pylist()),
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_ids, profile_matrix = profiles_bc.value
        for batch in batches:
            if batch.num_rows and len(request_ids):
                yield from _top_matches_in_batch(batch, request_ids, profile_matrix, n)

    profile_requests = broadcast(profiles.select("request_id"))
    requests_by_label = (
        hits.join(profile_requests, "request_id")
        .groupBy("label")
        .agg(collect_list("request_id").alias("hit_of"))
    )
    joined = LookupTable.measured(requests_by_label).attach_to_unique(
        topic_mixes, "label", "left"
    )
    return joined.mapInArrow(
        score_batches, "request_id bigint, label string, score double"
    )


def find_matches_by_topic_mix(
    hits: DataFrame, topic_mixes: DataFrame, n: int
) -> DataFrame:
    """Return each request's top ``n`` non-hit paragraphs by similarity to the weighted mean shares of its hits."""
    topic_mixes, hit_lookup = topic_mixes.filter(isnotnull("shares")).select(
        "label", "shares"
    ), LookupTable.measured(hits)
    profiles, totals = materialize_with_metrics(
        hit_lookup.attach_to_unique(topic_mixes, "label")
        .select("request_id", "hit", posexplode("shares").alias("topic", "share"))
        .groupBy("request_id", "topic")
        .agg((F.sum(col("hit") * col("share")) / F.sum("hit")).alias("share"))
        .groupBy("request_id")
        .agg(collect_in_order(col("share"), col("topic")).alias("profile")),
        requests=count("*"),
    )
    num_passes = max(1, math.ceil(totals["requests"] / _PROFILES_PER_PASS))
    candidates = (
        _score_profile_candidates(
            topic_mixes,
            hit_lookup.frame,
            profiles.filter(pmod(F.hash("request_id"), num_passes) == pass_idx),
            n,
        )
        for pass_idx in range(num_passes)
    )
    scores = reduce(DataFrame.union, candidates)
    top_matches = top_n_per_group(
        scores, ["request_id"], score_sort_keys("score", "label"), n, "match_rank"
    )
    return top_matches.select("request_id", "match_rank", "label", "score")
