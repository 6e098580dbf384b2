"""Assign topics to a paragraph based on its topic shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from paraloom.functions.arrays import array_or_empty
from paraloom.options import TOPIC_THRESHOLD

NO_TOPIC = -1


def rank_topic_shares(
    shares: Column, threshold: float | Column = TOPIC_THRESHOLD
) -> Column:
    """Return ``(share, topic)`` for each share strictly above the threshold, descending by share, then by topic."""
    pairs = transform(
        array_or_empty(shares),
        lambda share, topic: struct(share.alias("share"), topic.alias("topic")),
    )
    return sort_array(
        F.filter(pairs, lambda pair: pair["share"] > threshold), asc=False
    )


def topic_list(shares: Column, threshold: float | Column = TOPIC_THRESHOLD) -> Column:
    """Return the topic IDs from ``rank_topic_shares``, or an empty array if ``shares`` is null."""
    return rank_topic_shares(shares, threshold)["topic"]


def dominant_topic(shares: Column, threshold: float = TOPIC_THRESHOLD) -> Column:
    return coalesce(get(topic_list(shares, threshold), 0), lit(NO_TOPIC))


def format_topic_list(topics: Column) -> Column:
    return array_join(topics.cast("array<string>"), ",")
