"""Streaming jobs for topic scoring, daily topic trends and online training."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paraloom.functions.dates import utc_day
from paraloom.functions.shares import rank_topic_shares
from paraloom.models.publishing import model_folder
from paraloom.models.scoring import TopicScorer
from paraloom.models.topic_model import TopicModel
from paraloom.models.training import update_topic_model
from paraloom.operators.topic_search import with_topic_list
from paraloom.options import (
    COUNT_TRAINING,
    TOPIC_THRESHOLD,
    WORD_COUNTS,
    TrainingOptions,
)
from paraloom.runtime import repartition_if_small
from paraloom.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    batch_folder,
    list_completed_batches,
)
from paraloom.sources.tables import clean_paragraphs
from paraloom.streaming.job import StreamJob

# Sentinel topic for the row that counts all of a day's paragraphs, with or without topics.
_DAILY_TOTAL_TOPIC = -1
_JOIN_SIDES = pd.Index(["left", "right"])
_JOIN_STATE_SCHEMA = "keys array<string>, left array<string>, right array<string>"
STATE_BUCKETS = 1024


def scoring_job(
    archive: DataFrame,
    model: TopicModel,
    output_root: str,
    threshold: float = TOPIC_THRESHOLD,
) -> StreamJob:
    """Append each paragraph's shares and topics to ``document-topic/``, using the model's frozen IDF."""
    scorer = TopicScorer(model)
    schema = "label string, shares array<double>, topics array<int>"
    assignments = AppendTable(
        archive.sparkSession, f"{output_root}/document-topic", schema
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignments.append(
            with_topic_list(
                scorer.shares(repartition_if_small(batch_df, "label")), threshold
            ),
            batch_id,
        )

    return StreamJob(
        clean_paragraphs(archive).select("label", "words"),
        output_root,
        store_batch,
        assignments.read,
    )


def _join_with_state(
    _: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    pairs_by_key = {key: pair for key, *pair in zip(*(state.getOption or ()))}
    for pdf in pdf_iter:
        for key, side, payload in zip(
            *(pdf[name].tolist() for name in ("key", "side", "half"))
        ):
            pairs_by_key.setdefault(key, [None, None])[side] = payload
    if unmatched := [
        (key, *pair) for key, pair in pairs_by_key.items() if None in pair
    ]:
        state.update(tuple(map(list, zip(*unmatched))))
    else:
        state.remove()
    if matched := [pair for pair in pairs_by_key.values() if None not in pair]:
        yield pd.DataFrame(matched, columns=_JOIN_SIDES)


def join_once(
    left: DataFrame, right: DataFrame, join_key: str, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Inner-join two streams on a ``join_key`` that is unique in each, and return the non-key columns.

    Rows are buffered in state with no timeout and evicted once matched. Spark's stream-stream join retains both
    sides indefinitely unless a watermark lets it drop late rows. Rows are buffered as JSON that Python never parses.

    Python call overhead far exceeds the per-row cost, so keys are hashed into ``buckets`` that share one state entry
    and one call. A micro-batch rewrites every bucket it touches. The bucket count must not change across restarts.
    """
    sides = (left, right)
    left_json, right_json = (
        df.select(
            col(join_key).cast("string"),
            lit(side),
            to_json(struct(*df.drop(join_key).columns)),
        )
        for side, df in enumerate(sides)
    )
    combined = (
        left_json.union(right_json)
        .toDF("key", "side", "half")
        .withColumn("bucket", pmod(xxhash64("key"), buckets))
    )
    output_schema = "left string, right string"
    by_bucket = combined.groupBy("bucket")
    matched = by_bucket.applyInPandasWithState(
        _join_with_state,
        output_schema,
        _JOIN_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_sides = (
        from_json(name, df.drop(join_key).schema).alias(name)
        for name, df in zip(matched.columns, sides)
    )
    return matched.select(*parsed_sides).select("left.*", "right.*")


def trend_job(
    archive: DataFrame,
    topic_mixes: DataFrame,
    output_root: str,
    threshold: float = TOPIC_THRESHOLD,
    buckets: int = STATE_BUCKETS,
) -> StreamJob:
    """Join both streams on label, and upsert each topic's daily totals into ``daily-topics/``.

    Either side may arrive arbitrarily late, so there is no watermark. The state holds only unmatched labels,
    each with its fetch day or its top topic shares.
    """
    days = archive.where(isnotnull("fetched_at")).select(
        "label", utc_day(col("fetched_at")).alias("fetch_day")
    )
    topics = topic_mixes.select(
        "label", rank_topic_shares(col("shares"), threshold).alias("topics")
    )
    schema = "fetch_day date, topic int, paragraphs bigint, share_sum double"
    table = UpsertTable(
        archive.sparkSession, f"{output_root}/daily-topics", "fetch_day", schema
    )
    daily_total_entry = struct(
        lit(0.0).alias("share"), lit(_DAILY_TOTAL_TOPIC).alias("topic")
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(
            "fetch_day", inline(array_append("topics", daily_total_entry))
        ).select(
            "fetch_day",
            "topic",
            lit(1).alias("paragraphs"),
            col("share").alias("share_sum"),
        )
        grouped = increments.unionByName(table.read(before=batch_id)).groupBy(
            "fetch_day", "topic"
        )
        table.upsert(
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("paragraphs", "share_sum"))
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        daily_total = F.max("paragraphs").over(Window.partitionBy("fetch_day"))
        return (
            table.read()
            .withColumn("mean_share", col("share_sum") / col("paragraphs"))
            .withColumn("day_fraction", col("paragraphs") / daily_total)
            .where(col("topic") != _DAILY_TOTAL_TOPIC)
            .drop("share_sum")
        )

    return StreamJob(
        join_once(days, topics, "label", buckets), output_root, store_batch, read_result
    )


def training_job(
    archive: DataFrame,
    vocabulary: DataFrame,
    output_root: str,
    options: TrainingOptions = COUNT_TRAINING,
) -> StreamJob:
    """Train a topic model incrementally on a fixed vocabulary, saving it under ``lda-model/`` after each micro-batch.

    Each micro-batch starts from the previous batch's model, so replaying it does not apply the update twice.
    """
    spark = archive.sparkSession
    model_dir = model_folder(output_root)
    initial_weights = vocabulary.select(
        col("word").alias("term"),
        "word_id",
        lit(0).cast("long").alias("occurrences"),
        array_repeat(lit(options.word_prior - 1), options.topic_count).alias("weights"),
    )

    def load_latest_model(before: int | None = None) -> TopicModel:
        if batch_ids := list_completed_batches(spark, model_dir, before):
            return TopicModel.load(
                spark, batch_folder(model_dir, batch_ids[-1]), WORD_COUNTS
            )
        return TopicModel.trained(initial_weights, WORD_COUNTS, options)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_topic_model(
            load_latest_model(before=batch_id),
            repartition_if_small(batch_df, "label"),
            options,
        ).save(batch_folder(model_dir, batch_id))

    def read_result() -> DataFrame:
        return (
            load_latest_model()
            .with_probabilities()
            .select(col("term").alias("word"), "occurrences", "probabilities")
        )

    return StreamJob(
        clean_paragraphs(archive).select("label", "words"),
        output_root,
        store_batch,
        read_result,
    )
