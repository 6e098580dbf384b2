"""Streaming jobs that keep a collection's paragraphs and vocabulary up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, inline

from paraloom.functions.arrays import term_counts
from paraloom.functions.terms import smoothed_idf
from paraloom.operators.segmenter import Segmenter
from paraloom.options import TextOptions
from paraloom.sources.batch_tables import UpsertTable
from paraloom.sources.file_stores import ParagraphStore
from paraloom.sources.tables import clean_paragraphs
from paraloom.streaming.job import StreamJob

# Sentinel word appended to every paragraph, so the paragraph count shares the word counts' state and table.
# It cannot collide with a real word, since those are never empty.
_PARAGRAPH_COUNT_KEY = ""


def paragraph_table_job(
    changes: DataFrame,
    segmenter: Segmenter,
    output_root: str,
    options: TextOptions = TextOptions(),
) -> StreamJob:
    """Upsert and delete the paragraphs of changed files in ``paragraphs/``."""
    store = ParagraphStore(
        changes.sparkSession, f"{output_root}/paragraphs", segmenter, options
    )
    return StreamJob(
        changes, output_root, lambda batch_df, _: store.apply(batch_df), store.read
    )


def word_frequency_job(archive: DataFrame, output_root: str) -> StreamJob:
    """Count words in a stateful aggregation, and upsert each micro-batch's updated counts into ``word-counts/``."""
    counts_per_paragraph = term_counts(array_append("words", _PARAGRAPH_COUNT_KEY))
    word_counts = (
        clean_paragraphs(archive)
        .select("fetched_at", inline(counts_per_paragraph).alias("word", "occurrences"))
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("df"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    schema = "word string, occurrences bigint, df bigint, first_seen timestamp, last_seen timestamp"
    table = UpsertTable(
        archive.sparkSession, f"{output_root}/word-counts", "word", schema
    )

    def read_result() -> DataFrame:
        stored = table.read()
        is_total = col("word") == _PARAGRAPH_COUNT_KEY
        idf = smoothed_idf(col("df"), stored.filter(is_total).select("df").scalar())
        return stored.filter(~is_total).select(
            "word", "occurrences", "df", idf.alias("idf"), "first_seen", "last_seen"
        )

    return StreamJob(
        word_counts, output_root, table.upsert, read_result, output_mode="update"
    )
