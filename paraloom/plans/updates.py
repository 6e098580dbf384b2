"""Batch jobs that update stored data from the crawler's change log or after a dictionary change."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, timestamp_micros, unix_micros

from paraloom.operators.changes import apply_changes
from paraloom.operators.segmenter import Segmenter, parse_word_list
from paraloom.operators.word_statistics import diff_word_counts
from paraloom.options import require
from paraloom.runtime import resolve_output_folder
from paraloom.sources.file_stores import LatestChangeStore, FeatureStore
from paraloom.sources.sinks import write_table
from paraloom.sources.tables import read_segmenter, read_table
from paraloom.sources.word_store import WordStore


def _split_log_by_period(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the change log into at most ``num_batches`` equal ``logged_at`` intervals, oldest first."""
    require(
        num_batches >= 1, f"the number of batches must be at least 1: {num_batches}"
    )
    min_us, max_us = changes.agg(
        unix_micros(F.min("logged_at")), unix_micros(F.max("logged_at"))
    ).first()
    if min_us is not None:
        interval_us = (max_us - min_us) // num_batches + 1
        for start_us in range(min_us, max_us + 1, interval_us):
            bounds = (
                timestamp_micros(lit(micros))
                for micros in (start_us, start_us + interval_us - 1)
            )
            yield changes.filter(col("logged_at").between(*bounds))


def merge_file_changes(
    spark: SparkSession, data_dir: str, output_root: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply all puts and deletes to the file table and write it, including raw bytes, to ``merged-files/``.

    The log is compacted into ``decided-changes/`` batch by batch, so the large file table is rewritten only once.
    """
    root = resolve_output_folder(spark, output_root)
    files = read_table(spark, data_dir, "html_files")
    change_store = LatestChangeStore(spark, f"{root}/decided-changes")
    for batch_df in _split_log_by_period(
        read_table(spark, data_dir, "file_changes"), batches
    ):
        change_store.apply(batch_df)
    merged = write_table(
        apply_changes(files, change_store.read()), f"{root}/merged-files"
    )
    return merged.select(
        "file_path",
        "status",
        "change_id",
        "modified_at",
        sha2("raw_bytes", 256).alias("sha256"),
    )


def refresh_search_index(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the hashed features in ``features/`` once from the saved files, then update only the changed files."""
    changes = read_table(spark, data_dir, "file_changes")
    store = FeatureStore(
        spark,
        f"{resolve_output_folder(spark, output_root)}/features",
        read_segmenter(spark, data_dir),
    )
    store.initialize(read_table(spark, data_dir, "html_files"))
    store.apply(changes)
    return store.read()


def reindex_after_dictionary_change(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Add the user dictionary to the main one, re-segment ``word-store/`` and return the words whose counts changed."""
    lexicon = read_table(spark, data_dir, "lexicon", "origin string")
    main_lexicon = lexicon.filter(col("origin") == "main")
    stop_words = read_table(spark, data_dir, "stop_words")
    store = WordStore(spark, f"{resolve_output_folder(spark, output_root)}/word-store")
    store.initialize(
        read_table(spark, data_dir, "html_files"),
        Segmenter.from_lists(main_lexicon, stop_words),
    )
    store.recut(Segmenter.from_lists(lexicon, stop_words))

    count_diff = diff_word_counts(
        store.paragraphs(as_initialized=True), store.paragraphs()
    )
    new_entries = (
        parse_word_list(lexicon)
        .subtract(parse_word_list(main_lexicon))
        .withColumn("new_entry", lit(True))
    )
    flagged_diff = count_diff.join(new_entries, "word", "left").fillna(
        {"new_entry": False}
    )
    return flagged_diff.select("word", "new_entry", *count_diff.columns[1:])
