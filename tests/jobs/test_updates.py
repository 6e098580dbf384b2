"""Stored files and features stay consistent with the change log, whether it is batched, streamed or replayed."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from paraloom.plans import streams, updates
from paraloom.sources.file_stores import LatestChangeStore
from paraloom.sources.tables import read_table
from paraloom.sources.word_store import WordStore
from tests.support import odd_rows, plain_models, plain_text
from tests.support.compare import assert_schema, assert_same_rows, collect_rows


def get_latest_changes(tables) -> dict[str, tuple]:
    sorted_changes = sorted(
        tables.rows("file_changes"), key=lambda row: (row[3], row[0])
    )
    return {
        path: (change_id, kind, raw)
        for change_id, path, kind, _, _, raw in sorted_changes
    }


def current_files(tables) -> dict[str, bytes | None]:
    changes = get_latest_changes(tables)
    unchanged_files = {
        path: raw for path, raw in tables.files.items() if path not in changes
    }
    return unchanged_files | {
        path: raw for path, (_, kind, raw) in changes.items() if kind == "put"
    }


def current_features(tables) -> list[tuple]:
    paragraphs = plain_text.ingest(current_files(tables), tables.dictionary)
    return plain_models.hashed_feature_rows(
        {label: words for label, _, words in paragraphs}
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_merge_is_idempotent_and_independent_of_batching(
    spark, odd_tables, tmp_path, batches
):
    for _ in range(2):
        updates.merge_file_changes(spark, odd_tables.folder, str(tmp_path), batches)
        merged = pq.read_table(
            tmp_path / "merged-files", columns=["file_path", "raw_bytes"]
        )
        assert_same_rows(collect_rows(merged), current_files(odd_tables).items())


def test_incremental_refresh_matches_full_recompute(spark, tables):
    result = updates.refresh_search_index(spark, tables.folder)
    assert_schema(result, "label string, bucket bigint, tf bigint, tfidf double")
    assert_same_rows(result, current_features(tables))


def test_refresh_skips_unchanged_files_and_is_idempotent(
    spark, odd_tables, tables_with, tmp_path
):
    initial_tables = tables_with(file_changes=odd_rows.ROWS["file_changes"][:6])
    updates.refresh_search_index(spark, initial_tables.folder, str(tmp_path))
    tables_without_files = tables_with(html_files=[])
    for _ in range(2):
        result = updates.refresh_search_index(
            spark, tables_without_files.folder, str(tmp_path)
        )
        assert_same_rows(result, current_features(odd_tables))


def test_changes_are_applied_without_reading_stored_contents(
    spark, odd_tables, tmp_path
):
    store = LatestChangeStore(spark, str(tmp_path))
    changes = read_table(spark, odd_tables.folder, "file_changes")
    changed_file_count = store.apply(changes)
    (tmp_path / "versions" / "batch=00000000" / "_SUCCESS").unlink()
    assert store.apply(changes) == 0
    for part_file in (tmp_path / "batch=00000000").glob("part-*"):
        part_file.write_bytes(b"made unreadable for the test")
    assert store.apply(changes) == 0
    assert (
        store.apply(changes.withColumn("change_id", col("change_id") + 1000))
        == changed_file_count
    )


def test_change_stream_keeps_paragraphs_from_latest_file_versions(spark, tables):
    result = streams.stream_file_paragraphs(spark, tables.folder)
    assert_schema(
        result, "label string, change_id bigint, paragraph string, words array<string>"
    )
    expected = [
        (label, change_id, paragraph, words)
        for path, (change_id, kind, raw) in get_latest_changes(tables).items()
        for label, paragraph, words in plain_text.ingest({path: raw}, tables.dictionary)
        if kind == "put"
    ]
    assert_same_rows(result, expected)


def test_reindex_after_dictionary_change_does_not_need_source_files(
    spark, tables_with, tmp_path
):
    word_lists = {
        "lexicon": [
            ("山水", "main"),
            ("天地", "main"),
            (" 山水天", "ext"),
            ("山水", "ext"),
            ("的了", None),
            ("", "ext"),
        ],
        "stop_words": [("的",), ("了",)],
    }
    pages = ["山水天地 山水 x", "山水天地 山水 x", "的了", "天地"]
    files = [(f"s/{i}", "s", None, page.encode()) for i, page in enumerate(pages)]
    tables = tables_with(html_files=files, **word_lists)
    expected = [
        ("山水", False, 4, 2, 2, 2),
        ("天地", False, 3, 1, 3, 1),
        ("山水天", True, 0, 2, 0, 2),
        ("地", False, 0, 2, 0, 2),
        ("的了", True, 0, 1, 0, 1),
    ]
    for data_dir in (tables.folder, tables_with(html_files=[], **word_lists).folder):
        assert_same_rows(
            updates.reindex_after_dictionary_change(spark, data_dir, str(tmp_path)),
            expected,
        )
    assert [
        pq.read_table(batch).num_rows
        for batch in sorted((tmp_path / "word-store").iterdir())
    ] == [4, 3]
    features = WordStore(spark, str(tmp_path / "word-store")).features()
    assert_same_rows(features, plain_models.hashed_feature_rows(tables.site_words))
