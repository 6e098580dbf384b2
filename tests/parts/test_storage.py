"""Round-trip tests for directory trees and stored tables."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit
from paraloom.plans.topics import topic_lists
from paraloom.runtime import create_small_dataframe
from paraloom.sources.batch_tables import UpsertTable
from paraloom.sources.sharded_table import ShardedTable
from paraloom.sources.sinks import read_json_lines
from paraloom.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    read_output_lines,
)


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key", "key string, value int", snapshot_interval=3
    )
    expected = []
    for batch_id, keys in enumerate(["aab", "bc", "a", "dd", "cd"]):
        rows, previous_rows = [(key, batch_id) for key in keys], expected
        table.upsert(create_small_dataframe(spark, rows, table.schema), batch_id)
        expected = [row for row in previous_rows if row[0] not in keys] + rows
        assert_same_rows(table.read(), expected)

    assert not any(
        "batch=00000002" in path for path in table.read_unmerged().inputFiles()
    )
    (tmp_path / "batch=00000004" / "_SUCCESS").unlink()
    assert table.next_batch() == 4
    assert_same_rows(table.read(), previous_rows)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id", "id bigint", snapshot_interval=1)
    for batch_id, row_count in enumerate([50_000, 1, 1, 40_000]):
        assert not (tmp_path / "snapshots").exists()
        table.upsert(spark.range(row_count), batch_id)
    assert table.read_unmerged().count() == 50_000


def test_sharded_table_prunes_shards_by_lookup_key(spark, settings, tmp_path):
    rows = [(f"it's\\ 中{number % 50}", number) for number in range(200)]
    table = ShardedTable(
        spark, str(tmp_path / "table"), "word", "word string, number int"
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_small_dataframe(spark, [("stale", 0)], table.schema))
    settings({"spark.sql.shuffle.partitions": 7})
    table.replace(create_small_dataframe(spark, rows, table.schema))
    settings({"spark.sql.shuffle.partitions": 2})

    matched_df = table.read_for(create_small_dataframe(spark, rows[:1], table.schema))
    assert_same_rows(matched_df, rows[::50])
    assert_same_rows(table.read(), rows)
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 7)
    assert "EqualTo(word," in get_query_plan(matched_df)


def test_lookup_with_many_keys_still_prunes_shards(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path), "word", "word string")
    table.replace(spark.range(12_000).select(col("id").cast("string").alias("word")))
    keys_df = spark.read.parquet(str(tmp_path / "shards=4" / "shard=1"))
    matched_df = table.read_for(keys_df)
    assert matched_df.count() == keys_df.count() > 2_001
    assert all("shard=1" in path for path in matched_df.inputFiles())


def test_hot_key_shard_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    table = ShardedTable(spark, str(tmp_path), "word", "word string, id bigint")
    table.replace(spark.range(40_000, numPartitions=4).withColumn("word", lit("hot")))
    assert table.read().count() == 40_000 and len(table.read().inputFiles()) == 4


def test_topic_lists_are_published_as_json_and_text(spark, tables_with, tmp_path):
    tables = tables_with(
        topic_mixes=[("a/1", [0.1, 0.3, 0.3, 0.05, 0.25]), ("a/2", None)]
    )
    for threshold, topics, text in ((0.1, [2, 1, 4], "2,1,4"), (0.25, [2, 1], "2,1")):
        result_df = topic_lists(spark, tables.folder, str(tmp_path), threshold)
        published_df = read_json_lines(
            spark, str(tmp_path / "document-topic"), result_df.schema
        )
        assert (
            collect_rows(published_df)
            == collect_rows(result_df)
            == [("a/1", topics), ("a/2", [])]
        )
        assert read_output_lines(tmp_path / "document-topic-text") == [
            f"a/1\t{text}",
            "a/2\t",
        ]
