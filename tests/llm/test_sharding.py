import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from paraloom.llm import queries
from paraloom.llm.sharding import assign_shards, write_shards
from tests.llm.plain import CLASHING_NAMES, stored, table, with_clashing_columns
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

SOURCES_SCHEMA = "doc_id bigint, source string"
ROWS = [
    (n, ["hot", "hot", "hot", "web", None, "hot", "web", f"s{n % 3}"][n % 8])
    for n in range(997)
]


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        len(assignments) // n_shards,
        len(assignments) // n_shards + 1,
    }
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_shards_are_stratified_by_source(spark, nothing_is_small):
    rows = ROWS + [(None, "web")] * 20 + [(5, "hot")] * 20
    sharded_rows = collect_rows(
        assign_shards(with_clashing_columns(table(spark, rows, SOURCES_SCHEMA)), 7)
    )
    assert_same_rows(
        [row[:-2] for row in sharded_rows], [(*row, *CLASHING_NAMES) for row in rows]
    )
    assert_balanced_and_contiguous([row[-2:] for row in sharded_rows], 7)
    source_shard_counts = Counter((row[1], row[-2]) for row in sharded_rows)
    for source, count in Counter(source for _, source in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - count / 7) <= 2
            for shard in range(7)
        )


def test_assignment_depends_on_seed_but_not_input_order(spark):
    baseline = set(
        collect_rows(assign_shards(table(spark, ROWS, SOURCES_SCHEMA), 4, seed=1))
    )
    assert baseline == set(
        collect_rows(
            assign_shards(
                table(spark, ROWS[::-1], SOURCES_SCHEMA).repartition(5), 4, seed=1
            )
        )
    )
    assert (
        len(
            baseline
            & set(
                collect_rows(
                    assign_shards(table(spark, ROWS, SOURCES_SCHEMA), 4, seed=2)
                )
            )
        )
        < 20
    )


def test_handles_fewer_rows_than_shards_and_overwrites_existing_shard_column(spark):
    sharded_df = assign_shards(
        table(spark, ROWS[:3], SOURCES_SCHEMA).withColumn("shard", lit("old")), 8
    )
    assert_schema(sharded_df, f"{SOURCES_SCHEMA}, shard int, slot bigint")
    assert_balanced_and_contiguous([row[-2:] for row in collect_rows(sharded_df)], 8)


def test_job_shards_corpus_and_files_are_written_in_slot_order(
    spark, corpus_dir, tmp_path
):
    result_df = queries.stratified_shards(spark, corpus_dir)
    assert_schema(
        result_df,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    )
    documents = stored(corpus_dir, "documents", "doc_id", "text")
    rows = collect_rows(result_df)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in documents
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_and_contiguous([row[4:6] for row in rows], 8)

    write_shards(result_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(rows) // 8))


def test_empty_input(spark):
    assert collect_rows(assign_shards(table(spark, [], SOURCES_SCHEMA), 8)) == []


def test_untyped_nulls_and_maps_pass_through(spark):
    df = table(spark, [(1, "web")], SOURCES_SCHEMA)
    df = df.withColumns({"unset": lit(None), "tags": create_map(lit("a"), lit(1))})
    assert tuple(assign_shards(df, 2).first()) == (1, "web", None, {"a": 1}, 0, 0)
