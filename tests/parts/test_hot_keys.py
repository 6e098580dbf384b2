"""Joins and rankings stay correct and balanced across partitions when a hot key holds most of the rows."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from paraloom.models.term_matrix import TermMatrix, get_term_scales
from paraloom.operators.features import TermFrequencies
from paraloom.operators.joins import LookupTable, salted_join
from paraloom.operators.ranking import number_rows, top_n_per_group
from paraloom.operators.topic_search import paragraph_topics, with_related_count
from paraloom.options import WORD_COUNTS
from paraloom.runtime import BROADCAST_LIMIT_SETTING, create_small_dataframe
from paraloom.sources.tables import read_paragraphs
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark, nothing_is_small, settings):
    settings({"spark.sql.shuffle.partitions": 16})
    row_id = col("id")
    key = when(row_id % 3 > 0, 0).otherwise(row_id % 1000)
    return spark.range(ROW_COUNT).select(
        key.alias("key"), "id", (row_id * 7919 % 13).alias("score")
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    rows = rows.withColumn("key", nullif("key", lit(9)))
    lookup_df = create_small_dataframe(
        spark,
        [(0, "hot"), (0, "hot again"), (3, "cold"), (None, "null")],
        "key int, name string",
    )
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], how),
        collect_rows(rows.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    assert (
        max_partition_size(salted_join(rows, spark.range(1000).toDF("key"), ["key"]))
        < ROW_COUNT / 3
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, rows, settings):
    lookup = LookupTable.measured(
        spark.range(100).select(
            col("id").alias("key"), repeat(lit("x"), 1000).alias("x")
        )
    )
    for limit, is_broadcast in ((200_000, True), (100_000, False)):
        settings({BROADCAST_LIMIT_SETTING: limit})
        assert (
            "SortMergeJoin" not in get_query_plan(lookup.attach_to(rows, "key"))
        ) == is_broadcast


def test_removing_many_keys_shuffles_few_retained_rows(spark, nothing_is_small):
    keys_to_remove = LookupTable.measured(spark.range(0, ROW_COUNT, 10))
    retained_df = keys_to_remove.remove_from_unique(
        spark.range(ROW_COUNT, numPartitions=1), "id"
    )
    assert sorted(collect_rows(retained_df)) == [
        (row_id,) for row_id in range(ROW_COUNT) if row_id % 10
    ]
    assert max_partition_size(retained_df) > 0.89 * ROW_COUNT


@pytest.mark.parametrize("sets_per_block", [40, 20_000])
def test_related_counts_match_brute_force_for_long_topic_lists(spark, sets_per_block):
    rng = np.random.default_rng(0)
    distributions = [
        rng.dirichlet([0.01 if i % 4 else 2.0] * 50).tolist() for i in range(200)
    ] + [None]
    distributions_df = create_small_dataframe(
        spark,
        [(str(i), row) for i, row in enumerate(distributions)],
        "label string, shares array<double>",
    )
    topics_df = paragraph_topics(distributions_df, threshold=0.01)
    topics_by_label = dict(collect_rows(topics_df))
    assert max(map(len, topics_by_label.values())) > 30
    expected_counts = {
        label: sum(bool(set(topics) & set(other)) for other in topics_by_label.values())
        - 1
        for label, topics in topics_by_label.items()
    }
    related_df = with_related_count(topics_df, topics_df, sets_per_block).select(
        "label", "related_count"
    )
    assert_same_rows(related_df, [row for row in expected_counts.items() if row[1] > 0])


def expected_row_numbers(df) -> list[tuple]:
    sorted_rows = sorted(collect_rows(df), key=lambda row: (row[0], -row[2], row[1]))
    return [
        (*row, row_number)
        for _, group in groupby(sorted_rows, lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    ]


def test_number_rows_distributes_hot_key_across_partitions(rows):
    numbered_df = number_rows(rows, ["key"], [desc("score"), col("id")], "number")
    assert_same_rows(numbered_df, expected_row_numbers(rows))
    assert max_partition_size(numbered_df) < ROW_COUNT / 3


def test_number_rows_applies_tiebreakers_excluded_from_range_partitioning(rows):
    numbered_df = number_rows(
        rows.repartition(5), ["key"], [desc("score")], "number", ties=[col("id")]
    )
    assert_same_rows(numbered_df, expected_row_numbers(rows))


@pytest.mark.parametrize("count", [3, 5_000])
def test_top_n_per_group_with_small_and_large_limits(rows, count):
    top_df = top_n_per_group(rows, ["key"], [desc("score"), col("id")], count, "rank")
    assert_same_rows(
        top_df, [row for row in expected_row_numbers(rows) if row[-1] <= count]
    )


def test_model_join_does_not_reshuffle_cached_blocks(
    spark, odd_tables, nothing_is_small
):
    paragraphs = read_paragraphs(spark, odd_tables.folder)
    vectors = get_term_scales(TermFrequencies.of(paragraphs, WORD_COUNTS), WORD_COUNTS)
    with TermMatrix.of_frequencies(paragraphs, WORD_COUNTS).cached_for(
        vectors
    ) as matrix:
        matrix.source.count()
        lengths_df = matrix.per_paragraph(
            vectors, lambda block, ones: {"sum": block.times(ones)[:, 0]}, "sum double"
        )
        plan_above_cache = get_query_plan(lengths_df).split("InMemoryRelation")[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert_same_rows(
            lengths_df,
            [(label, float(len(words))) for label, words in odd_tables.archive.items()],
        )
