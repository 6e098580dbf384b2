from collections import Counter

from pyspark.sql.functions import least, lit, spark_partition_id

from paraloom.llm.line_dedup import drop_common_lines
from tests.llm.plain import (
    CLASHING_NAMES,
    generate_text,
    table,
    with_clashing_columns,
    remove_common_lines,
)
from tests.support.compare import assert_same_rows, collect_rows

FOOTER = "all rights reserved."
MANY_LINES = "\n".join(f"line number {n} of a long list" for n in range(20_000))
ROWS = [
    (1, f"{FOOTER}\nown\n\n{FOOTER}\n"),
    (2, f" \t{FOOTER.upper()}\r\n"),
    (3, f"\xa0{FOOTER}"),
    (9, f"{FOOTER}\n{FOOTER}"),
    (None, FOOTER),
    (None, "no id"),
    *(
        (10 + n, "é" * 19 + "\n" + "\U0001f600" * 20 + "\n" + "ÉÉé"[n] * 25)
        for n in range(3)
    ),
    *[(20, generate_text(20, 10))] * 3,
    (20, f"{generate_text(21, 3)}\n{FOOTER[1:]}"),
    (21, generate_text(20, 10)),
    *((30 + n, f"{MANY_LINES}\nend {n}") for n in range(3)),
    (40, None),
    (41, ""),
]


def test_matches_reference(spark, nothing_is_small):
    cleaned_df = drop_common_lines(with_clashing_columns(table(spark, ROWS)))
    expected = [
        (doc_id, text, *CLASHING_NAMES, *counts)
        for doc_id, text, *counts in remove_common_lines(ROWS)
    ]
    assert_same_rows(cleaned_df, expected)


def test_keeps_line_for_max_doc_id_and_overwrites_existing_output_columns(spark):
    documents_df = table(
        spark,
        [("b", "x\nMenu\ny"), ("a", "menu"), ("c", "menu\nmenu")],
        "doc_id string, text string",
    )
    cleaned_df = drop_common_lines(
        documents_df.withColumn("n_lines", lit("old")), min_chars=4
    )
    assert_same_rows(
        cleaned_df, [("a", "", 1, 1), ("b", "x\ny", 3, 1), ("c", "menu\nmenu", 2, 0)]
    )


def test_skewed_duplicate_rows_are_split_across_partitions(
    spark, nothing_is_small, settings
):
    config_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    settings({f"spark.sql.adaptive.{key}": "1k" for key in config_keys})
    documents_df = spark.range(40_000, numPartitions=4).select(
        least("id", lit(9)), lit(FOOTER)
    )
    cleaned_df = drop_common_lines(documents_df.toDF("doc_id", "text")).select(
        "n_dropped", spark_partition_id()
    )
    dropped_counts, partition_ids = zip(*collect_rows(cleaned_df))
    assert sum(dropped_counts) == 9 and max(Counter(partition_ids).values()) < 20_000


def test_empty_input(spark):
    assert collect_rows(drop_common_lines(table(spark, []))) == []
