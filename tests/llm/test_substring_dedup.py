import pytest

from paraloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.plain import (
    CLASHING_NAMES,
    generate_text,
    table,
    with_clashing_columns,
    remove_repeated_substrings,
)
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows

PASSAGE = generate_text("passage", 35)
ROWS = [
    (1, f"\n {generate_text(1, 50)}\n{PASSAGE}\r\n{generate_text(2, 9)} "),
    (2, PASSAGE.replace(" ", "\t\v \f")),
    (3, PASSAGE.rsplit(" ", 1)[0]),
    (4, PASSAGE.upper()),
    (5, PASSAGE.replace(" ", "\xa0", 1) + " end"),
    (6, f"{generate_text(6, 40)} 中 {generate_text(6, 40)}"),
    (7, "é " * 35),
    (8, "la " * 36),
    (9, "tick tock " * 18),
    (10, f"{generate_text(10, 30_000)} {PASSAGE}"),
    (11, None),
    (12, ""),
    (13, " \n "),
    *[(14, generate_text(14, 60))] * 2,
    (14, generate_text(15, 60)),
    (None, generate_text(16, 60)),
    (None, f"{PASSAGE} {generate_text(17, 3)}"),
    *(
        (
            100 + n,
            f"{generate_text(100 + n, 30)} {generate_text('shared', 20 + n)} {generate_text(200 + n, 30)}",
        )
        for n in range(30)
    ),
]


@pytest.mark.parametrize("bucket_runs", [3, 1000])
def test_matches_reference_and_reuses_shuffle_exchange(
    spark, nothing_is_small, bucket_runs
):
    cleaned_df = remove_repeated_passages(
        with_clashing_columns(table(spark, ROWS)), bucket_runs=bucket_runs
    )
    expected = [
        (doc_id, text, *CLASHING_NAMES, *counts)
        for doc_id, text, *counts in remove_repeated_substrings(ROWS, 35)
    ]
    assert_same_rows([row[:-1] for row in cleaned_df.collect()], expected)
    assert "ReusedExchange" in get_query_plan(cleaned_df)


def test_handles_minimiser_ties_with_two_word_vocabulary(spark):
    rows = [(n, generate_text(n, 80, vocabulary=2)) for n in range(20)]
    cleaned_df = remove_repeated_passages(
        table(spark, rows), 14, minimiser_words=3, bucket_runs=40
    )
    assert_same_rows(
        cleaned_df.drop("removed_spans"), remove_repeated_substrings(rows, 14)
    )


def test_reports_removed_spans_and_overwrites_existing_output_columns(spark):
    rows = [(1, "a b\nc  d e a b", "old"), (2, "x  c d y", "old")]
    documents_df = table(spark, rows, "name int, body string, N_Words string")
    cleaned_df = remove_repeated_passages(
        documents_df, 2, id_column="name", text_column="body"
    )
    assert cleaned_df.columns == [
        "name",
        "body",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(cleaned_df.collect()) == [
        (1, "e ", 7, 6, [(0, 4), (5, 2)]),
        (2, "x  y", 4, 2, [(1, 2)]),
    ]


def test_empty_input(spark):
    assert collect_rows(remove_repeated_passages(table(spark, []))) == []
