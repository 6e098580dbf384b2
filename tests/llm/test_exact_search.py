import numpy as np
import pytest
from pyspark.sql.functions import col

from paraloom.llm.exact_search import quantize, top_inner_products
from tests.llm.plain import table, with_clashing_columns
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
INVALID_ROWS = [(None, [9, 9]), (-1, None), (-2, [9, None]), (-3, [2**40])]


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in {(query_id, tuple(vector)) for query_id, vector in queries}:
        eligible = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_values", [4_000, 1 << 21])
def test_matches_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(1500, 40)) * 40 / np.arange(1, 41)).astype(int).tolist()
        )
    )
    rows += [(2000 + n, rows[0][1]) for n in range(30)]
    rows += [
        rows[100],
        (100, rows[7][1]),
        (3000, [0] * 40),
        (3100, []),
        (3200, [50, -50]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows + INVALID_ROWS, VECTORS_SCHEMA)
    )
    is_query = (col("vec_id") % 100 == 0) | ~(col("vec_id") >= 0).eqNullSafe(True)
    result_df = top_inner_products(
        vectors_df.filter(is_query), vectors_df, 5, block_values=block_values
    )
    assert_same_rows(
        result_df,
        brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 5),
    )
    assert "Join" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)


@pytest.mark.parametrize("count", [2, 100])
def test_scores_are_exact_beyond_double_precision(spark, count):
    rows = [(n, [2**31, n % 7 + n // 30]) for n in range(40)]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, count),
        brute_force_top_k(rows, rows, count),
    )


def test_quantize_floors_and_returns_null_for_unrepresentable_values(spark):
    vectors_df = table(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "v array<float>",
    )
    assert collect_rows(vectors_df.select(quantize(col("v"), 64))) == [
        ([32, -1, None, None, None, None],)
    ]


def test_empty_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    one_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        collect_rows(top_inner_products(empty_df, one_row_df))
        == collect_rows(top_inner_products(one_row_df, empty_df))
        == []
    )
