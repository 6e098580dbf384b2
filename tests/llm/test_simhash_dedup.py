import random

import numpy as np
import pytest

from paraloom.llm import queries
from paraloom.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    compute_spanning_edges,
)
from paraloom.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm import plain
from tests.llm.plain import CLASHING_NAMES, generate_text, table, with_clashing_columns
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

ROWS = [
    *(
        (50 - n, f"{generate_text('story', 300)} {generate_text(n, 2)}")
        for n in range(30)
    ),
    (1, "Two Words"),
    (2, " two\n\twords "),
    (3, "É b c"),
    (4, "é b c"),
    (5, "an even number votes"),
    (6, None),
    (7, ""),
    (8, " \r\n"),
    *[(9, generate_text(9, 40))] * 2,
    (9, generate_text(10, 40)),
    (11, generate_text(11, 10_000)),
    (None, generate_text(10, 40)),
    (None, generate_text(12, 40)),
]


def test_groups_match_brute_force(spark):
    groups = collect_rows(
        find_near_duplicate_groups(with_clashing_columns(table(spark, ROWS)))
    )
    assert_same_rows(
        [(doc_id, simhash % 2**64, group) for doc_id, simhash, group in groups],
        plain.simhash_groups(ROWS),
    )


def test_keeps_exactly_one_row_per_group(spark):
    representatives = {
        row
        for row, (doc_id, _, group) in zip(ROWS, plain.simhash_groups(ROWS))
        if doc_id == group
    }
    deduplicated_df = drop_near_duplicates(with_clashing_columns(table(spark, ROWS)))
    assert_same_rows(
        deduplicated_df, [(*row, *CLASHING_NAMES) for row in representatives]
    )


@pytest.mark.parametrize(
    ("max_distance", "stripe_rows"), [(1, 2048), (3, 2048), (3, 4), (6, 16)]
)
def test_edges_yield_same_components_as_brute_force(spark, max_distance, stripe_rows):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + (rng.random() < 0.2))
            )
            fingerprints.add(fingerprint)
    nodes = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges_df = find_near_duplicate_edges(
        table(spark, [(node,) for node in nodes], "node bigint"),
        max_distance,
        stripe_rows,
    )
    roots = dict(zip(*compute_spanning_edges(*np.array(collect_rows(edges_df)).T)))
    expected = plain.min_reachable_ids(
        nodes, plain.hamming_adjacency_matrix(nodes, max_distance)
    )
    assert [roots.get(node, node) for node in nodes] == expected


def test_component_root_is_min_node_for_chain_and_star_graphs(spark, nothing_is_small):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert_same_rows(find_component_roots(table(spark, edges, EDGE_SCHEMA)), expected)


def test_job_matches_reference_on_corpus(spark, corpus_dir):
    result_df = queries.simhash_dedup(spark, corpus_dir)
    assert_schema(result_df, "doc_id bigint, fingerprint string, component_id bigint")
    groups = plain.simhash_groups(
        plain.stored(corpus_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        result_df,
        [(doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in groups],
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(table(spark, []))) == []
