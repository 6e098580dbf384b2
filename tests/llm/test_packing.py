import zlib
from collections import defaultdict
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paraloom.llm import queries
from paraloom.llm.cutting_stock import bucket_lengths, plan_patterns, price_patterns
from paraloom.llm.packing import (
    TOKEN_TYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from paraloom.llm.word_tokenizer import WordEncoder, WordTokenizer
from tests.llm.plain import (
    CLASHING_NAMES,
    generate_text,
    stored,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

ROWS = [
    (1, None),
    (2, ""),
    (3, "It's ΟΔΟΣ, İ e\u0301 \u0301x\xa0y \u3000 \x1c 123<|endoftext|>中\r\n\vend"),
    (4, "a " * 47),
    (5, generate_text(5, 3000)),
    *[(6, generate_text(6, 7))] * 2,
    (None, generate_text(7, 5)),
    *((10 + n, generate_text(n, n)) for n in range(15)),
]


def expected_pieces(tokenizer_dir, rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_TYPE
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return the length of each sequence, asserting that sequence ids and piece offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


def test_cached_word_encoding_matches_full_text_tokenization(tokenizer_dir):
    definition = WordTokenizer.from_file(
        tokenizer_dir / queries.WORD_TOKENIZER_FILE
    ).definition
    tokenizer = Tokenizer.from_str(definition)
    encoder = WordEncoder(definition)
    fragments = st.sampled_from(
        [*" \n\xa0aJİ\u0301\u0323\u030c\u1100\u1161.1", "'s", "<|endoftext|>"]
    ) | st.text(max_size=1)

    @given(st.lists(st.lists(fragments).map("".join)))
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_encodings_match()


def test_packs_every_token_exactly_once(spark, tokenizer_dir):
    tokenizer = WordTokenizer.from_file(tokenizer_dir / queries.WORD_TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(table(spark, ROWS)), tokenizer, 48, end_id=2
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 48, most_classes=9)
    rows = packed_df.collect()
    expected = [
        (*piece, *CLASHING_NAMES) for piece in expected_pieces(tokenizer_dir, ROWS, 48)
    ]
    assert_same_rows([row[:-2] for row in rows], expected)
    lengths = sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert max(lengths) == 48

    sequences = (
        assemble_sequences(packed_df, 48, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [sequence.n_tokens for sequence in sequences] == lengths
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 1, [5, 6]), (0, 0, [4]), (1, 0, [8, 9])]
    rows = [
        (*placement, len(ids), np.array(ids, TOKEN_TYPE).tobytes())
        for *placement, ids in pieces
    ]
    packed_df = table(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    sequences = (
        assemble_sequences(packed_df, 6, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, TOKEN_TYPE).tolist() for row in sequences] == [
        [4, 5, 6, 7, 7, 7],
        [8, 9],
    ]
    assert [row.offsets for row in sequences] == [[0, 1], [0]]


def test_job_packs_corpus_with_low_padding_overhead(spark, corpus_dir, tokenizer_dir):
    result_df = queries.sequence_packing(spark, corpus_dir)
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    assert_schema(result_df, ", ".join(f"{name} bigint" for name in columns))
    pieces = expected_pieces(
        tokenizer_dir, stored(corpus_dir, "documents", "doc_id", "text"), 4096
    )
    rows = result_df.collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(*span, zlib.crc32(ids), n_tokens) for *span, n_tokens, ids in pieces],
    )
    lengths = sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for this input.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12_000, 6_000, 6_000, 6_000]), 100
    )
    assert sum(count for _, count in plan) == 9_000


@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11), max_size=20
    )
)
@settings(deadline=None)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_patterns(sizes, demand, 64)
    assert all(0 < pattern @ sizes <= 64 and count > 0 for pattern, count in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


@given(st.lists(st.floats(-0.2, 1), min_size=4, max_size=4))
@settings(deadline=None)
def test_pricing_finds_max_value_pattern(prices):
    sizes = np.array([2, 5, 7, 11])
    max_counts = np.array([6, 3, 1, 2])
    feasible_patterns = [
        pattern
        for pattern in product(*map(range, max_counts + 1))
        if sizes @ pattern <= 23
    ]
    best_pattern = price_patterns(sizes, max_counts, np.array(prices), 23)[-1]
    assert best_pattern @ prices == pytest.approx(
        (np.array(feasible_patterns) @ prices).max(), abs=1e-7
    )


def test_rare_lengths_are_rounded_up_first():
    sizes, demand = bucket_lengths(
        np.array([1, 2, 10, 12]), np.array([100, 100, 1, 5]), 3
    )
    assert (sizes.tolist(), demand.tolist()) == ([1, 2, 12], [100, 100, 6])


def test_rejects_unsupported_tokenizer_and_invalid_lengths(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(tokenizer_dir / "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(table(spark, [(9,), (None,)], "length int"), 8)


def test_empty_input(spark):
    assert collect_rows(queries.build_packing_layout(table(spark, []))) == []
