"""Rebatching preserves all rows and never splits a group."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paraloom.llm.columnar import ROW_BYTES, rebatch_by_size, rebatch_by_group
from paraloom.llm.words import Words
from tests.llm.plain import split_words

TEXTS = st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0\x00aé中"))


def to_record_batches(
    column_name: str, values: pa.Array, batch_size: int
) -> list[pa.RecordBatch]:
    return pa.table({column_name: values}).to_batches(batch_size)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_row_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.values.to_pylist() == [
        word.encode() for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@given(TEXTS, st.integers(1, 5), st.integers(1, 400))
@settings(deadline=None)
def test_rebatch_by_size_preserves_rows_and_exceeds_target_by_less_than_one_row(
    texts, batch_size, target_bytes
):
    batches = to_record_batches("text", pa.array(texts, pa.string()), batch_size)
    blocks = [
        block["text"].to_pylist()
        for block in rebatch_by_size(batches, "text", target_bytes)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(
        sum(len((text or "").encode()) + ROW_BYTES for text in block[:-1])
        < target_bytes
        for block in blocks
    )


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5))
@settings(deadline=None)
def test_rebatch_by_group_keeps_groups_intact_and_bounds_groups_per_block(
    keys, batch_size
):
    batches = to_record_batches("key", pa.array(keys, pa.int64()), batch_size)
    blocks = [block["key"].to_pylist() for block in rebatch_by_group(batches, ["key"])]
    assert [key for block in blocks for key in block] == keys
    assert sum(len(set(block)) for block in blocks) == len(set(keys))
    assert all(0 < len(set(block)) <= batch_size for block in blocks)
