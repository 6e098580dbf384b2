"""Executor-side helpers for resizing Arrow batches to fit in memory and operating on their flat buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of ``texts`` and the offsets of each text. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by ``data`` without copying it."""
    int32_offsets = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, int32_offsets, pa.py_buffer(data)]
    )


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str | None,
    target_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that exceed ``target_bytes`` by less than one row.

    Row size is estimated as ``ROW_BYTES`` plus the byte length of the value in ``column``, if given.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            if column
            else np.zeros(len(batch), int)
        )
        offsets = lengths_to_offsets(sizes + ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def group_offsets(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the offsets of each run of rows with equal ``keys``. Nulls never compare equal."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group is split across batches. The input must be sorted by ``keys``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        prev_row = buffered[-1][-1:] if buffered else batch[:1]
        last_group_start = (
            group_offsets(
                pa.concat_batches([prev_row.select(keys), batch.select(keys)]), keys
            )[-2]
            - 1
        )
        if last_group_start >= 0:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, in batches of about ``target_bytes``."""

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": array}) for array in arrays)
        for batch in rebatch_by_size(batches, "text", target_bytes):
            yield kernel(batch["text"])

    return arrow_udf(apply_kernel, result_type)(text.cast("string"))
