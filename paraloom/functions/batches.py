"""Slice Arrow batches for row-wise processing, since rows use many times more memory as Python objects."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa

from paraloom.functions.memory import release_free_memory

_BYTES_PER_SLICE = 128 << 10


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > _BYTES_PER_SLICE:
        yield from _iter_slices([column[:midpoint] for column in columns])
        yield from _iter_slices([column[midpoint:] for column in columns])
    else:
        yield columns


def apply_in_slices(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to size-limited slices and concatenate the results. An oversized row gets its own slice."""
    result = pa.concat_arrays(
        [func(*batch_slice) for batch_slice in _iter_slices(columns)]
    )
    release_free_memory()
    return result
