"""Release unused memory in Python workers. Spark reuses idle workers, which would otherwise retain their peak memory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def release_free_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(results: Iterable) -> Iterator:
    """Yield a task's results, then release unused memory."""
    yield from results
    del results
    release_free_memory()
