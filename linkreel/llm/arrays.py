"""NumPy and Arrow helpers for work inside tasks.

Lists of lists are held flat, with *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at a time, which bounds its memory and suits the CPU's caches.
CHUNK_BYTES = 1 << 19


def iter_text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts with about ``size`` bytes each."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts = np.flatnonzero(run_start_mask(starts // size)).tolist()
    return (slice(first, stop) for first, stop in pairwise([*firsts, len(texts)]))


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, in runs whose ``text`` has about ``size`` bytes.

    Workers outlive their tasks, so the memory that a run has freed is handed back after it.
    """
    for batch in batches:
        for rows in iter_text_slices(batch["text"], size):
            yield batch[rows]
            pa.default_memory_pool().release_unused()
    release_unused_memory()


def release_unused_memory() -> None:
    """Give the system what Arrow's allocator and the C library's hold but no longer use."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All of ``range(start, stop)`` for each pair, end to end."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - lengths.cumsum(), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower for integers."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Flat lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds and values of an Arrow column of lists without nulls."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )
