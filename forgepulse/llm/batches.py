"""Utilities for processing a task's Arrow batches in bounded-size slices."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[list[bytes | None]]:
    """Yield texts in order, in slices of about 1 MB. Individual texts are never split."""
    for batch in batches:
        for start, stop in iter_slice_bounds(pc.binary_length(batch), _SLICE_BYTES):
            yield batch[start:stop].to_pylist()
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, so that reused Spark workers don't stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slice_bounds(sizes: pa.Array, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive row slices that each total about ``target_size``."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    return pairwise([*run_starts(slice_ids).tolist(), len(sizes)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Stream each group of a partition that is sorted by the integer columns ``key_cols``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_cols]
            starts = run_starts(*columns)
            keys = zip(*(column[starts].tolist() for column in columns))
            for key, (start, stop) in zip(
                keys, pairwise([*starts.tolist(), len(batch)])
            ):
                yield key, batch.slice(start, stop - start)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return as_ragged(lists)[0].reshape(len(lists), -1)


def as_ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column without nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets[1:] - offsets[:-1]


def as_lists(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build a list column from flattened values and list lengths. Inverse of ``as_ragged``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
