"""Delta and varint encoding of ascending integer lists, with one byte string per list."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.batches import run_starts


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the byte offsets ``starts``."""
    offsets = np.append(starts, data.nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def concat_bytes(strings: pa.ChunkedArray) -> np.ndarray:
    """Concatenate a column of byte strings into a single uint8 array."""
    column = strings.combine_chunks()
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def pack(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Encode the values in each run of equal ``keys``. Returns each run's key and byte string."""
    group_starts = run_starts(keys)
    deltas = np.diff(values, prepend=0)
    deltas[group_starts] = values[group_starts]
    lengths = np.ones(len(deltas), np.int64)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        lengths += deltas >= 1 << bits
    offsets = np.cumsum(lengths) - lengths
    byte_starts = offsets[group_starts]

    # Write seven bits per byte, least significant first. The high bit is the continuation bit.
    data = np.empty(lengths.sum(), np.uint8)
    while len(deltas):
        has_more = deltas > 127
        data[offsets] = deltas.astype(np.uint8) | has_more.view(np.uint8) << 7
        deltas = deltas[has_more] >> 7
        offsets = offsets[has_more] + 1
    return keys[group_starts], split_bytes(data, byte_starts)


def unpack(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed byte strings into parallel arrays of string indices and values."""
    data = concat_bytes(strings)
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(ends, prepend=-1)
    deltas = data[ends].astype(np.int64)
    pending = np.arange(len(ends))
    for offset in count(1):
        pending = pending[lengths[pending] > offset]
        if not len(pending):
            break
        deltas[pending] = deltas[pending] << 7 | data[ends[pending] - offset] & 127

    stops = np.searchsorted(ends, np.cumsum(pc.binary_length(strings).to_numpy()))
    sizes = np.diff(stops, prepend=0)
    prefix_sums = np.cumsum(deltas)
    base_sums = np.append(0, prefix_sums)[stops - sizes]
    return np.repeat(np.arange(len(sizes)), sizes), prefix_sums - np.repeat(
        base_sums, sizes
    )
