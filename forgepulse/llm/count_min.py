"""A count-min sketch (Cormode and Muthukrishnan, 2005), sharded to scale beyond one machine.

Distinguishing unique keys from duplicates takes several counters per key, so the sketch grows with
the corpus. It is therefore split into fixed-size shards and never collected or broadcast. All of a
key's counters lie in one narrow block of columns, so one compact integer, its *entry*, addresses
them. A partition's sketch is the sorted list of its entries; merging sketches merges these lists.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forgepulse.llm import packing

_BLOCK_BITS = 4
BLOCK_COLUMNS = 1 << _BLOCK_BITS


def range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of ``num_partitions`` equal ranges by its first 64-bit lane."""
    return (
        (keys[0] >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


@dataclass(frozen=True)
class ShardedCountMin:
    """A sketch of ``shards`` shards, each ``depth`` rows by ``blocks * BLOCK_COLUMNS`` columns.

    Implements ``relays.KeyPredicate``, testing whether an entry's minimum count is at least two.
    """

    shards: int
    blocks: int
    depth: int

    def __post_init__(self) -> None:
        if self.shards * self._entries_of_a_shard >= 2**63:
            raise ValueError(f"a sketch this wide can't have {self.depth} rows")

    @property
    def _entries_of_a_shard(self) -> int:
        return self.blocks << _BLOCK_BITS * self.depth

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """Encode each two-lane key's shard, block and per-row column as a single integer."""
        offsets = (keys[1] % np.uint64(self._entries_of_a_shard)).view(np.int64)
        return (
            range_partition_ids(keys, self.shards) * self._entries_of_a_shard + offsets
        )[None]

    def homes(self, entries: np.ndarray) -> np.ndarray:
        return entries[0] // self._entries_of_a_shard

    def pack(self, receivers: np.ndarray, entries: np.ndarray) -> pa.Array:
        return packing.pack(receivers, entries[0])[1]

    def unpack(self, payloads: pa.ChunkedArray) -> np.ndarray:
        return packing.unpack(payloads)[1][None]

    def answer(self, entries: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Flag one shard's duplicate entries, with a few false positives but no false negatives."""
        offsets = entries[0] % self._entries_of_a_shard
        block_start = (offsets >> _BLOCK_BITS * self.depth) * BLOCK_COLUMNS
        maybe_duplicate = np.ones(len(offsets), bool)
        for row in range(self.depth):
            columns = block_start + (offsets >> _BLOCK_BITS * row) % BLOCK_COLUMNS
            counts = np.zeros(self.blocks * BLOCK_COLUMNS, np.uint32)
            np.add.at(counts, columns, repeats + np.uint32(1))
            maybe_duplicate &= counts[columns] > 1
        return maybe_duplicate
