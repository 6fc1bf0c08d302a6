"""Cached tokenization: encode each distinct word once per worker instead of once per occurrence.

Texts are split into chunks at token boundaries. Most chunks are cache hits looked up in Arrow, so
only a few percent need the slow tokenizer call.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from forgepulse.llm.batches import iter_slice_bounds, release_memory

Resource = TypeVar("Resource")

_CHUNK_BATCH_SIZE = 1 << 12
_TEXT_BATCH_BYTES = 3 << 20


def read_tokenizer_file(path: str) -> bytes:
    """Read ``path``, falling back to the file of that name in ``TOKENIZER_DIR``."""
    resolved_path = (
        Path(path) if Path(path).exists() else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return resolved_path.read_bytes()


def load_plain_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, to leave the other cores free for other tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_separately(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[Encoding, np.ndarray]:
    """Encode texts independently, returning one ``Encoding`` and each text's token offsets.

    For single words this is about 25% faster than one ``Encoding`` per text.
    """
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    return encoding, np.searchsorted(
        encoding.word_ids, np.arange(len(texts) + 1)
    ).astype(np.int32)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Resource]
) -> Callable[[], Resource]:
    """Return a getter that lazily builds a resource and shares it across a worker's tasks.

    The resource is stored in a broadcast value, which a Python worker retains for as long as its
    tasks need it. It must only hold state that can be rebuilt.
    """
    cache = spark.sparkContext.broadcast([])

    def get_resource() -> Resource:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_resource


def iter_text_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts as bytes, in batches of a few megabytes. Nulls become empty texts."""
    for texts in batches:
        for start, stop in iter_slice_bounds(
            pc.binary_length(texts), _TEXT_BATCH_BYTES
        ):
            yield texts[start:stop].fill_null(b"").cast(pa.binary())
    release_memory()


def flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each list's start offset, plus the final end offset."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets


def decode_chunks(chunks: pa.Array) -> list[str]:
    """Decode byte chunks to strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


class ChunkCache:
    """Applies ``compute`` to chunks and caches about ``capacity`` bytes of results.

    When full, it evicts the least frequently used half of the chunks, counting one use per call.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int) -> None:
        self._compute, self._capacity = compute, capacity
        self._chunks = pa.array([], pa.binary())
        self._results = compute(self._chunks)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        dict_encoded = chunks.dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        results = self._results.take(slots).take(dict_encoded.indices)
        self._uses[slots] += 1
        while (
            len(self._uses)
            and self._chunks.nbytes + self._results.nbytes > self._capacity
        ):
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._chunks, self._results = self._chunks.take(
                retained
            ), self._results.take(retained)
            self._uses = self._uses[retained] // 2
        return results

    def _slots(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, computing and storing the results for cache misses."""
        positions = pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(positions >= 0)
        slots = np.full(len(unique_chunks), -1)
        slots[positions[hit_slots]] = hit_slots

        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))
        uncached = unique_chunks.take(miss_indices)
        starts = range(0, len(uncached), _CHUNK_BATCH_SIZE)
        computed = [
            self._compute(uncached[start : start + _CHUNK_BATCH_SIZE])
            for start in starts
        ]
        self._results = pa.concat_arrays([self._results, *computed])
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._uses = np.append(self._uses, np.zeros(len(uncached), np.int32))
        return slots
