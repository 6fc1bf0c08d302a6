"""Stream files of any size into numbered records and report each file's error status.

Spark's readers either fail on a corrupt file or silently skip the corrupt data, and they load an
entire JSON array into memory. This module has Spark read raw bytes in chunks, so it works with any
storage Spark supports. Each task buffers a few megabytes at a time, and errors are returned as rows.
"""

import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INCOMPLETE_READ_ERROR = "The storage did not deliver the whole file"

_CHUNK_BYTES = 2 << 20
# Spark can't parse larger JSON values. The limit also bounds the scan after a missing bracket or quote.
_MAX_MEMBER_BYTES = 128 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_JSON_WHITESPACE = b" \t\r\n"
_IS_STRUCTURAL_BYTE = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


class _CorruptFileError(Exception):
    """Raised when the rest of a file can't be split into records."""


class _RecordBuffer:
    """Splits a stream of blocks into records, buffering the trailing partial record in ``rest``."""

    def __init__(self) -> None:
        self.rest = bytearray()

    def cut(self, block: bytes, delimiter_offsets: np.ndarray) -> pa.Array:
        """Append ``block`` and return the records terminated by its single-byte delimiters."""
        end_offsets = delimiter_offsets + len(self.rest)
        self.rest += block
        if not len(end_offsets):
            return pa.array([], pa.binary())
        data, self.rest = self.rest, self.rest[end_offsets[-1] + 1 :]
        offsets = np.append(0, np.column_stack([end_offsets, end_offsets + 1])).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return segments.take(np.arange(0, len(segments), 2))


def _decompress_blocks(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for block in blocks:
            while block:
                if decompressor.eof:
                    decompressor = zlib.decompressobj(_GZIP_WBITS)
                yield decompressor.decompress(block, _CHUNK_BYTES)
                block = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
    except zlib.error as error:
        raise _CorruptFileError(str(error)) from error
    if not decompressor.eof:
        raise _CorruptFileError("The file ends before its compressed data does")


def gzip_lines(blocks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield the lines of a gzip file. If it is corrupt, yield the complete lines before the error."""
    buffer = _RecordBuffer()
    for text in _decompress_blocks(blocks):
        yield buffer.cut(
            text, np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        )
    if buffer.rest:
        yield pa.array([bytes(buffer.rest)])


def _find_array_delimiters(
    blocks: Iterable[bytes],
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each block of an array body with the offsets of top-level commas and the closing bracket."""
    depth, in_string, escape = 0, False, b""
    for block in filter(None, blocks):
        masked = (
            (escape + block)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")[len(escape) :]
        )
        offsets = np.flatnonzero(
            np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool)
        )
        tokens = np.frombuffer(masked, np.uint8)[offsets]
        quoted = np.logical_xor.accumulate(np.append(in_string, tokens == ord('"')))
        tokens[quoted[1:]] = 0
        depths = np.cumsum(np.append(depth, _DEPTH_CHANGE[tokens]))
        depth = depths[-1]
        in_string = quoted[-1]
        escape = b"\\" * masked.endswith(b"\\")

        closing = offsets[depths[1:] < 0][:1]
        commas = offsets[(tokens == ord(",")) & (depths[1:] == 0)]
        yield block, np.append(
            commas[commas < closing.min(initial=len(block))], closing
        )


def array_items(blocks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield the raw text of each element of a file's JSON array, with whitespace trimmed.

    Only the outer structure is validated. The file is well-formed if each element is also valid JSON.
    """
    blocks, buffer, count = iter(blocks), _RecordBuffer(), 0
    first_block = next(
        filter(None, (block.lstrip(_JSON_WHITESPACE) for block in blocks)), b""
    )
    if not first_block.startswith(b"["):
        raise _CorruptFileError("The file holds no JSON array")
    for block, offsets in _find_array_delimiters(chain([first_block[1:]], blocks)):
        items = pc.ascii_trim(
            buffer.cut(block, offsets).view(pa.string()), _JSON_WHITESPACE.decode()
        )
        items, count = items.view(pa.binary()), count + len(items)
        last_delimiter = chr(block[offsets[-1]]) if len(offsets) else ","
        is_empty_array = last_delimiter == "]" and count == 1 and not items[0].as_py()
        if not is_empty_array:
            yield items
        if last_delimiter != ",":
            if last_delimiter != "]" or any(
                tail.strip(_JSON_WHITESPACE) for tail in chain([buffer.rest], blocks)
            ):
                raise _CorruptFileError("The file does not end with its array")
            return
        if len(buffer.rest) > _MAX_MEMBER_BYTES:
            raise _CorruptFileError("A member of the array does not end")
    raise _CorruptFileError("The file ends before its array does")


@dataclass(frozen=True)
class FileSplitter:
    """Applies ``split`` to files ending in ``suffix``, reading chunks delimited by a frequent byte."""

    split: Callable[[Iterable[bytes]], Iterator[pa.Array]]
    suffix: str
    common_byte: str

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark text reader options to read each file's raw bytes in order within a single task."""
        return {
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": self.suffix,
            # Spark's bundled shaded Hadoop client uses this key for the same setting.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": self.suffix,
            "pathGlobFilter": f"*{self.suffix}",
            "lineSep": self.common_byte,
        }

    def records(self, chunks_df: DataFrame, label: Column) -> DataFrame:
        """Split a batch or streaming DataFrame, read as text with ``options``, into records.

        Each row has the file's ``label``, a 1-based ``position`` and the record text in ``line``. Each
        file ends with a status row with null ``position`` and ``line``, whose ``error`` is null on success.
        """
        chunks_df = chunks_df.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"),
            label.alias("label"),
            F.col("value").cast("binary").alias("piece"),
        )
        schema = "label string, position long, line binary, error string"
        records_df = chunks_df.mapInArrow(
            lambda batches: self._split_files(batches), schema
        )
        return records_df.withColumn("line", F.col("line").cast("string"))

    def _split_files(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (_, size, label), chunk_groups in groupby(
            _group_chunks_by_file(batches), itemgetter(0)
        ):
            count, error = 0, None
            try:
                blocks = self._blocks(map(itemgetter(1), chunk_groups), size)
                for lines in filter(len, self.split(blocks)):
                    positions = pa.array(np.arange(count + 1, count + 1 + len(lines)))
                    yield _build_record_batch(label, positions, lines, None)
                    count += len(lines)
            except _CorruptFileError as exc:
                error = str(exc)
            yield _build_record_batch(
                label, pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), error
            )

    def _blocks(self, chunk_groups: Iterable[pa.Array], size: int) -> Iterator[bytes]:
        """Restore the separators stripped by the reader, using the file size to detect a trailing one."""
        separator, prefix = self.common_byte.encode(), b""
        for chunks in chunk_groups:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(chunks)], chunks), separator
            )
            block = prefix + joined[0].as_py()
            prefix = separator
            size -= len(block)
            yield block
        if size not in (0, 1):
            raise _CorruptFileError(INCOMPLETE_READ_ERROR)
        yield separator * size


def _group_chunks_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield size-bounded groups of consecutive chunks from the same file, with the file's metadata."""
    for batch in batches:
        chunks = batch["piece"].cast(pa.binary())
        block_ids = np.cumsum(pc.binary_length(chunks).to_numpy()) // _CHUNK_BYTES
        boundaries = (
            np.flatnonzero(np.diff(batch["file"].to_numpy()) | np.diff(block_ids)) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            file_metadata = tuple(
                batch[name][start].as_py() for name in ("file", "size", "label")
            )
            yield file_metadata, chunks[start:stop]


def _build_record_batch(
    label: str, positions: pa.Array, lines: pa.Array, error: str | None
) -> pa.RecordBatch:
    labels, errors = (
        pa.repeat(pa.scalar(v, pa.string()), len(lines)) for v in (label, error)
    )
    return pa.record_batch(
        {"label": labels, "position": positions, "line": lines, "error": errors}
    )
