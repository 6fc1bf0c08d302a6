"""Encode text to token ids and decode it back, using a published BPE vocabulary.

The vocabulary is a ``tokenizers`` JSON file. That library is used only for normalisation and
pre-tokenization, so that its Unicode tables apply; the ids come from ``MergeTable``.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forgepulse.llm.batches import as_lists, iter_slice_bounds, release_memory
from forgepulse.llm.frames import text_bytes, with_struct_fields
from forgepulse.llm.merge_table import MergeTable

# Code point offset added to a symbol to mark it as the end of a word.
_WORD_END = 0x1000
_LATIN = range(0x250)

_STRING_BATCH_SIZE = 1 << 13
_ID_BATCH_SIZE = 1 << 18
_IDS = pa.list_(pa.int32())
_STRINGS = pa.list_(pa.binary())


class _CachedEncoder:
    """Encodes lists of strings, keeping the ids of each distinct string in a bounded cache."""

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], capacity: int
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._forget()

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.binary()), pa.array([], _IDS)

    def __call__(self, lists: pa.Array) -> pa.Array:
        num_cached = len(self._strings)
        dict_encoded = pa.concat_arrays(
            [self._strings, lists.values]
        ).dictionary_encode()
        self._strings = dict_encoded.dictionary
        starts = range(num_cached, len(self._strings), _STRING_BATCH_SIZE)
        misses = (
            self._strings[start : start + _STRING_BATCH_SIZE].to_pylist()
            for start in starts
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._compute, misses)])

        id_lists = self._ids.take(dict_encoded.indices[num_cached:])
        if self._strings.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(lists.offsets), id_lists.values
        )


class Vocabulary:
    """A byte-level BPE tokenizer loaded from ``path``, falling back to ``TOKENIZER_DIR``.

    Each task caches about ``memo_bytes`` of encoded words and needs several times that in total.
    """

    def __init__(self, path: str, memo_bytes: int = 32 << 20) -> None:
        self.memo_bytes = memo_bytes
        if not Path(path).exists():
            path = Path(os.environ["TOKENIZER_DIR"], path)
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        _validate_tokenizer_spec(spec)
        ids = spec["model"]["vocab"]
        self._suffix = spec["model"].get("end_of_word_suffix")
        symbols = {symbol: ids[symbol] for symbol in ByteLevel.alphabet()}
        if self._suffix:
            symbols |= {chr(ord(s) + _WORD_END): ids[s + self._suffix] for s in symbols}
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._table = MergeTable(
            symbols, ((ids[a], ids[b], ids[a + b]) for a, b in merges)
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")
        tokenizer = Tokenizer.from_str(spec_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._letters = self._letter_symbols()
        letters = "".join(map(chr, self._letters))
        self._plain_word = re.compile(
            f"([{letters}]+)([!-/:-@]*)" if letters else "(?!)"
        )

        has_byte_decoder = spec["decoder"] is not None
        pieces = _pieces(ids | self._added, has_byte_decoder)
        self.decoder = partial(_join_pieces, pieces, b"" if has_byte_decoder else b" ")

    def _words(self, text: str) -> list[str]:
        """Split text into byte-level words. A leading space (not a symbol) marks added tokens."""
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(f" {part}")
            elif part:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _letter_symbols(self) -> dict[int, str]:
        """Map each Latin letter that doesn't split a word to its normalised byte-level symbols."""
        probes = {
            code: self._words(f"a{chr(code)}a.")
            for code in _LATIN
            if chr(code).isalpha()
        }
        return {
            code: words[0][1:-1]
            for code, words in probes.items()
            if words[1:] == ["."] and re.fullmatch("a.+a", words[0])
        }

    def _word_ids(self, word: str) -> list[int]:
        if word[0] == " ":
            return [self._added[word[1:]]]
        if self._suffix:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END)
        return self._table.encode(word)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes a column of UTF-8 bytes to id lists, caching each word.

        Texts are first split into chunks at word boundaries: on all whitespace if the tokenizer
        drops it, and otherwise before each word's leading space.
        """
        drops_space = self._words("a \t\n\v\f\r b") == self._words("a") + self._words(
            "b"
        )

        memoize = partial(_CachedEncoder, capacity=self.memo_bytes)
        split_punctuation = lru_cache(_STRING_BATCH_SIZE)(self._words)

        def pre_tokenize(chunk: str) -> list[str]:
            # Fast path: most chunks are letters plus optional punctuation and skip the tokenizer.
            plain_match = self._plain_word.fullmatch(chunk)
            if not plain_match or self._added_pattern.search(chunk):
                return self._words(chunk)
            return [
                plain_match[1].translate(self._letters),
                *split_punctuation(plain_match[2]),
            ]

        @memoize
        def encode_words(words: list[bytes]) -> pa.Array:
            return pa.array([self._word_ids(word.decode()) for word in words], _IDS)

        @memoize
        def encode_chunks(chunks: list[bytes]) -> pa.Array:
            words = [pre_tokenize(chunk.decode(errors="replace")) for chunk in chunks]
            return encode_words(pa.array(words, _STRINGS))

        def encode_texts(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null(b"").cast(pa.binary())
            if drops_space:
                return encode_chunks(
                    pc.ascii_split_whitespace(texts.view(pa.string())).cast(_STRINGS)
                )
            chunks = [re.split(rb"(?= [!-~])", text) for text in texts.to_pylist()]
            return encode_chunks(pa.array(chunks, _STRINGS))

        return encode_texts


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in steps
        or any(map(model.get, options))
    ):
        raise ValueError(
            f"only byte-level BPE without {', '.join(options)} is supported"
        )
    if any(
        any(map(t.get, flags)) or re.search(r"\s", t["content"])
        for t in spec["added_tokens"]
    ):
        raise ValueError(
            "added tokens must be matched as they are and hold no white space"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("only a byte-level decoder, or none, is supported")


def _pieces(token_to_id: dict[str, int], has_byte_decoder: bool) -> pa.Array:
    """Build a lookup array of decoded bytes, indexed by token id."""
    # Printable bytes map to themselves; the rest map to the symbols above 255, in order.
    symbols = sorted(ByteLevel.alphabet())
    unprintable = (byte for byte in range(256) if chr(byte) not in symbols)
    symbol_to_byte = {s: ord(s) if ord(s) < 256 else next(unprintable) for s in symbols}
    pieces = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_bytes = has_byte_decoder and symbol_to_byte.keys() >= set(token)
        pieces[token_id] = (
            bytes(map(symbol_to_byte.get, token)) if is_bytes else token.encode()
        )
    return pa.array(pieces, pa.binary())


def _join_pieces(pieces: pa.Array, separator: bytes, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    tokens = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    if tokens.null_count:
        ends -= np.searchsorted(np.flatnonzero(tokens.is_null()), ends)
    texts = pc.binary_join(
        as_lists(tokens.drop_null(), np.diff(ends, prepend=0)), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    encoder = vocabulary.encoder()
    for texts in batches:
        for start, stop in iter_slice_bounds(
            pc.binary_length(texts), vocabulary.memo_bytes // 8
        ):
            ids = encoder(texts[start:stop])
            release_memory()
            yield ids
    del encoder
    release_memory()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle.

    No special tokens are inserted, but any that appear in a text are encoded as their ids. Null and
    empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, an existing ``ids_col`` is overwritten, and empty input returns no rows.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary)

    return docs.withColumn(
        ids_col, encode_udf.asNondeterministic()(text_bytes(text_col))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each id list, including special tokens.

    If the vocabulary has no decoder, the raw tokens are joined with spaces. Null and unknown ids
    are skipped, and a null list gives an empty string. An existing ``text_col`` is overwritten.
    """
    decoder = vocabulary.decoder

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, stop in iter_slice_bounds(
                id_lists.value_lengths(), _ID_BATCH_SIZE
            ):
                yield decoder(id_lists[start:stop])

    return docs.withColumn(text_col, decode_udf(F.col(ids_col).cast("array<int>")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and then ``decode`` would, in one Python worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, vocabulary):
            for start, stop in iter_slice_bounds(
                id_lists.value_lengths(), _ID_BATCH_SIZE
            ):
                ids = id_lists[start:stop]
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.decoder(ids)], ["ids", "decoded"]
                )

    results = round_trip_udf.asNondeterministic()(text_bytes(text_col))
    return with_struct_fields(docs, results, {"ids": "ids", "decoded": "decoded"})
