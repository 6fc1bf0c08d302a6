"""Encode individual words with a ``tokenizers`` tokenizer at half the usual cost.

The library spends most of its time per word on normalization, pre-tokenization and offset tracking.
Most words are Latin letters with optional trailing punctuation. The tokenizer is probed once for
each of these characters, so such words can take a fast path directly to the tokenizer's model.
"""

import re
import string
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from forgepulse.llm.chunks import decode_chunks, flatten_with_offsets
from forgepulse.llm.packing import split_bytes

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_MARK_CACHE_SIZE = 1 << 12


class WordEncoder:
    """Encode whitespace-free UTF-8 words as token IDs packed into little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._mark_ids = lru_cache(_MARK_CACHE_SIZE)(self._any_ids)
        probes = {letter: self._pieces(f"a{letter}a") for letter in _LATIN_LETTERS}
        self._symbols = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in probes.items()
            if pieces == [f"a{piece}a" for piece in self._pieces(letter)]
            and len(pieces) == 1
        }
        letters = "".join(map(chr, self._symbols))
        punctuation = re.escape("".join(filter(self._ends_a_word, string.punctuation)))
        may_miss_added_token = any(
            token.normalized
            or re.fullmatch(rf"[^\W\d_]*[{punctuation} ]*", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = letters and punctuation and not may_miss_added_token
        self._plain = re.compile(
            f"([{letters}]+)([{punctuation}]{{0,8}})" if use_fast_path else "(?!)"
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        ids, offsets = flatten_with_offsets(list(map(self._ids, decode_chunks(words))))
        return split_bytes(ids.astype("<u4"), 4 * offsets[:-1])

    def _ids(self, word: str) -> list[int]:
        match = self._plain.fullmatch(word)
        if not match:
            return self._any_ids(word)
        tokens = self._model.tokenize(match[1].translate(self._symbols))
        return [token.id for token in tokens] + self._mark_ids(match[2])

    def _any_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ends_a_word(self, char: str) -> bool:
        return self._pieces(f"a{char}") == self._pieces("a") + self._pieces(char)
