"""Compute byte-exact token end offsets for byte-level BPE and SentencePiece tokenizers.

Both libraries report token spans aligned to whole characters. Byte-level tokens that share a
character each span all of it, while only the last SentencePiece byte-fallback token has a non-empty
span. Spans give the coarse boundaries; boundaries inside a character come from the decoded bytes.
"""

import json
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from forgepulse.llm.chunks import (
    encode_separately,
    flatten_with_offsets,
    load_plain_tokenizer,
)

_SPACE_MARK = "▁"


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts.

    The tokens of text ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``. ``ends`` are byte
    offsets into that text, valid only if ``is_whole``, i.e. its token bytes reproduce it exactly.
    """

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    is_whole: np.ndarray


def _flatten_spans(span_lists: list[list[tuple[int, int]]]) -> np.ndarray:
    """Return the start and end offsets of all spans."""
    flat_offsets = chain.from_iterable(chain.from_iterable(span_lists))
    return np.fromiter(flat_offsets, np.int64).reshape(-1, 2).T


def _refine_token_ends(
    texts: list[bytes],
    vocab_bytes: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    coarse_ends: np.ndarray,
    is_boundary: np.ndarray,
) -> TokenBatch:
    """Locate mid-character token ends by subtracting decoded lengths from the next boundary."""
    decoded = vocab_bytes.take(ids)
    is_boundary[offsets[1:][np.diff(offsets) > 0] - 1] = True
    boundaries = np.flatnonzero(is_boundary)
    inner_indices = np.flatnonzero(~is_boundary)
    next_boundaries = boundaries[np.searchsorted(boundaries, inner_indices)]
    cumulative_bytes = np.cumsum(pc.binary_length(decoded).to_numpy())
    ends = coarse_ends.copy()
    ends[inner_indices] = coarse_ends[next_boundaries] - (
        cumulative_bytes[next_boundaries] - cumulative_bytes[inner_indices]
    )

    reconstructed = pc.binary_join(pa.ListArray.from_arrays(offsets, decoded), b"")
    is_lossless = pc.equal(reconstructed, pa.array(texts, pa.binary())).to_numpy(
        zero_copy_only=False
    )
    return TokenBatch(ids, ends, offsets, is_lossless)


class ByteLevelSpans:
    """Token spans for a ``tokenizers`` byte-level BPE model. Treats special tokens as text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_added_words = not all(token["special"] for token in spec["added_tokens"])
        if spec["normalizer"] or has_added_words or not splits_words:
            raise ValueError(
                "need a byte-level tokenizer without a normalizer or added words"
            )
        self._tokenizer = load_plain_tokenizer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = None

        # Printable bytes map to themselves; the rest map to code points above 255, in order.
        symbols = sorted(map(ord, ByteLevel.alphabet()))
        unprintable = sorted(set(range(256)) - set(symbols))
        symbol_to_byte = dict(zip(symbols[-len(unprintable) :], unprintable))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._entries = pa.array(
            [
                (token or "").translate(symbol_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, texts: list[bytes]) -> TokenBatch:
        """Tokenize texts, each of which must begin with a space."""
        strings = [text.decode(errors="replace") for text in texts]
        encoding, offsets = encode_separately(self._tokenizer, strings)
        ids, (starts, ends) = np.array(encoding.ids, np.int32), _flatten_spans(
            [encoding.offsets]
        )

        utf8_bytes = np.frombuffer("".join([*strings, " "]).encode(), np.uint8)
        char_to_byte = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        text_starts = np.repeat(
            np.cumsum([0, *map(len, strings)])[:-1], np.diff(offsets)
        )
        byte_ends = char_to_byte[text_starts + ends] - char_to_byte[text_starts]
        is_boundary = ends <= np.roll(starts, -1)
        return _refine_token_ends(
            texts, self._entries, ids, offsets, byte_ends, is_boundary
        )


class PieceSpans:
    """Token spans for a SentencePiece model that adds a prefix space and never merges words."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        adds_prefix_space = "".join(model.encode_as_pieces("a")) == f"{_SPACE_MARK}a"
        if not adds_prefix_space or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                "need a model that adds a space and has no piece of several words"
            )
        self._is_byte = np.array(
            [model.is_byte(piece_id) for piece_id in range(len(pieces))]
        )
        self._entries = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(pieces, self._is_byte)
        )

    def encode(self, texts: list[bytes]) -> TokenBatch:
        """Tokenize texts that begin with a space, which corresponds to the model's prefix space."""
        stripped = [text[1:] for text in texts]
        encodings = self._model.encode(
            stripped, return_type="offset_mapping", num_threads=1
        )
        ids, offsets = flatten_with_offsets([encoding["ids"] for encoding in encodings])
        starts, ends = _flatten_spans([encoding["offsets"] for encoding in encodings])
        is_boundary = ~self._is_byte[ids] | (ends > starts)
        return _refine_token_ends(
            texts, self._entries, ids, offsets, ends + 1, is_boundary
        )
