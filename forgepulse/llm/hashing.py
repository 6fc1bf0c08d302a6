"""Rolling hashes over sliding windows of words, at a cost independent of the window width."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_128_digest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each output bit depends on all input bits."""
    values = values + np.uint64(_GOLDEN_GAMMA * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def window_hashes(
    texts: Iterable[list[bytes]], width: int, lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` consecutive words in the tokenized texts.

    Returns one or two ``lanes`` of independent 64-bit hashes, ordered by text and then by window
    position, along with each text's word count.
    """
    digests = [b"".join(map(xxh3_128_digest, words)) for words in texts]
    n_words = np.array([len(digest) // 16 for digest in digests], np.int64)
    word_hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    text_ends = np.repeat(np.cumsum(n_words), n_words)
    starts = np.flatnonzero(np.arange(len(word_hashes)) + width <= text_ends)

    hashes = np.empty((lanes, len(starts)), np.uint64)
    for lane, base in enumerate(_MULTIPLIERS[:lanes]):
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes[:, lane] * _powers(base, len(word_hashes)), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(base, -1, 2**64), len(word_hashes))
        hashes[lane] = mix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
        )
    return hashes, n_words
