"""Byte-pair encoding (BPE) of a single word by dynamic programming, without applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023). Each prefix of a word therefore has exactly one
possible last token: the one ending at that position that is compatible with the preceding token.
"""

import math
from collections.abc import Iterable, Mapping

import ahocorasick

_UNMERGED = -1
_CACHED_PAIRS = 1 << 18


class MergeTable:
    """A ranked list of merges over ``symbols``, which maps single characters to token ids.

    ``merges`` are (left id, right id, merged id) tuples, highest priority first. As in any trained
    vocabulary, a token must be defined before a merge uses it.
    """

    def __init__(
        self, symbols: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        token_texts = {token: symbol for symbol, token in symbols.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (_UNMERGED, token, token) for token in token_texts}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip merges that an earlier merge always pre-empts, as their tokens are unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._origins[merged] = (rank, left, right)
                self._ranks[left, right] = rank

        self._suffixes = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()
        self._compatible: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the token boundary must not
        have a merge that precedes the one that consumed either side. The leftmost merge wins ties.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank != _UNMERGED:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids in linear time. All its characters must be in ``symbols``."""
        pair_cache = self._compatible
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._suffixes.iter(word):
            if last_tokens[end]:
                continue
            token, length = match
            if length <= end:
                previous = last_tokens[end - length][0]
                is_compatible = pair_cache.get(pair_key := previous << 32 | token)
                if is_compatible is None:
                    if len(pair_cache) >= _CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        previous, token
                    )
                if not is_compatible:
                    continue
            last_tokens[end] = match

        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]
