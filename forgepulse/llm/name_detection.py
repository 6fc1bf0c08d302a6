"""Heuristic detection of person names, including names that are not in any word list.

Detection has two stages, so that corpus statistics can be computed in between. The first extracts
runs of capitalised words with their context words. The second splits the runs at common words and
scores the remaining spans, using each word's lowercase ratio in the corpus along with titles,
initials, context words and e-mail addresses in the same text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import regex

from forgepulse.llm import person_names as lists

GIVEN_NAME, SURNAME = "given_name", "surname"
LISTED_NAMES = frozenset(
    name.lower() for names in lists.GIVEN_NAMES.values() for name in names
)

# The minimum score for a span to count as a name, and the weight of each feature. A word scores 1
# if it never appears in lowercase in the corpus, falling to -1 as its lowercase ratio increases.
_MIN_NAME_SCORE = 1.5
_FOR_TITLE = 4
_FOR_MAILBOX = 3
_FOR_LISTED_NAME = 2
_FOR_CUE = 1.5
_FOR_FORM = 1
_FOR_THING, _FOR_SLOGAN = -3, -1
_COMMON_WORD_RATIO = 0.5
_MAX_NAME_WORDS = 4

# Sentinel context word that marks a sentence boundary.
_FULL_STOP = "."

_TITLES = {
    title.lower(): gender for gender, titles in lists.TITLES.items() for title in titles
}
_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?!\w)"
_TOKEN = rf"(?=\p{{Lu}})(?:(?i:{'|'.join(t for t in _TITLES if len(t) < 5)})\.|{_WORD}|\p{{Lu}}\.)"
_SEPARATOR = rf"-| (?:(?:{'|'.join(lists.PARTICLES)})[ -]){{0,2}}"
_RUN = regex.compile(rf"(?=\p{{Lu}})(?<!\w){_TOKEN}(?:(?:{_SEPARATOR}){_TOKEN})++")
_PIECE = regex.compile(rf"(?P<joint>{_SEPARATOR})?(?P<token>{_TOKEN})")
_CAPITALISED = regex.compile(rf"(?<!\w){_WORD}")
_LEFT_CONTEXT = regex.compile(r"(?:(?P<word>\p{L}+)(?: |[:,]\s*)|(?:\A|[.!?\n])\W*)\Z")
_RIGHT_CONTEXT = regex.compile(r",? (?P<word>\p{L}+)|[.!?]")
_HAN_NAME = regex.compile(
    rf"(?P<name>[{lists.HAN_SURNAMES}]\p{{Han}}{{0,2}}"
    rf"|(?<!\p{{Han}})(?:(?![{lists.HAN_SURNAMES}])\p{{Han}}){{1,3}})"
    rf"(?:{'|'.join(lists.TRAILING_TITLES)})"
)


class Mention(NamedTuple):
    """A text span that refers to an entity, identified by its normalised ``value``."""

    start: int
    stop: int
    kind: str
    value: str
    gender: str | None = None


class CapitalisedRun(NamedTuple):
    """Consecutive capitalised words, with the lowercased context word on each side."""

    start: int
    text: str
    before: str
    after: str


@dataclass
class _CandidateSpan:
    """A span within a capitalised run that may be a single name."""

    before: str
    after: str = ""
    titles: list[str] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    has_name_form: bool = False


def _get_context_word(match: regex.Match | None) -> str:
    return (match["word"] or _FULL_STOP).lower() if match else ""


def find_capitalised_runs(text: str) -> list[CapitalisedRun]:
    """Find full-name candidates: runs of two or more titles, initials or capitalised words."""
    return [
        CapitalisedRun(
            run.start(),
            run[0],
            _get_context_word(
                _LEFT_CONTEXT.search(text[max(0, run.start() - 30) : run.start()])
            ),
            _get_context_word(_RIGHT_CONTEXT.match(text, run.end())),
        )
        for run in _RUN.finditer(text)
    ]


def find_capitalised_words(
    text: str, runs: list[CapitalisedRun]
) -> list[tuple[int, str]]:
    """Return (offset, word) for every capitalised occurrence of a candidate name word."""
    if not runs:
        return []
    run_words = {
        word.lower() for run in runs for word in _CAPITALISED.findall(run.text)
    }
    words = (
        (match.start(), match[0], match[0].lower())
        for match in _CAPITALISED.finditer(text)
    )
    return [
        (pos, word)
        for pos, word, name in words
        if name in run_words or name in LISTED_NAMES
    ]


def find_han_names(text: str) -> Iterator[Mention]:
    """Find Chinese and Japanese names by honorific suffix, as there are no capitals or spaces."""
    if any(title in text for title in lists.TRAILING_TITLES):
        for match in _HAN_NAME.finditer(text):
            yield Mention(*match.span("name"), SURNAME, match["name"])


def _iter_candidate_spans(
    run: CapitalisedRun, lowercase_ratios: Mapping[str, float]
) -> Iterator[_CandidateSpan]:
    span = _CandidateSpan(run.before)
    for separator, token in _PIECE.findall(run.text):
        word = token.lower().rstrip(".")
        listed_flags = [previous.lower() in LISTED_NAMES for previous in span.words]
        # After a title or given name, even a common word is treated as part of the name.
        has_name_prefix = (span.titles or listed_flags) and all(listed_flags)
        is_common = (
            lowercase_ratios.get(word, 0) >= _COMMON_WORD_RATIO
            and word not in LISTED_NAMES
        )
        if word in _TITLES:
            yield span
            span = _CandidateSpan(
                "", titles=[*([] if span.words else span.titles[-2:]), word]
            )
        elif token.endswith("."):
            span.has_name_form = bool(span.words) or span.before != _FULL_STOP
        elif word in lists.NAME_STOPWORDS or (is_common and not has_name_prefix):
            span.after = word
            yield span
            span = _CandidateSpan(word)
        elif (
            word in LISTED_NAMES
            and listed_flags == [False]
            and span.before == _FULL_STOP
        ):
            span = _CandidateSpan(span.words[0].lower(), words=[token])
        else:
            span.has_name_form |= bool(span.words) and len(separator) > 1
            span.words.append(token)
        if len(span.words) > _MAX_NAME_WORDS:
            return
    span.after = run.after
    yield span


def _score_span(
    span: _CandidateSpan,
    lowercase_ratios: Mapping[str, float],
    email_words: frozenset[str],
) -> float:
    words = [word.lower() for word in span.words]
    if not words or len(set(words)) < len(words):
        return 0
    shape_score = sum(
        max(-1, 1 - 3 * lowercase_ratios[w]) for w in words if w in lowercase_ratios
    )
    shape_score += _FOR_FORM * span.has_name_form
    if all(word.isupper() for word in span.words):
        shape_score = min(shape_score, 1)
    features = [
        (_FOR_TITLE, span.titles),
        (_FOR_MAILBOX, words[-1] in email_words),
        (_FOR_LISTED_NAME, len(words) > 1 and words[0] in LISTED_NAMES),
        (
            _FOR_CUE,
            span.before in lists.PERSON_LEFT_CUES
            or span.after in lists.PERSON_RIGHT_CUES,
        ),
        (
            _FOR_THING,
            span.before in lists.NON_PERSON_LEFT_CUES
            or span.after in lists.NON_PERSON_NOUNS,
        ),
        (
            _FOR_SLOGAN,
            span.before == span.after == _FULL_STOP and words[0] not in LISTED_NAMES,
        ),
    ]
    return shape_score + sum(weight for weight, is_present in features if is_present)


def find_names(
    runs: Iterable[CapitalisedRun],
    capitalised_words: Iterable[tuple[int, str]],
    lowercase_ratios: Mapping[str, float],
    email_words: frozenset[str] = frozenset(),
) -> Iterator[Mention]:
    """Yield the name mentions in a text. Parts of a detected full name match anywhere in the text.

    ``lowercase_ratios`` maps each word to the fraction of its occurrences that are lowercase, where
    known. ``email_words`` holds the words from the local parts of the text's e-mail addresses.
    """
    labels: dict[str, tuple[str, str | None]] = {}
    for span in (
        span for run in runs for span in _iter_candidate_spans(run, lowercase_ratios)
    ):
        if _score_span(span, lowercase_ratios, email_words) >= _MIN_NAME_SCORE:
            first, *rest = (word.lower() for word in span.words)
            gender = next(filter(None, map(_TITLES.get, span.titles)), None)
            if rest or span.before in lists.GREETINGS:
                labels[first] = GIVEN_NAME, gender or labels.get(first, (None, None))[1]
            for word in (first, *rest):
                labels.setdefault(word, (SURNAME, None))
    for start, word in capitalised_words if labels else ():
        name = word.lower()
        if label := (GIVEN_NAME, None) if name in LISTED_NAMES else labels.get(name):
            yield Mention(start, start + len(word), label[0], name, label[1])
