"""Detect PII in a text: identifiers, by pattern and checksum, and person names."""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import regex

from forgepulse.llm.name_detection import (
    Mention,
    CapitalisedRun,
    find_capitalised_words,
    find_names,
    find_capitalised_runs,
    find_han_names,
)

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
IP_ADDRESS = "ip_address"
NATIONAL_ID, PHONE = "national_id", "phone"

# A word in an email's local part, and the minimum length for a name to be matched there.
MAILBOX_WORD = re.compile(r"([^\W\d_]{1,64})")
_MIN_NAME_LENGTH = 3


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(account: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _plain(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card(written: str) -> str | None:
    return None if luhn_remainder(digits := _plain(written)) else digits


def _parse_iban(written: str) -> str | None:
    return account if iban_remainder(account := _plain(written)) == 1 else None


def _parse_phone(written: str) -> str | None:
    return digits if 7 <= len(digits := _plain(written)) <= 13 else None


def _parse_secret(written: str) -> str | None:
    return written if any(map(str.isdigit, written)) else None


def _parse_password(written: str) -> str | None:
    return written if _plain(written) else None


def _parse_ip_address(written: str) -> str | None:
    try:
        ipaddress.ip_address(written)
    except ValueError:
        return None
    return written.lower() if len(re.findall(r"\w+", written)) > 2 else None


_ALONE = r"(?<![\w+])(?<!\d[.,-])"
_ENDED = r"(?!\w|[.,-]\d)"
_PASSWORD = r"""(?i:pass(?:word|wort|wd|phrase)|pwd)["']? ?"""

# (kind, pattern, parser) in order of precedence. The ``value`` group is the span to replace. The
# parser returns the normalised entity value, or None for a false positive.
_IDENTIFIERS: list[tuple[str, re.Pattern, Callable[[str], str | None]]] = [
    (kind, re.compile(pattern), parser)
    for kind, pattern, parser in (
        (
            EMAIL,
            r"(?<![\w.%+-])[.%+-]*(?P<value>\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})",
            str.lower,
        ),
        (
            SECRET,
            r"\b(?:AKIA|gh[pousr]_|xox[abp]-)(?P<value>[A-Za-z0-9_-]{16,})",
            _parse_password,
        ),
        (SECRET, r"\bsk-(?P<value>[A-Za-z0-9_-]{16,})", _parse_secret),
        (
            SECRET,
            r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
            r"(?P<value>[A-Za-z0-9_+/-]{8,}(?:\.[A-Za-z0-9_+/-]+)*)",
            _parse_secret,
        ),
        # To distinguish it from prose, a password without digits must be quoted, follow "=" or end a line.
        (
            SECRET,
            rf"""{_PASSWORD}[=:] ?(["'])(?P<value>[^"'\n]{{4,128}})\1""",
            _parse_password,
        ),
        (
            SECRET,
            rf"{_PASSWORD}=(?P<value>[\w!#%*+@^~-]{{6,}})(?![^\s&;])",
            _parse_password,
        ),
        (
            SECRET,
            rf"{_PASSWORD}[=:] ?(?P<value>[\w!#$%*+@^~-]{{6,}})\s*$",
            _parse_password,
        ),
        (
            IBAN,
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _parse_iban,
        ),
        (
            CARD,
            rf"{_ALONE}(?P<value>[2-6][0-9]{{3}}(?:[0-9]{{11,12}}"
            rf"|(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{5}})){_ENDED}",
            _parse_card,
        ),
        (
            IP_ADDRESS,
            r"(?<!\w)(?<!\d\.)(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.\d)",
            _parse_ip_address,
        ),
        (
            IP_ADDRESS,
            r"(?<![\w:])(?P<value>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
            _parse_ip_address,
        ),
        (
            NATIONAL_ID,
            rf"{_ALONE}(?P<value>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_ENDED}",
            _plain,
        ),
        (
            PHONE,
            rf"{_ALONE}(?:\+?1[ .-]?)?"
            rf"(?P<value>(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}}){_ENDED}",
            _parse_phone,
        ),
        (
            PHONE,
            rf"{_ALONE}\+(?:[17]|[0-9]{{3}}(?=[ .(-])|[0-9]{{2}})[ .-]?"
            rf"(?P<value>(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:[ .-]?[0-9]{{2,4}}){{2,4}}){_ENDED}",
            _parse_phone,
        ),
        (
            PHONE,
            rf"{_ALONE}(?<!\d )(?:1 )?"
            rf"(?P<value>(?:[2-9][0-9]{{2}} ){{2}}[0-9]{{4}}){_ENDED}(?! \d)",
            _parse_phone,
        ),
        (
            PHONE,
            r"\b(?i:t[eé]l(?:[eé](?:phone|fono?))?|phone|mobile?|cell|fax|call)\.?:? ?"
            rf"(?P<value>\(?[0-9]{{2,5}}\)?(?:[ ./-]?[0-9]{{2,8}}){{1,4}}){_ENDED}",
            _parse_phone,
        ),
    )
]
_IDENTIFIER_CUE = re.compile(r"[0-9@=:_]|AKIA")
_PRIVATE_KEY = regex.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
    r"(?P<value>(?:[^-]++|-(?!----))*+(?=-----END)|(?:\s+[A-Za-z0-9+/=]{16,})+)"
)


def _find_identifiers(text: str) -> Iterator[Mention]:
    """Yield identifier mentions. A prefilter skips lines without a cue, which covers most prose."""
    stop = 0
    while cue := _IDENTIFIER_CUE.search(text, stop):
        start = text.rfind("\n", 0, cue.start()) + 1
        stop = text.find("\n", cue.start())
        stop = len(text) if stop < 0 else stop
        for kind, pattern, parser in _IDENTIFIERS:
            for match in pattern.finditer(text, start, stop):
                if value := parser(match["value"]):
                    yield Mention(*match.span("value"), kind, value)
    for match in _PRIVATE_KEY.finditer(text):
        if value := _plain(match["value"]):
            yield Mention(*match.span("value"), SECRET, value)


def find_unambiguous_mentions(text: str) -> list[Mention]:
    """Return the PII mentions that can be detected without corpus statistics."""
    return [*_find_identifiers(text), *find_han_names(text)]


def extract_mailbox_parts(address: str) -> set[str]:
    """Return candidate names in an email's local part: each word, its prefixes and its suffixes."""
    words = MAILBOX_WORD.findall(address.partition("@")[0])
    parts = (
        part
        for word in words
        for i in range(len(word))
        for part in (word[:i], word[i:])
    )
    return {part for part in parts if len(part) >= _MIN_NAME_LENGTH}


def with_names(
    unambiguous: list[Mention],
    runs: Iterable[CapitalisedRun],
    capitalised_words: Iterable[tuple[int, str]],
    lowercase_ratios: Mapping[str, float],
) -> list[Mention]:
    """Add name mentions and sort by offset. On overlap, keep the earliest, then the longest."""
    mailbox_parts = frozenset().union(
        *(extract_mailbox_parts(m.value) for m in unambiguous if m.kind == EMAIL)
    )
    names = find_names(runs, capitalised_words, lowercase_ratios, mailbox_parts)
    mentions = []
    for mention in sorted([*unambiguous, *names], key=lambda m: (m.start, -m.stop)):
        if not mentions or mention.start >= mentions[-1].stop:
            mentions.append(mention)
    return mentions


def find_mentions(
    text: str, lowercase_ratios: Mapping[str, float] | None = None
) -> list[Mention]:
    """Find all PII in one text. Without corpus ``lowercase_ratios``, names need a context cue."""
    runs = find_capitalised_runs(text)
    return with_names(
        find_unambiguous_mentions(text),
        runs,
        find_capitalised_words(text, runs),
        lowercase_ratios or {},
    )
