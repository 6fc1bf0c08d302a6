"""Generate format-preserving surrogate values for pseudonymizing PII."""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterable
from random import Random

from forgepulse.llm.name_detection import GIVEN_NAME, SURNAME
from forgepulse.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES
from forgepulse.llm.pii_detection import (
    CARD,
    EMAIL,
    IBAN,
    IP_ADDRESS,
    MAILBOX_WORD,
    SECRET,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, a format is considered exhausted and surrogates get longer.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8
# Attempts to pick a listed given name of the same gender before falling back to blending two.
_MAX_NAME_LIST_ATTEMPTS = 2

# (vowels, consonants) for each script.
_ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _randomize_character(character: str, random: Random) -> str:
    """Randomize a digit or letter, preserving a letter's script and vowel or consonant class."""
    if character.isdigit():
        return random.choice(string.digits)
    if not character.isalpha():
        return character
    script = _get_unicode_script(character)
    if script in _ALPHABETS:
        vowels, consonants = _ALPHABETS[script]
        is_vowel = unicodedata.normalize("NFD", character.lower())[0] in vowels
        letter = random.choice(vowels if is_vowel else consonants)
        return letter.upper() if character.isupper() else letter
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    letters = (
        c for c in block if unicodedata.category(c) == unicodedata.category(character)
    )
    return random.choice(
        [letter for letter in letters if _get_unicode_script(letter) == script]
    )


def _randomize_text(text: str, random: Random) -> str:
    return "".join(_randomize_character(character, random) for character in text)


def _randomize_hex(text: str, random: Random) -> str:
    char_classes = (string.digits, "abcdef", "ABCDEF")
    return "".join(
        random.choice(next((c for c in char_classes if char in c), char))
        for char in text
    )


def _generate_ip_address(value: str, random: Random, used_up: bool) -> str:
    if used_up:
        return str(ipaddress.IPv6Address(0xFD << 120 | random.getrandbits(120)))
    if ":" in value:
        return _randomize_hex(value, random)
    octet_ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    return ".".join(
        str(random.randint(*octet_ranges[len(octet)])) for octet in value.split(".")
    )


def unaccented(text: str) -> str:
    letters = (
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )
    return unicodedata.normalize("NFC", "".join(letters))


def _generate_synthetic_name(
    value: str, gender: str | None, attempt: int, random: Random
) -> str:
    """Generate a name ending like a listed one of the same gender, or else like the original."""
    filler = _randomize_text(
        value[:2] * max(0, attempt - _MAX_NAME_LIST_ATTEMPTS - 1), random
    )
    known_names = GIVEN_NAMES.get((_get_unicode_script(value[0]).lower(), gender))
    if not known_names:
        return filler + _randomize_text(value[:-1], random) + value[-1]
    first, second = (name.lower() for name in random.sample(known_names, 2))
    return (
        first if attempt < _MAX_NAME_LIST_ATTEMPTS else first[:3] + filler + second[-3:]
    )


def _pseudonymize_mailbox(
    mailbox: str, name_surrogates: dict[str, str], random: Random
) -> str:
    """Replace names, including concatenated pairs, with their surrogates and randomize the rest."""
    segments = []
    for segment in MAILBOX_WORD.split(mailbox):
        word = unaccented(segment)
        splits = [
            (segment,),
            *((word[:i], word[i:]) for i in range(len(word) * word.isalpha())),
        ]
        best_split = max(
            splits,
            key=lambda parts: sum(
                len(part) for part in parts if part in name_surrogates
            ),
        )
        segments += [
            (
                unaccented(name_surrogates[p])
                if p in name_surrogates
                else _randomize_text(p, random)
            )
            for p in best_split
        ]
    return "".join(segments)


class SurrogateGenerator:
    """Generate surrogates from a secret ``key``. Without the key, they reveal only the format."""

    def __init__(self, key: str) -> None:
        self._key = key.encode()
        # Map given names through a keyed cyclic permutation per script and gender, so that no two
        # names share a surrogate and no name maps to itself.
        self._given_names = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(map(str.lower, names), key=self._digest)
            self._given_names |= zip(cycle, cycle[1:] + cycle[:1])

    def _digest(self, *parts: object) -> bytes:
        return hmac.digest(self._key, "\0".join(map(str, parts)).encode(), "sha256")

    def draw(
        self,
        kind: str,
        value: str,
        attempt: int = 0,
        gender: str | None = None,
        name_surrogates: Iterable[tuple[str, str]] | None = None,
    ) -> str:
        """Generate a surrogate for an entity. Each ``attempt`` yields an independent value.

        For a given name, optionally pass its ``gender``. For an email address, ``name_surrogates``
        optionally pairs each unaccented name in the mailbox with its surrogate.
        """
        random = Random(self._digest(kind, value, attempt))
        extra_length = max(0, attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
        if kind == GIVEN_NAME:
            return self._given_names.get(value) or _generate_synthetic_name(
                value, gender, attempt, random
            )
        if kind == SURNAME:
            ending = next((e for e in GENDERED_ENDINGS if value[2:].endswith(e)), "")
            return (
                _randomize_text(
                    value[0] * extra_length + value.removesuffix(ending), random
                )
                + ending
            )
        if kind == EMAIL:
            mailbox, domain = value.split("@")
            domain_prefix, _, tld = domain.rpartition(".")
            domain_prefix = _randomize_text(
                domain_prefix, Random(self._digest("domain", domain))
            )
            mailbox = _pseudonymize_mailbox(
                mailbox + "0" * extra_length, dict(name_surrogates or ()), random
            )
            return f"{mailbox}@{domain_prefix}.{tld}"
        if kind == IP_ADDRESS:
            return _generate_ip_address(value, random, used_up=extra_length > 0)

        value += "0" * extra_length
        if kind == SECRET:
            return (
                _randomize_text if value.strip(string.hexdigits) else _randomize_hex
            )(value, random)
        if kind == CARD:
            body = value[0] + _randomize_text(value[1:-1], random)
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        if kind == IBAN:
            country = value[:2]
            body = _randomize_text(value[4:], random)
            return f"{country}{98 - iban_remainder(f'{country}00{body}'):02}{body}"
        first_digit = "0" if value[0] == "0" else random.choice("2345678")
        return first_digit + _randomize_text(value[1:], random)


def written_like(original: str, surrogate: str) -> str:
    """Format the surrogate to match the separators and casing of the original mention."""
    original_parts, surrogate_parts = (
        re.split(r"([\W_]+)", text) for text in (original, surrogate)
    )
    if "@" in surrogate[1:-1] and original_parts[1::2] == surrogate_parts[1::2]:
        surrogate_parts[::2] = map(
            written_like, original_parts[::2], surrogate_parts[::2]
        )
        return "".join(surrogate_parts)
    alnum_indices = [
        index for index, character in enumerate(original) if character.isalnum()
    ]
    replacements = [character for character in surrogate if character.isalnum()]
    if len(alnum_indices) != len(replacements):
        if original.isupper():
            return surrogate.upper()
        return surrogate.capitalize() if original.istitle() else surrogate
    formatted = list(original)
    for index, character in zip(alnum_indices, replacements):
        formatted[index] = character.upper() if original[index].isupper() else character
    return "".join(formatted)
