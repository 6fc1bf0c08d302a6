"""Lossless round-tripping of JSON values through Spark's parsers.

Spark's parsers convert some numbers to doubles and replace unpaired surrogates with a question
mark. In the few documents affected, these values are masked as sentinel-prefixed text before
parsing and restored afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers start with a Unicode noncharacter. Occurrences of it in the input are masked too.
_SENTINEL = chr(0xFDD0)
_NUMBER_MARK = f"{_SENTINEL}n"
_ESCAPE_MARK = f"{_SENTINEL}u"
_DECIMAL_DIGITS = 38

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_HIGH = r"\\u[dD][89abAB]\w\w"
_LOW = r"\\u[dD][c-fC-F]\w\w"
_ESCAPE = (
    rf"\G((?:[^\\]++|{_HIGH}{_LOW}|\\(?!u(?i:d[89a-f]|fdd0)).)*+)\\u(\p{{XDigit}}{{4}})"
)

# Prefix patterns for numbers that a variant can't represent exactly: those with an exponent or too
# many digits for a decimal. Copying JSON tokens also converts fractional numbers to doubles, which
# preserves only short ones.
_VARIANT_UNSAFE_NUMBER = rf"[\d.]++[eE]|[\d.]{{{_DECIMAL_DIGITS}}}"
_COPY_UNSAFE_NUMBER = r"[\d.]++[eE]|\d{19}|(?=\d++\.)[\d.]{13}"


def _may_contain_unsafe_value(text: Column, prefix_pattern: str) -> Column:
    """Check if JSON may contain an unpaired surrogate or a number matching ``prefix_pattern``."""
    number = rf"\s*+-?(?=\d)(?:{prefix_pattern})[\d.eE+-]*+\s*+"
    # Most values are strings, which the lookahead rejects on their first character.
    has_number = text.rlike(rf'[:,\[](?!"){number}[,\]\x7D]')
    is_number = ~text.endswith("}") & text.rlike(rf"\A{number}\z")
    has_escape = text.contains(_SENTINEL) | (text.contains("\\u") & text.rlike(_ESCAPE))
    return has_number | is_number | has_escape


def exceeds_variant_limits(text: Column) -> Column:
    """Check if parsing JSON text as a variant may be lossy. Plain decimals are parsed exactly."""
    return _may_contain_unsafe_value(text, _VARIANT_UNSAFE_NUMBER)


def _mask_escapes(text: Column) -> Column:
    escaped = F.replace(
        text, F.lit(_SENTINEL), F.lit(_SENTINEL.encode("unicode_escape").decode())
    )
    return F.regexp_replace(escaped, _ESCAPE, f"$1{_ESCAPE_MARK}$2")


def mask_unsafe_values(text: Column) -> Column:
    """Mask all numbers and unpaired surrogates if copying the JSON tokens could corrupt any."""
    number_pattern = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?!\s*:)'
    masked = F.regexp_replace(
        _mask_escapes(text), number_pattern, f'$1"{_NUMBER_MARK}$2"'
    )
    return F.when(
        _may_contain_unsafe_value(text, _COPY_UNSAFE_NUMBER), masked
    ).otherwise(text)


def _strip_sentinels(text: Column) -> Column:
    """Restore masked values. Uses ``text`` once so a large expression isn't repeated in the plan."""
    numbers_restored = F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.replace(numbers_restored, F.lit(_ESCAPE_MARK), F.lit("\\u"))


def unmask_json(text: Column) -> Column:
    """Restore the original values in JSON text copied or serialized from masked JSON."""
    return F.when(text.contains(_SENTINEL), _strip_sentinels(text)).otherwise(text)


def unmask_scalar(content: Column) -> Column:
    """Convert the unquoted content of a masked string or number to JSON; null if not masked."""
    json_array = F.to_json(F.array(content))
    return F.when(
        content.contains(_SENTINEL), _strip_sentinels(F.btrim(json_array, F.lit("[]")))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` for reuse in ``func``, so it appears in the plan and is evaluated once."""
    return F.transform(F.array(value), func)[0]


def _format_number(number: Column) -> Column:
    """Format ``digits * 10**power``, using an exponent only if it doesn't fit a decimal."""
    digits, power = number["digits"], number["power"]
    length = F.length(digits)
    scale = (-power).cast("int")
    padded = F.lpad(digits, F.greatest(length, scale + 1), "0")
    exceeds_precision = F.greatest(length, length + power, -power) > _DECIMAL_DIGITS
    return (
        F.when(exceeds_precision, F.concat(digits, F.lit("e"), power.cast("string")))
        .when(power >= 0, F.rpad(digits, length - scale, "0"))
        .otherwise(F.overlay(padded, F.lit("."), F.length(padded) - scale + 1, 0))
    )


def _normalize_number(number: Column) -> Column:
    """Return a number's masked canonical form, matching variant formatting for values that fit."""

    def canonicalize(parts: Column) -> Column:
        sign, integer, fraction, exponent = (parts[i] for i in range(4))
        unpadded = F.ltrim(F.concat(integer, fraction), F.lit("0"))
        digits = F.rtrim(unpadded, F.lit("0"))
        parsed_exponent = (
            F.when(exponent == "", "0").otherwise(exponent).try_cast("decimal(30)")
        )
        power = parsed_exponent + (
            F.length(unpadded) - F.length(digits) - F.length(fraction)
        )
        formatted = _let(
            F.struct(digits.alias("digits"), power.alias("power")), _format_number
        )
        return F.when(digits == "", "0").otherwise(
            F.coalesce(F.concat(sign, formatted), number)
        )

    parts = F.split(
        F.regexp_replace(number, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", "$1 $2 $3 $4"), " "
    )
    return F.concat(F.lit(f'"{_NUMBER_MARK}'), _let(parts, canonicalize), F.lit('"'))


def canonicalize_json(text: Column) -> Column:
    """Rewrite valid JSON with sorted keys, no whitespace, and normalized escapes and numbers.

    Only numbers that a variant can't represent are extracted and normalized separately.
    """

    def lowercase_escape(segment: Column, index: Column) -> Column:
        return F.when(index == 0, segment).otherwise(
            F.overlay(segment, F.lower(segment[1:4]), 1)
        )

    def normalize_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, _normalize_number(segment)).otherwise(segment)

    escape_segments = F.transform(
        F.split(_mask_escapes(text), _ESCAPE_MARK), lowercase_escape
    )
    safe_pattern = rf'{_STRING}|[^"\d-]++|(?!-?(?:{_VARIANT_UNSAFE_NUMBER})){_NUMBER}'
    delimited = F.regexp_replace(
        F.array_join(escape_segments, _ESCAPE_MARK),
        rf"\G((?:{safe_pattern})*+)({_NUMBER})",
        f"$1{_NUMBER_MARK}$2{_NUMBER_MARK}",
    )
    segments = F.transform(F.split(delimited, _NUMBER_MARK), normalize_segment)
    return _strip_sentinels(F.to_json(F.try_parse_json(F.array_join(segments, ""))))
