"""Tolerant JSON parsing: malformed input yields null, never an error or a partial value."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.json_text import (
    canonicalize_json,
    mask_unsafe_values,
    exceeds_variant_limits,
    unmask_json,
)
from forgepulse.functions.json_values import JsonValue

PARSED_COLUMN = "_parsed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent downstream filters from being pushed below ``expr``, which would re-evaluate it."""
    return F.explode(F.array(expr))


def with_parsed_json(df: DataFrame, column: str = "line") -> DataFrame:
    """Parse a string column once per row, for use by ``is_json`` and ``get_parsed_json``.

    Spark's parser stops after the first value, so it would parse ``502 Bad Gateway`` as a number.
    To detect trailing content, the text is wrapped in an array, followed by its checksum. The
    checksum is parsed as the second element only if the text is exactly one JSON value.
    """
    text = F.col(column)
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    is_single_value = JsonValue(F.col(PARSED_COLUMN))[1].text() == checksum
    return df.withColumn(PARSED_COLUMN, _prevent_filter_pushdown(wrapped)).withColumn(
        PARSED_COLUMN,
        _prevent_filter_pushdown(F.when(is_single_value, F.col(PARSED_COLUMN))),
    )


def is_json() -> Column:
    """Check whether the text passed to ``with_parsed_json`` is well-formed JSON of any type."""
    return F.col(PARSED_COLUMN).isNotNull()


def get_parsed_json() -> JsonValue:
    """Return the value parsed by ``with_parsed_json``; missing if the text is malformed."""
    return JsonValue(F.col(PARSED_COLUMN))[0]


@cache
def canonical_line() -> Column:
    """Return a parsed ``line`` as canonical JSON, or null if it is malformed."""
    line = F.col("line")
    from_text = F.when(
        is_json() & exceeds_variant_limits(line), canonicalize_json(line)
    )
    return F.coalesce(from_text, get_parsed_json().canonical())


def filter_valid_json(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line`` is well-formed JSON of any type, unchanged."""
    return with_parsed_json(lines).filter(is_json()).drop(PARSED_COLUMN)


def parse_or_default(lines: DataFrame, default: str | None = None) -> DataFrame:
    """Add ``json``: the canonical ``line``, or ``default`` if malformed (see ``is_default``)."""
    return with_parsed_json(lines).select(
        *lines.columns,
        F.coalesce(canonical_line(), F.lit(default)).alias("json"),
        (~is_json()).alias("is_default"),
    )


def _with_members(documents: DataFrame, column: str) -> DataFrame:
    """Add ``_members``: one variant per element, or null unless the text is exactly one JSON array.

    A whole document may exceed the variant size limit, so it is never parsed as a single variant.
    The checksum detects trailing content, as in ``with_parsed_json``.
    """
    text = F.col(column)
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(",["), checksum, F.lit("]]"))
    arrays = F.col("_arrays")
    is_single_value = JsonValue(F.get(F.get(arrays, 1), 0)).text() == checksum
    return (
        documents.withColumn(
            "_arrays",
            F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("_members", F.when(is_single_value, F.get(arrays, 0)))
        .drop("_arrays")
    )


def explode_json_array(
    documents: DataFrame, column: str = "body", mark_damaged: bool = False
) -> DataFrame:
    """Explode a JSON array column into one row per element: a 1-based ``position`` and ``line``.

    A truncated or non-array document produces no rows or, if ``mark_damaged`` is set, a single
    row with a null ``line``.
    """
    other_columns = [name for name in documents.columns if name != column]
    masked = mask_unsafe_values(F.col(column))
    # Copying an object's tokens is far cheaper than serializing its variant, and keeps key order.
    elements = F.arrays_zip(
        F.col("_members").alias("value"),
        F.from_json(column, "array<string>").alias("text"),
    )
    if mark_damaged:
        elements = F.coalesce(elements, F.array(F.lit(None)))
    value = JsonValue(F.col("member.value"))
    line = F.when(value.is_object(), F.col("member.text")).otherwise(value.canonical())
    return (
        _with_members(
            documents.withColumn(column, _prevent_filter_pushdown(masked)), column
        )
        .select(*other_columns, F.posexplode(elements).alias("index", "member"))
        .select(
            *other_columns, (F.col("index") + 1).alias("position"), line.alias("line")
        )
        .withColumn("line", unmask_json(F.col("line")))
    )


def with_member_count(documents: DataFrame, column: str = "body") -> DataFrame:
    """Replace a JSON array column with its length, ``members``; null for a malformed array."""
    counted = _with_members(documents, column).withColumn(
        "members", F.array_size("_members")
    )
    return counted.drop("_members", column)
