"""Deduplication by key. Partial aggregation before the shuffle prevents skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.cleaning import validation_problem
from forgepulse.operators.parsing import canonical_line, with_parsed_json


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_by: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = select_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_chosen"
    )
    grouped = df.groupBy(*keys).agg(selected_row, *aggregates)
    agg_columns = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, "_chosen.*", *agg_columns).select(
        *df.columns, *agg_columns
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus ``aggregates`` over all of its rows."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus ``aggregates`` over all of its rows."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by, aggregates)


def fingerprint() -> Column:
    """Hash the canonical form of a parsed ``line``, so equal JSON values get the same digest."""
    return F.sha2(canonical_line(), 256)


def deduplicate_events(
    lines: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the first ``line`` of each valid event, with its ``fingerprint`` and ``copies`` count.

    Events are duplicates if their JSON values are equal, regardless of formatting; events with the
    same id but different content are distinct. Only ``columns`` (all by default) are shuffled and
    returned. They may reference ``get_parsed_json()``.
    """
    valid = with_parsed_json(lines).filter(validation_problem().isNull())
    hashed = valid.select(
        *(columns or lines.columns), fingerprint().alias("fingerprint")
    )
    return first_per_key(
        hashed, ["fingerprint"], order_by, F.count("*").alias("copies")
    )
