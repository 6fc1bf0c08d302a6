"""Null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup = right.select([F.col(key).alias(f"_wanted_{key}") for key in keys])
    return left.join(
        lookup, [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys], how
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with a join key match in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, keys, "semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no join key match in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, keys, "anti")
