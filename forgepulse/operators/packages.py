"""Attribute events to packages by matching repository names."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.literals import literal_array, literal_dataframe
from forgepulse.schema import TEXT, struct_of

# Packages that are compared when no list is given.
DEFAULT_PACKAGES = ("pandas", "numpy", "matplotlib", "pytorch", "tensorflow")

# Up to this many packages are inlined as separate predicates; longer lists use an array filter.
_MAX_INLINED_PACKAGES = 32
_PACKAGES_PER_PASS = 10_000

_PATTERN_SCHEMA = struct_of(name=TEXT, fixed_part=TEXT, escaped=TEXT)


def _build_pattern(package: str) -> tuple[str, str, str]:
    return (
        package,
        max(re.split("[%_]", package), key=len),
        package.replace("\\", "\\\\"),
    )


def _contains_pattern(text: Column, pattern: Column, suffix: str = "") -> Column:
    """Check whether ``text`` contains a package pattern followed by ``suffix``.

    Wildcards require a regex match. Prefiltering on the longest literal substring avoids that
    cost for nearly all rows.
    """
    literal_match = text.contains(F.concat(pattern["name"], F.lit(suffix)))
    like = F.like(text, F.concat(F.lit("%"), pattern["escaped"], F.lit(f"{suffix}%")))
    is_literal = pattern["name"] == pattern["fixed_part"]
    return text.contains(pattern["fixed_part"]) & F.when(
        is_literal, literal_match
    ).otherwise(like)


def _contains_constant_pattern(text: Column, package: str, suffix: str = "") -> Column:
    """Match like ``_contains_pattern``, for a package known at planning time."""
    name, fixed_part, escaped = _build_pattern(package)
    if name == fixed_part:
        return text.contains(name + suffix)
    return text.contains(fixed_part) & text.like(f"%{escaped}{suffix}%")


def match_packages(df: DataFrame, packages: Sequence[str]) -> DataFrame:
    """Return one row per input row and matching ``package_name``. Supports streaming input.

    A row matches if its lowercased ``repo_name`` contains the package, or the original name
    contains the package followed by ``-dev`` or ``lib``. In a package name, ``%`` and ``_`` are
    wildcards. Patterns are embedded in the plan as literals, so matching needs no join and takes
    one pass per 10,000 names.
    """
    names = sorted(set(packages))
    offsets = range(0, max(len(names), 1), _PACKAGES_PER_PASS)
    batches = (
        _explode_matches(df, names[start : start + _PACKAGES_PER_PASS])
        for start in offsets
    )
    return reduce(DataFrame.unionByName, batches)


def _explode_matches(df: DataFrame, names: Sequence[str]) -> DataFrame:
    repo_name = F.col("repo_name")
    repo_name_lower = F.col("_lowered")

    def is_match(pattern: Column | str) -> Column:
        contains = (
            _contains_constant_pattern
            if isinstance(pattern, str)
            else _contains_pattern
        )
        suffix_match = contains(repo_name, pattern, "-dev") | contains(
            repo_name, pattern, "lib"
        )
        return contains(repo_name_lower, pattern) | suffix_match

    if 0 < len(names) <= _MAX_INLINED_PACKAGES:
        matches = F.array(*(F.when(is_match(name), name) for name in names))
    else:
        matches = F.filter(
            literal_array(map(_build_pattern, names), _PATTERN_SCHEMA), is_match
        )["name"]
    return (
        df.withColumn("_lowered", F.lower("repo_name"))
        .select(*df.columns, F.explode(matches).alias("package_name"))
        .filter(F.col("package_name").isNotNull())
    )


def build_packages_df(spark: SparkSession, packages: Sequence[str]) -> DataFrame:
    """Return one row per distinct ``package_name``, for reports that include unmatched packages."""
    rows = [(name,) for name in sorted(set(packages))]
    return literal_dataframe(spark, rows, struct_of(package_name=TEXT))
