"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a deterministic sampling hash (the ``ticket`` column). A source meets its target
with a number of full passes over its documents, plus a partial pass over those whose hash is below
a threshold. The threshold comes from a histogram of sizes bucketed by the hash's leading bits, in
which only the boundary bucket is refined. Documents are never sorted, and the list of sources is
never collected to the driver.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.frames import null_safe_key, unique_column_name
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.scratch import frees_scratch, materialize

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    ranked = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no source exceeds its limit."""
    limit = F.col("source_size") * max_repeats
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= limit)
        total, allocated, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(weight * scale, limit).alias("target")
            return sources.select(
                "source", "source_size", F.lit(budget).alias("budget"), target
            )
        scale = max(scale, (budget * total - allocated) / uncapped_weight)
        prev_n_capped = n_capped


def _build_histogram(items: DataFrame, shift: int) -> DataFrame:
    return items.groupBy("source", F.shiftright("ticket", shift).alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
    )


def _find_sampling_thresholds(
    items: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold whose sample size is closest to ``wanted``, per source and budget."""
    targets = targets.withColumn("parent", F.lit(0).cast("long"))
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    size, remaining = F.col("size"), F.col("wanted")
    is_resolved = F.col("low") == F.col("high")
    threshold = (F.col("low") + (2 * remaining >= size).cast("long")).alias("threshold")

    thresholds = []
    shift = _SAMPLING_HASH_BITS - _BUCKET_BITS
    while True:
        boundaries = materialize(
            histogram.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
            .join(targets, ["source", "parent"])
            .withColumn("wanted", remaining - (F.sum(size).over(bucket_window) - size))
            .filter((remaining >= 0) & (remaining < size))
        )
        thresholds.append(
            boundaries.filter(is_resolved).select("source", "budget", threshold)
        )
        targets = boundaries.filter(~is_resolved).select(
            "source", "budget", "wanted", F.col("bucket").alias("parent")
        )
        if targets.isEmpty():
            return reduce(DataFrame.union, thresholds)
        bucketed_items = items.withColumn("parent", F.shiftright("ticket", shift))
        items = materialize(bucketed_items.join(targets, ["source", "parent"], "semi"))
        shift -= _BUCKET_BITS
        histogram = _build_histogram(items, shift)


@frees_scratch
def _build_sampling_plans(
    items: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the target, full pass count and partial-pass threshold per source and budget."""
    items = materialize(items)
    histogram = materialize(_build_histogram(items, _SAMPLING_HASH_BITS - _BUCKET_BITS))
    weights = weights.groupBy(null_safe_key(F.col("source")).alias("source")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        histogram.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = reduce(
        DataFrame.union, (_allocate_budget(sources, b, max_repeats) for b in budgets)
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining = F.greatest(F.col("target") - passes * F.col("source_size"), F.lit(0.0))
    partial_targets = targets.select("source", "budget", remaining.alias("wanted"))
    return (
        targets.withColumn("passes", passes)
        .join(
            _find_sampling_thresholds(items, histogram, partial_targets),
            ["source", "budget"],
            "left",
        )
        .fillna({"threshold": 0})
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Column,
    source_col: str = "source",
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that each source meets its target.

    ``weights`` has the columns ``source`` and ``weight``. A budget is a multiple of the total
    ``size`` and is allocated to the sources by weight. Each target is capped at ``max_repeats``
    times the source's size, and the excess is redistributed. A source misses its target by at most
    half a document. Sampling depends only on ``key`` and ``seed``, and the sample for a smaller
    budget is a subset of the sample for a larger one.

    Returns one row per input row and ``budget``, with ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (copies times size). Existing columns with these names are overwritten.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and negative sizes count as 0. Rows with equal
    keys, including null, are sampled together, and documents are never split, regardless of length.
    Empty input returns no rows.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "need at least one budget, none negative, and max_repeats >= 1"
        )
    source = null_safe_key(F.col(source_col))
    size = F.greatest(size.cast("long"), F.lit(0))
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key), 64 - _SAMPLING_HASH_BITS
    )
    items = docs.select(
        source.alias("source"), size.alias("size"), sampling_hash.alias("ticket")
    )
    plans = _build_sampling_plans(
        items, weights, sorted(set(map(float, budgets))), max_repeats
    )

    plan_col = unique_column_name(docs, "recipe")
    plan = F.col(plan_col)
    copies = plan["passes"] + (sampling_hash < plan["threshold"]).cast("long")
    plan_fields = {field: plan[field] for field in ("budget", "source_size", "target")}
    return (
        docs.join(plans.select(F.struct("*").alias(plan_col)), source == plan["source"])
        .withColumns({"size": size, **plan_fields, "copies": copies.cast("int")})
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop(plan_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times, numbered by ``copy``."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
