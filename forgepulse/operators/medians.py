"""Exact medians of groups too large to hold in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.scratch import materialize

# Each histogram bin spans about 0.3% of its values' magnitude.
_BINS_PER_DOUBLING = 256


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in the row's rank range, ``(before, before + weight]``."""
    return (F.col("before") < rank) & (rank <= F.col("before") + F.col("weight"))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values in each group of non-null ``keys``.

    Spark's built-in ``median`` buffers a whole group in memory. This uses a fine-grained histogram
    to find the one or two bins that contain the middle ranks, and sorts only those.
    """
    value = F.col(value_col).cast("double")
    bin_id = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BINS_PER_DOUBLING)
    value_counts = materialize(
        df.filter(value.isNotNull())
        .groupBy(*keys, bin_id.alias("band"), value.alias("number"))
        .agg(F.count("*").alias("weight"))
    )
    lower_rank = F.floor((F.col("size") + 1) / 2)
    upper_rank = F.floor(F.col("size") / 2) + 1

    key_window = Window.partitionBy(*keys)
    median_bins = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("size", F.sum("weight").over(key_window))
        .withColumn(
            "before", F.sum("weight").over(key_window.orderBy("band")) - F.col("weight")
        )
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .drop("weight")
    )

    bin_window = Window.partitionBy(*keys, "band").orderBy("number")
    return (
        value_counts.join(median_bins, [*keys, "band"])
        .withColumn(
            "before",
            F.col("before") + F.sum("weight").over(bin_window) - F.col("weight"),
        )
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .groupBy(*keys)
        .agg(F.avg("number").alias("median"))
    )
