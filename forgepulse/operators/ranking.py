"""Top-k and row numbering that avoid shuffling a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.scratch import materialize

_NUM_SHARDS = 256


def sum_subquery(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery, for use as the denominator of a ratio."""
    return df.agg(F.sum(column)).scalar()


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    Above it, each group is first salted into shards and the limit is applied per shard.
    """

    def take_top(candidates: DataFrame, *shard_keys: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *shard_keys).orderBy(*order_by)
        return candidates.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= limit
        )

    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        df = take_top(df, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SHARDS)))
    return take_top(df)


def add_row_numbers_by_block(
    df: DataFrame, keys: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Number presorted rows from 1 within each group of ``keys``, without repartitioning them.

    Each group must consist of blocks ordered by ``block_col``, and each block must be sorted and
    contiguous within a single partition. Only one summary row per block is shuffled.
    """
    indexed = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    blocks = indexed.groupBy(*keys, block_col).agg(
        F.min(output_col).alias("first"), F.count("*").alias("size")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*keys).orderBy(block_col)
    ) - F.col("size")
    offsets = blocks.select(
        *keys, block_col, (rows_before + 1 - F.col("first")).alias("_shift")
    )
    return (
        indexed.join(materialize(offsets), [*keys, block_col])
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(block_col, "_shift")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers by ``order_by``, globally or per group of non-null ``keys``.

    The sort is distributed, so a large group is split across many tasks.
    """
    ordered = df.orderBy(*keys, *order_by).withColumn("_block", F.spark_partition_id())
    return add_row_numbers_by_block(ordered, keys, "_block", output_col)
