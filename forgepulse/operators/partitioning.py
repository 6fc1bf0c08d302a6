"""Partitioning helpers for stages that adaptive query execution can't size automatically."""

import math

from pyspark.sql import DataFrame, SparkSession


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, num_rows: int, rows_per_partition: int = 50_000
) -> int:
    """Return a partition count for ``num_rows``, capped at the session's shuffle partitions."""
    return max(
        1, min(_get_shuffle_partitions(spark), math.ceil(num_rows / rows_per_partition))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, for work that is expensive for its input size."""
    return df.repartition(_get_shuffle_partitions(df.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it has so few splits that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
