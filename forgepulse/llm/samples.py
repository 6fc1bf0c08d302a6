"""Bounded, deterministic sampling for model fitting."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: Column, size: int, total_rows: int) -> pa.Table:
    """Collect the ``size`` rows with the lowest ``key`` hashes, out of ``total_rows``.

    Rows are prefiltered by hash, so the tasks together send little more than the sample.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 2)
    fraction = min(1.0, (size + 6 * math.sqrt(size)) / max(total_rows, 1))
    return (
        df.filter(key_hash <= int(fraction * 2**62))
        .orderBy(key_hash)
        .limit(size)
        .toArrow()
    )
