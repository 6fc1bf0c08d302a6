"""Embed lists from job parameters as literals in a query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_array(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Encode any number of rows of strings and numbers as a single array-of-structs expression."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, starts no Python workers."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, schema)))
