"""DataFrame helpers shared by several corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_KEYS = 2_000_000

# Limit off-heap memory: the JVM and the Python worker each hold copies of an Arrow batch, and every
# vectored read thread retains a buffer as large as the column chunk it read.
_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
}


def limit_buffers(spark: SparkSession) -> None:
    """Limit buffer sizes for long texts, without overriding explicit session settings."""
    for setting, value in _SMALL_BUFFER_CONF.items():
        spark.conf.set(setting, spark.conf.get(setting, value))


@contextmanager
def limited_buffers(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_buffers`` within a ``with`` block and restore the session settings on exit."""
    unset_settings = [
        setting
        for setting in _SMALL_BUFFER_CONF
        if spark.conf.get(setting, None) is None
    ]
    limit_buffers(spark)
    try:
        yield
    finally:
        for setting in unset_settings:
            spark.conf.unset(setting)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(name: str) -> Column:
    """Cast a text column to bytes so that even invalid UTF-8 can be passed to Python."""
    return F.col(name).cast("string").cast("binary")


def null_safe_key(key: Column) -> Column:
    """Wrap a string join key in a struct so that nulls match. The field ``name`` holds the key."""
    return F.struct(key.cast("string").alias("name"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, field_by_column: dict[str, str]
) -> DataFrame:
    """Compute ``struct`` once, and add or replace a column for each ``{column: field}``."""
    temp_col = unique_column_name(rows, "fields")
    fields = {
        column: F.col(temp_col)[field] for column, field in field_by_column.items()
    }
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def apply_to_columns(
    rows: DataFrame, columns: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to ``columns``, preserving the schema. The step may drop or duplicate rows.

    The other columns are packed into a struct so that columns added by the step can't overwrite them.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    packed = F.struct(*map(column_named, other_cols)).alias("others")
    return step(rows.select(*columns, packed)).select(
        [
            F.col("others")[name].alias(name) if name in other_cols else name
            for name in rows.columns
        ]
    )


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join against a single column of 64-bit keys.

    Counts the keys and broadcasts them if there are at most ``MAX_BROADCAST_KEYS``, to avoid
    shuffling long texts. Larger key sets fall back to a shuffle join.
    """
    key_col = unique_column_name(rows, "listed")
    keys = keys.toDF(key_col)
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return rows.join(keys, key == F.col(key_col), how)
