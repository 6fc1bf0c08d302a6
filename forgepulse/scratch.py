"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from forgepulse.files import FileSystemClient

# Small row groups let the next stage split a skewed task's output file across many tasks.
_WRITE_OPTIONS = {"parquet.block.size": 8 * 1024 * 1024}

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgepulse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{_scope_folder.get() or shared_folder(spark)}/forgepulse-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the ``with`` block on exit.

    DataFrames materialized inside the block can't be used after it exits.
    """
    with FileSystemClient(spark).temporary_folder(shared_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, to scratch space by default, and read them back.

    This truncates lineage and gives the planner accurate size statistics. A materialized join
    side is broadcast only if it is below the session's broadcast threshold. Otherwise both sides
    reach the join as plain shuffles, the plan shape that AQE needs to split skewed partitions.
    """
    spark = rows.sparkSession
    path = path or scratch_folder(spark)
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def frees_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate data."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return materialize(compute(rows, *args, **kwargs), result_path)

    return wrapper
