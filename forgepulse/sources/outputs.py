"""Run outputs. Each run writes to its own folder, so earlier results are never overwritten."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.files import FileSystemClient
from forgepulse.functions.times import utc_now
from forgepulse.operators.literals import literal_dataframe
from forgepulse.scratch import materialize
from forgepulse.session import run_concurrently

log = logging.getLogger(__name__)


def format_run_label(run_time: datetime | None = None) -> str:
    """Format the run time (default: now) for use in a folder name."""
    return f"{run_time or utc_now():%Y%m%d_%H%M%S_%f}"


def write_unless_empty(df: DataFrame, folder: str, name: str) -> bool:
    """Stage ``df`` as Parquet and publish it under ``name`` once complete, unless it is empty."""
    fs = FileSystemClient(df.sparkSession)
    with fs.temporary_folder(folder) as staging_dir:
        if materialize(df, f"{staging_dir}/{name}").isEmpty():
            return False
        fs.publish(f"{staging_dir}/{name}", f"{folder}/{name}")
        return True


@dataclass(frozen=True)
class RunOutput:
    """The named Parquet results of one run."""

    spark: SparkSession
    folder: str

    @classmethod
    def start(
        cls, spark: SparkSession, root: str, run_time: datetime | None = None
    ) -> RunOutput:
        return cls(spark, f"{root}/run_{format_run_label(run_time)}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def section(self, name: str) -> RunOutput:
        return RunOutput(self.spark, self.path(name))

    def names(self) -> list[str]:
        return FileSystemClient(self.spark).names_in(self.folder)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, skip_empty: bool = False) -> DataFrame:
        """Write a result and return a DataFrame that reads it back."""
        if not skip_empty:
            return materialize(df, self.path(name))
        if write_unless_empty(df, self.folder, name):
            return self.spark.read.schema(df.schema).parquet(self.path(name))
        return literal_dataframe(self.spark, [], df.schema)

    def write_all(
        self, results: Mapping[str, DataFrame], skip_empty: bool = False
    ) -> dict[str, DataFrame]:
        """Write independent results concurrently, raising if any write fails."""
        write_tasks = [
            partial(self.write, name, df, skip_empty) for name, df in results.items()
        ]
        return dict(zip(results, run_concurrently(self.spark, write_tasks)))

    def report_damage(self, errors: Mapping[str, str]) -> None:
        """Name any input files that were skipped or cut short in ``damaged_files.json``."""
        if errors:
            sorted_errors = dict(sorted(errors.items()))
            FileSystemClient(self.spark).write_json(
                self.path("damaged_files.json"), sorted_errors
            )

    def report(self, name: str, metrics: Mapping[str, float | None]) -> None:
        """Log metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        FileSystemClient(self.spark).write_json(self.path(f"{name}.json"), metrics)
