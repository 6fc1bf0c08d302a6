"""Staging folder for the flattened loads consumed by the streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.files import FileSystemClient, build_glob_pattern
from forgepulse.schema import STAGED_EVENT_SCHEMA


@dataclass(frozen=True)
class StagingFolder:
    """A staging area with one subfolder of Parquet files per load."""

    spark: SparkSession
    folder: str

    def land(self, staged_df: DataFrame) -> None:
        """Write staged events, publishing each load atomically in ``load_no`` order."""
        fs = FileSystemClient(self.spark)
        with fs.temporary_folder(self.folder) as temp_dir:
            rebalanced_df = staged_df.withColumn("load", F.col("load_no")).hint(
                "rebalance", "load"
            )
            rebalanced_df.write.partitionBy("load").parquet(f"{temp_dir}/loads")
            for load_no in sorted(map(int, fs.partition_values(f"{temp_dir}/loads"))):
                fs.publish(
                    f"{temp_dir}/loads/load={load_no}",
                    f"{self.folder}/load-{load_no:06d}",
                )

    def read(self) -> DataFrame:
        """Read all staged events."""
        return self.spark.read.schema(STAGED_EVENT_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def names(self) -> list[str]:
        """Return the folder names of the published loads, in load order."""
        names = [
            name
            for name in FileSystemClient(self.spark).names_in(self.folder)
            if name[0] not in "._"
        ]
        return sorted(names, key=lambda name: (len(name), name))

    def stream(self, names: Sequence[str] | None = None) -> DataFrame:
        """Stream the named loads (default: all). Each micro-batch has the loads added since the last."""
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(STAGED_EVENT_SCHEMA).options(**options)
        return reader.parquet(build_glob_pattern(self.folder, names))
