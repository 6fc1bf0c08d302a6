"""Segment repositories by activity mix using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.files import FileSystemClient
from forgepulse.functions.events import (
    ISSUE,
    MIN_EVENTS,
    PULL_REQUEST,
    PUSH,
    STAR,
    is_non_empty,
    is_type,
)
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.session import run_concurrently
from forgepulse.sources.outputs import RunOutput

SHARE_EVENT_TYPES = {
    "push_share": PUSH,
    "issue_share": ISSUE,
    "pr_share": PULL_REQUEST,
    "star_share": STAR,
}

_RESTART_BATCH_SIZE = 3
_MAX_RESTARTS = 30


@dataclass(frozen=True)
class SegmentModel:
    """Segment centroids, each with one coordinate per entry in ``SHARE_EVENT_TYPES``."""

    centres: Sequence[Sequence[float]]

    def nearest(self) -> Column:
        """Return the index of the centroid closest to each row's activity shares."""

        def squared_distance(centre: Sequence[float]) -> Column:
            return sum(
                (F.col(share) - coord) ** 2
                for share, coord in zip(SHARE_EVENT_TYPES, centre)
            )

        distances = F.array(*map(squared_distance, self.centres)).cast("array<double>")
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystemClient(spark).write_json(
            path, [dict(zip(SHARE_EVENT_TYPES, centre)) for centre in self.centres]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(
            [
                [centre[share] for share in SHARE_EVENT_TYPES]
                for centre in FileSystemClient(spark).read_json(path)
            ]
        )


def compute_activity_mix(events: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Compute the shares of push, issue, pull request and star events per active repository."""
    total = F.count("*")
    shares = [
        (F.count_if(is_type(event_type)) / total).alias(name)
        for name, event_type in SHARE_EVENT_TYPES.items()
    ]
    return (
        events.filter(is_non_empty("repo_name"))
        .groupBy("repo_name")
        .agg(total.alias("total_events"), *shares)
        .filter(F.col("total_events") >= min_events)
        .drop("total_events")
    )


def fit_segments(activity_mix: DataFrame, num_segments: int) -> SegmentModel:
    """Fit k-means with multiple restarts and return the lowest-cost model with no empty clusters.

    Identical activity mixes are deduplicated into one weighted point. If there are at most
    ``num_segments`` distinct points, each becomes its own segment.
    """
    points = materialize(
        activity_mix.groupBy(*SHARE_EVENT_TYPES).agg(
            F.count("*").cast("double").alias("weight")
        )
    )
    first_points = points.select(*SHARE_EVENT_TYPES).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return SegmentModel(sorted(map(list, first_points)))

    vectors = VectorAssembler(
        inputCols=list(SHARE_EVENT_TYPES), outputCol="features"
    ).transform(points)

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]] | None:
        model = KMeans(k=num_segments, seed=seed, weightCol="weight", maxIter=100).fit(
            vectors
        )
        if 0 in model.summary.clusterSizes:
            return None
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    for first_seed in range(0, _MAX_RESTARTS, _RESTART_BATCH_SIZE):
        restarts = [
            partial(fit_kmeans, first_seed + offset)
            for offset in range(_RESTART_BATCH_SIZE)
        ]
        if valid_runs := list(
            filter(None, run_concurrently(activity_mix.sparkSession, restarts))
        ):
            _, centres = min(valid_runs)
            return SegmentModel(centres)
    raise RuntimeError(f"k-means left a segment empty in all of {_MAX_RESTARTS} starts")


def segment_repositories(
    events: DataFrame, output: RunOutput, num_segments: int = 5
) -> DataFrame:
    """Fit the segment model, save its centroids and write each repository's ``segment``."""
    spark = events.sparkSession
    with scratch_scope(spark):
        activity_mix = materialize(compute_activity_mix(events))
        model = fit_segments(activity_mix, num_segments)
        model.save(spark, output.path("segment_centres.json"))
        return output.write(
            "segments", activity_mix.withColumn("segment", model.nearest())
        )
