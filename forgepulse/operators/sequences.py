"""Skew-resistant operators over each key's events in time order.

A window partitioned only by key would put the busiest repository or account into one task. These
operators process bounded slices of each key's events in parallel, then merge the results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import floor_time, seconds_between
from forgepulse.scratch import materialize


def _assign_range_slices(events: DataFrame, key: str, *columns: str) -> DataFrame:
    """Range-partition events evenly by key, time and id, adding the partition id as ``slice``.

    Boundaries are sampled from the data, so even a burst with a single timestamp is split.
    """
    partitioned = events.repartitionByRange(key, "created_at", "event_id")
    return materialize(
        partitioned.select(
            key, "created_at", *columns, F.spark_partition_id().alias("slice")
        )
    )


def compute_event_gaps(events: DataFrame, key: str) -> DataFrame:
    """Return one row with ``gap_seconds`` for each pair of consecutive events per ``key``."""
    created_at = F.col("created_at")
    sliced = _assign_range_slices(events, key)
    slice_window = Window.partitionBy(key, "slice").orderBy(created_at)
    intra_slice_pairs = sliced.withColumn(
        "previous", F.lag(created_at).over(slice_window)
    )
    cross_slice_pairs = (
        sliced.groupBy(key, "slice")
        .agg(
            F.min(created_at).alias("created_at"), F.max(created_at).alias("slice_end")
        )
        .withColumn(
            "previous",
            F.lag("slice_end").over(Window.partitionBy(key).orderBy("slice")),
        )
    )
    gap = seconds_between(F.col("previous"), created_at).cast("double")
    return (
        intra_slice_pairs.unionByName(cross_slice_pairs.drop("slice_end"))
        .filter(F.col("previous").isNotNull())
        .select(key, gap.alias("gap_seconds"))
    )


def with_next_milestone(
    events: DataFrame, milestones: DataFrame, key: str, seq_col: str
) -> DataFrame:
    """Forward as-of join: add the lowest ``seq_col`` of a key's milestones at or after each event.

    Both inputs need ``created_at``, and ``seq_col`` must be non-decreasing over time. Events after
    their key's last milestone are dropped. ``event_id`` is only used to split bursts across
    partitions and is not returned.
    """
    columns = [name for name in events.columns if name != "event_id"]
    combined = events.unionByName(milestones.select(key, "created_at", seq_col), True)
    partitioned = combined.repartitionByRange(
        key, "created_at", F.asc_nulls_first(seq_col), "event_id"
    )
    sliced = materialize(
        partitioned.select(*columns, seq_col, F.spark_partition_id().alias("slice"))
    )

    key_window = Window.partitionBy(key).orderBy(F.desc("slice"))
    slice_window = Window.partitionBy(key, "slice").orderBy(F.desc("created_at"))
    next_seq = F.min(F.min(seq_col)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_milestones = materialize(
        sliced.groupBy(key, "slice").agg(next_seq.alias("beyond"))
    )
    return (
        sliced.withColumn("within", F.min(seq_col).over(slice_window))
        .filter(F.col(seq_col).isNull())
        .join(next_milestones, [key, "slice"])
        .select(*columns, F.coalesce("within", "beyond").alias(seq_col))
        .filter(F.col(seq_col).isNotNull())
    )


def find_value_runs(events: DataFrame, key: str, value_col: str) -> DataFrame:
    """Find the maximal runs of consecutive events per ``key`` with the same non-null ``value_col``.

    Events are ordered by ``created_at``, then ``event_id``. Each run has a 1-based ``version``,
    ``valid_from``, ``valid_to`` (the start of the next run) and an ``events`` count.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy("created_at", "event_id")
    value_changed = ~F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col))
    partial_runs = materialize(
        _assign_range_slices(events, key, "event_id", value_col)
        .withColumn("starts_piece", value_changed)
        .withColumn("piece", F.count_if("starts_piece").over(slice_window))
        .groupBy(key, "slice", "piece", value_col)
        .agg(F.min("created_at").alias("valid_from"), F.count("*").alias("events"))
    )

    slices = partial_runs.groupBy(key, "slice").agg(
        F.count("*").alias("pieces"),
        F.min_by(value_col, "piece").alias("opening"),
        F.max_by(value_col, "piece").alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_run = F.lag("closing").over(key_window).eqNullSafe(F.col("opening"))
    offsets = slices.withColumn(
        "new_runs", F.col("pieces") - continues_run.cast("int")
    ).select(
        key,
        "slice",
        (F.sum("new_runs").over(key_window) - F.col("pieces")).alias("offset"),
    )

    version = (F.col("offset") + F.col("piece")).cast("int").alias("version")
    runs = materialize(
        partial_runs.join(offsets, [key, "slice"])
        .groupBy(key, version, value_col)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("events").alias("events"))
    )
    run_ends = runs.select(
        key,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return runs.join(
        run_ends.filter(F.col("version") > 0), [key, "version"], "left"
    ).select(key, "version", value_col, "valid_from", "valid_to", "events")


def build_session_fragments(
    events: DataFrame, key: str, max_gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into ``max_gap``-wide time buckets, so each falls within one session."""
    bucket = floor_time(F.col("created_at"), max_gap).alias("slot")
    fragments = events.groupBy(key, bucket).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("events"),
    )
    return fragments.drop("slot")


def merge_sessions(fragments: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's fragments or sessions that are at most ``max_gap`` apart."""
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = seconds_between(previous_end, F.col("session_start"))
    return (
        fragments.withColumn("follows_pause", gap > max_gap.total_seconds())
        .withColumn("session", F.count_if("follows_pause").over(key_window))
        .groupBy(key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
