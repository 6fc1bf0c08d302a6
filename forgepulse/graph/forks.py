"""Lineage of forked repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import FORK, is_non_empty
from forgepulse.operators.dedup import first_per_key
from forgepulse.operators.parsing import get_parsed_json, with_parsed_json
from forgepulse.scratch import frees_scratch, materialize


def fork_parents(events: DataFrame) -> DataFrame:
    """Return each ``fork_name`` with the ``parent_name`` from its earliest fork event."""
    order_cols = ["created_at", "event_id"]
    fork_events = (
        with_parsed_json(
            events.filter((F.col("event_type") == FORK) & is_non_empty("repo_name")),
            "payload",
        )
        .withColumn("fork_name", get_parsed_json()["forkee"]["full_name"].text())
        .select("fork_name", F.col("repo_name").alias("parent_name"), *order_cols)
        .filter(
            is_non_empty("fork_name") & (F.col("fork_name") != F.col("parent_name"))
        )
    )
    return first_per_key(fork_events, ["fork_name"], order_cols).drop(*order_cols)


@frees_scratch
def fork_lineage(events: DataFrame) -> DataFrame:
    """Resolve each fork's ``root_name`` and ``depth``; both are null if its ancestry has a cycle.

    Uses pointer jumping: each iteration advances a fork to its ancestor's ancestor, doubling the
    distance covered. While an acyclic chain is unresolved, every iteration resolves at least one
    fork, so the loop stops at the first iteration that resolves none.
    """
    parents = materialize(fork_parents(events))
    fork_flags = parents.select("fork_name", F.lit(True)).toDF("parent_name", "is_fork")
    lineage = materialize(
        parents.join(fork_flags, "parent_name", "left").select(
            *parents.columns,
            F.col("parent_name").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.col("is_fork").isNull().alias("at_root"),
        )
    )

    prev_unresolved_count = None
    unresolved_count = lineage.filter(~F.col("at_root")).count()
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors = lineage.drop("parent_name").toDF(
            "ancestor", "next", "further", "next_is_root"
        )
        advanced_forks = (
            lineage.filter(~F.col("at_root"))
            .join(ancestors, "ancestor")
            .select(
                *parents.columns,
                "next",
                F.col("depth") + F.col("further"),
                "next_is_root",
            )
        )
        lineage = materialize(lineage.filter("at_root").union(advanced_forks))
        prev_unresolved_count = unresolved_count
        unresolved_count = lineage.filter(~F.col("at_root")).count()

    return lineage.select(
        *parents.columns,
        F.when(F.col("at_root"), F.col("ancestor")).alias("root_name"),
        F.when(F.col("at_root"), F.col("depth").cast("int")).alias("depth"),
    )
