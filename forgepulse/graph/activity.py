"""The bipartite graph of accounts and the repositories they contribute to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import is_contribution
from forgepulse.scratch import materialize

REPOSITORY = "repository"
CONTRIBUTOR = "contributor"

# Endpoint columns of an edge between two nodes of any kind.
ENDPOINT_COLUMNS = ("node", "neighbour")


@dataclass(frozen=True)
class ActivityGraph:
    """The account-repository graph, excluding null or empty names and declared bots.

    ``nodes`` has ``node_kind``, ``name``, ``total_events``, ``degree`` and a numeric ``node`` id.
    Within each kind, ids follow name order, so algorithms can break ties by name by comparing ids.
    ``edges`` has the ``repo`` and ``account`` ids, the pair's ``events`` count, and each endpoint's
    degree and total events.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> ActivityGraph:
        pair_counts = materialize(
            events.filter(is_contribution())
            .groupBy(
                F.col("repo_name").alias(REPOSITORY),
                F.col("actor_login").alias(CONTRIBUTOR),
            )
            .agg(F.count("*").alias("events"))
        )
        nodes = materialize(
            pair_counts.unpivot(
                "events", [REPOSITORY, CONTRIBUTOR], "node_kind", "name"
            )
            .groupBy("node_kind", "name")
            .agg(F.sum("events").alias("total_events"), F.count("*").alias("degree"))
            .orderBy("name", "node_kind")
            .withColumn("node", F.monotonically_increasing_id())
        )

        def select_endpoints(kind: str, id_column: str) -> DataFrame:
            return (
                nodes.filter(F.col("node_kind") == kind)
                .select("name", "node", "degree", "total_events")
                .toDF(kind, id_column, f"{id_column}_degree", f"{id_column}_events")
            )

        edges = pair_counts.join(select_endpoints(REPOSITORY, "repo"), REPOSITORY).join(
            select_endpoints(CONTRIBUTOR, "account"), CONTRIBUTOR
        )
        return cls(nodes, materialize(edges.drop(REPOSITORY, CONTRIBUTOR)))

    @property
    def repos(self) -> DataFrame:
        return self.nodes.filter(F.col("node_kind") == REPOSITORY)

    @property
    def accounts(self) -> DataFrame:
        return self.nodes.filter(F.col("node_kind") == CONTRIBUTOR)

    def with_names(self, rows: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace node id columns with name columns, specified as ``id_col=name_col``."""
        for id_col, name_col in column_mapping.items():
            rows = rows.join(
                self.nodes.select("node", "name").toDF(id_col, name_col), id_col
            ).drop(id_col)
        return rows


def symmetrize_pairs(rows: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    """Emit each row and a copy with every column pair swapped, in a single scan."""
    swap_map = {
        **dict(column_pairs),
        **{second: first for first, second in column_pairs},
    }
    swapped_columns = [
        F.col(swap_map.get(name, name)).alias(name) for name in rows.columns
    ]
    return rows.select(
        F.inline(F.array(F.struct(*rows.columns), F.struct(*swapped_columns)))
    )


def apply_label_mappings(
    rows: DataFrame, column: str, mappings: Sequence[DataFrame]
) -> DataFrame:
    """Apply ``node``-to-``label`` mappings to ``column`` in order, keeping unmapped values."""
    for mapping_df in mappings:
        joined_df = rows.join(mapping_df.toDF(column, "_moved"), column, "left")
        rows = joined_df.withColumn(column, F.coalesce("_moved", column)).select(
            rows.columns
        )
    return rows
