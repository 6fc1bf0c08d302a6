"""Deduplicate rows into distinct items, then cluster the rows using the links between items."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.components import connected_components
from forgepulse.scratch import materialize

# Item ``id`` is linked to ``n_links`` more rows and is in the same cluster as item ``reaches``.
# An item may have several records, whose counts are summed.
LINK_SCHEMA = "id long, n_links long, reaches long"

LINKS_PER_TASK = 1_000_000


def collapse_exact_duplicates(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate rows into one item per ``fingerprint``, so duplicates are compared only once.

    Each item has an ``id``, its row count as ``weight``, its minimum ``key`` as ``first``, and
    ``extra_cols`` taken from an arbitrary row. Rows with a null fingerprint are dropped.
    """
    items = (
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("weight"),
            F.min("key").alias("first"),
            *(F.any_value(name).alias(name) for name in extra_cols),
        )
    )
    return materialize(items.withColumn("id", F.monotonically_increasing_id()))


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its connected component."""
    labels = np.arange(count)
    while len(left):
        left, right = np.minimum(left, right), np.maximum(left, right)
        np.minimum.at(labels, right, left)
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def _label_in_memory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        ids, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        labels = ids[find_component_roots(len(ids), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"id": ids, "label": labels})


def component_labels(links: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each linked ``id``.

    Distributed contraction takes several passes, so the links are counted first and labelled in
    memory if they fit in a single task.
    """
    links = materialize(links.filter(F.col("id") != F.col("reaches")).distinct())
    if links.count() <= LINKS_PER_TASK:
        return links.coalesce(1).mapInArrow(_label_in_memory, "id long, label long")
    return connected_components(links.toDF("node", "neighbour")).withColumnRenamed(
        "node", "id"
    )


def assign_clusters(rows: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``class_id`` (the smallest ``key`` in the cluster) to every row.

    Linked rows also get a ``label``, which distinguishes clusters even when keys are duplicated.
    """
    links = materialize(links)
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    labelled = materialize(
        items.join(link_counts, "id", "left")
        .join(component_labels(links.select("id", "reaches")), "id", "left")
        .select(
            "fingerprint",
            "first",
            F.coalesce("label", "id").alias("label"),
            (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    cluster_ids = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("class_id"))
    )
    clusters = materialize(labelled.join(cluster_ids, "label").drop("first"))
    return rows.join(clusters, "fingerprint", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "key"),
        }
    )
