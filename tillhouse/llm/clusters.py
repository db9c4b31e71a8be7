"""Cluster duplicates by finding the connected components of the duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.operators.components import connected_components, relabel

MAX_EDGES_PER_TASK = 500_000


def clusters(
    edges: DataFrame, scratch: ScratchSpace, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, identified by one of its member nodes.

    The graph is contracted in parallel until at most ``task_links`` edges remain, which a single task then merges.
    """

    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            _label_nodes, "node long, component long"
        )

    return connected_components(edges, scratch, label_in_single_task, task_links)


def with_component_ids(
    df: DataFrame,
    id_column: str,
    edges: DataFrame,
    scratch: ScratchSpace,
    task_links: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, true if the row has that id.

    Rows with a null id get a null component and are kept.
    """
    labels = clusters(edges, scratch, task_links)
    min_ids = scratch.table(
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    labels = relabel(labels, min_ids, "component").toDF(id_column, "component_id")
    component_id = F.coalesce("component_id", id_column)
    return df.join(labels, id_column, "left").withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }
    )


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the labels after adding edges from ``src`` to ``dst``. A label is the smallest node in its component."""
    labels = labels.copy()
    while len(src):
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
