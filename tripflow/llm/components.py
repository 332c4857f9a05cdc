"""Label each connected component of linked documents with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.operators.graph import (
    symmetrize_edges,
    connected_components,
    label_groups_by_min_member,
)
from tripflow.workspace import materialize

LINKS_PER_TASK = 1 << 20


def compute_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node id reachable from it.

    ``edges`` (``src``, ``dst``) should be materialized, as it is counted first. A graph that fits in one
    task is solved in memory, and a larger one by distributed graph contraction.
    """
    if edges.count() <= LINKS_PER_TASK:
        return edges.coalesce(1).mapInArrow(
            _compute_partition_components, "node long, component long"
        )
    nodes = symmetrize_edges(edges).selectExpr("src as node").distinct()
    labelled_nodes = connected_components(nodes, "node", edges).withColumnRenamed(
        "component", "label"
    )
    labelled_nodes = materialize(labelled_nodes, "components")
    return label_groups_by_min_member(
        labelled_nodes, "node", "label", "component", "size"
    ).select("node", "component")


def compute_components_in_memory(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and the minimum id in each node's component, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, components = compute_components_in_memory(
            edges["src"].to_numpy(), edges["dst"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
