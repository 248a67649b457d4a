"""Connected components by randomized contraction.

Each iteration assigns every node a new random priority. Each task contracts its local components
into the node with the minimum priority, each node picks the minimum-priority candidate parent across
tasks, and the edges are relabeled with those parents. Every iteration removes a constant fraction of
the nodes regardless of graph topology, and no task needs all the edges of a node or component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from reelmart.llm.batches import splitmix64
from reelmart.llm.frames import ROWS_PER_TASK, join_lookup, coalesce_for_row_count
from reelmart.sources.scratch import checkpoint


def connected_components(
    edges: DataFrame, edges_per_merge: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for an undirected edge list with bigint columns ``a, b``.

    Each component is labeled with one of its node IDs. Self-loops and edges with a null endpoint
    are ignored.
    """
    edges = checkpoint(edges.select("a", "b").filter("a != b"))
    labels = edges.selectExpr("a AS node", "b AS component").limit(0)
    label_count = 0
    parent_maps: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        merge_fn = partial(
            _propose_merges, salt=len(parent_maps), edges_per_merge=edges_per_merge
        )
        candidates = coalesce_for_row_count(edges, edge_count).mapInArrow(
            merge_fn, "node long, parent long, priority long"
        )
        best_parents = candidates.groupBy("node").agg(
            min_by("parent", "priority").alias("parent")
        )
        parents = checkpoint(coalesce_for_row_count(best_parents, 2 * edge_count))
        parent_maps.append((parents, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges,
                parents.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                2 * edge_count,
            )
        edges = edges.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = checkpoint(coalesce_for_row_count(edges.distinct(), edge_count))

    for parents, node_count in reversed(parent_maps):
        joined = join_lookup(
            parents, labels.toDF("parent", "component"), "parent", label_count, "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, parent) AS component")
        labels = checkpoint(labels) if label_count else labels
        label_count = node_count
    return labels


def find_min_connected_nodes(
    a: np.ndarray, b: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the minimum node ID connected to each node in ``range(node_count)`` by edges ``a, b``."""
    roots = np.arange(node_count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _propose_merges(
    stream: Iterator[pa.RecordBatch], salt: int, edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in stream:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        while edge_buffer.shape[1] >= edges_per_merge:
            yield _merge(edge_buffer[:, :edges_per_merge], salt)
            edge_buffer = edge_buffer[:, edges_per_merge:]
    yield _merge(edge_buffer, salt)


def _merge(edges: np.ndarray, salt: int) -> pa.RecordBatch:
    priorities = splitmix64(splitmix64(edges.ravel()) + np.uint64(salt)).view(np.int64)
    priorities, first_indices, local_ids = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    roots = find_min_connected_nodes(*local_ids.reshape(edges.shape), len(nodes))
    return pa.record_batch(
        {"node": nodes, "parent": nodes[roots], "priority": priorities[roots]}
    )
