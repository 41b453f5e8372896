"""Connected components of a graph given as an edge list with integer columns `node` and `other`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from opsloom.session import stage_to_parquet

# The graph is contracted with joins until it has at most this many edges (16 MB), then solved in a single task.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return `node` and `component` (the smallest reachable node id), omitting each component's smallest node.

    Each pass attaches every node to its smallest neighbour and contracts the resulting trees. The node count
    at least halves every two passes, and high-degree nodes are aggregated map-side before any shuffle.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = stage_to_parquet(oriented_edges.where("node != other").distinct())
    if edges.count() <= max_local_links:
        return stage_to_parquet(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )
    roots = _find_roots(edges.groupBy("node").agg(F.min("other").alias("component")))
    merged = connected_components(
        relabel_nodes(relabel_nodes(edges, "node", roots), "other", roots),
        max_local_links,
    )
    return stage_to_parquet(
        relabel_nodes(roots, "component", merged).unionByName(merged)
    )


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component id. Unmatched nodes are left unchanged."""
    labels = components.selectExpr("node AS _node", "component AS _label")
    joined = df.join(labels, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_node", "_label")


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to its component's smallest node."""
    node_ids, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    has_parent = parents != np.arange(len(node_ids))
    return node_ids[has_parent], node_ids[parents[has_parent]]


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, components = compute_star_edges(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve every node in a forest to its root by pointer jumping, which doubles the hop distance each pass."""
    parents = stage_to_parquet(parents)
    while not parents.join(
        parents.selectExpr("component AS node").distinct(), "node", "left_semi"
    ).isEmpty():
        parents = stage_to_parquet(relabel_nodes(parents, "component", parents))
    return parents
