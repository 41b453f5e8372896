"""Dependency-based creation order for declared resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opsloom.operators.graph import compute_longest_walks, find_nodes_on_cycles
from opsloom.operators.joins import join_null_safe, mark_existing
from opsloom.session import checkpoint


def compute_creation_order(resources: DataFrame) -> DataFrame:
    """Return each resource's `status` (ready, cyclic, or blocked by a cycle) and, if ready, its 1-based `wave`.

    A resource is created one wave after its last dependency. Dependencies on unknown IDs are ignored.
    """
    by_id = resources.groupBy(col("resource_id").alias("node"))
    nodes = checkpoint(by_id.agg(F.min("stack_name").alias("stack_name")))
    edges = resources.selectExpr("resource_id AS src", "explode(depends_on) AS dst")
    walk_lengths = compute_longest_walks(
        nodes, _filter_edges_by_destination(edges, nodes)
    )
    cyclic_nodes = find_nodes_on_cycles(
        _filter_edges_by_destination(edges, walk_lengths.where("length IS NULL"))
    )
    return mark_existing(
        nodes.join(walk_lengths, "node"), cyclic_nodes, ["node"], "cyclic"
    ).selectExpr(
        "node AS resource_id",
        "stack_name",
        "CASE WHEN cyclic THEN 'cyclic' WHEN length IS NULL THEN 'blocked' ELSE 'ready' END AS status",
        "int(length + 1) AS wave",
    )


def _filter_edges_by_destination(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_null_safe(edges, nodes.selectExpr("node AS dst"), ["dst"], "left_semi")
