"""Traversal algorithms for directed graphs stored as edge lists with `src` and `dst` columns."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from opsloom.operators.joins import join_null_safe
from opsloom.operators.rows import union_all
from opsloom.session import checkpoint, run_in_parallel, stage_to_parquet

# The stride (hops per edge) is doubled only if the self-join stays within this multiple of the original edge count.
MAX_EDGE_GROWTH = 4


def find_nearest_target(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each `node` that can reach `targets`, with its nearest `target` and the distance in `hops`.

    Ties go to the lowest target. This is a breadth-first search from the targets that doubles its stride
    on each pass, so a chain of a thousand nodes takes ten passes. The stride is not doubled while a dense
    subgraph would blow up the edge count. Each pass is checkpointed.
    """
    spark = edges.sparkSession
    seeds = targets.selectExpr("node", "0 AS hops", "node AS target").distinct()
    found, strides = run_in_parallel(
        spark, [partial(checkpoint, seeds), partial(checkpoint, _simplify_edges(edges))]
    )
    budget = MAX_EDGE_GROWTH * strides.count()
    search_depth, stride = 0, 1
    while True:
        search_depth += stride
        found, (strides, stride) = run_in_parallel(
            spark,
            [
                partial(_advance, found, strides, stride),
                partial(_double_hop_length, found, strides, stride, budget),
            ],
        )
        if found.where(f"hops = {search_depth}").isEmpty():
            return found


def traverse_chains(
    edges: DataFrame, start_nodes: DataFrame, max_length: int
) -> DataFrame:
    """Return every `node` on the chains that begin at `start_nodes`, for chains of up to `max_length` nodes.

    Each node must have at most one outgoing edge. Runs in O(log `max_length`) passes.
    """
    visited, length = start_nodes, 1
    while length < max_length:
        edges = checkpoint(edges)
        next_nodes = (
            visited.selectExpr("node AS src")
            .join(edges, "src")
            .selectExpr("dst AS node")
        )
        visited = checkpoint(visited.unionByName(next_nodes))
        edges, length = _two_hop_edges(edges), 2 * length
    return visited


def compute_longest_walks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `length` of the longest walk from each `node`, or null if the node can reach a cycle.

    Each pass raises the cap on walk length. Iteration stops once no additional node falls below the cap.
    """
    lengths = nodes.selectExpr("node", "0L AS value")
    capped_count = None
    for strides, stride, length_cap in _iter_k_hop_edges(edges):
        lengths = _propagate_max(lengths, strides, f"value + {stride}")
        capped_count, prev_capped_count = (
            lengths.where(f"value = {length_cap}").count(),
            capped_count,
        )
        if capped_count in (0, prev_capped_count):
            return lengths.selectExpr("node", f"nullif(value, {length_cap}) AS length")


def find_nodes_on_cycles(edges: DataFrame) -> DataFrame:
    """Return every `node` that lies on a cycle.

    Nodes are ranked by hash and labeled with the highest-ranked node reachable forward and backward.
    If the two labels match, the node is in that node's strongly connected component. An edge whose
    endpoints have different label pairs is not on any cycle. The unresolved subgraph is re-ranked on
    each iteration and shrinks geometrically.
    """
    cycle_node_dfs = [edges.where("src = dst").selectExpr("src AS node")]
    # Prune nodes that are unreachable from any cycle. They are cheap to find and cover most non-cycle nodes.
    candidates = compute_longest_walks(
        _distinct_nodes(edges), _reverse_edges(edges)
    ).where("length IS NULL")
    edges = stage_to_parquet(
        join_null_safe(
            _simplify_edges(edges),
            candidates.selectExpr("node AS src"),
            ["src"],
            "left_semi",
        )
    )
    while not edges.isEmpty():
        ranks = _distinct_nodes(edges).selectExpr(
            "node",
            f"struct(xxhash64(node, {len(cycle_node_dfs)}) AS draw, node) AS value",
        )
        graphs = [edges, _reverse_edges(edges)]
        forward_max, backward_max = run_in_parallel(
            edges.sparkSession,
            [partial(_max_reachable_value, ranks, graph) for graph in graphs],
        )
        labels = forward_max.toDF("node", "ahead").join(
            backward_max.toDF("node", "behind"), "node"
        )
        labeled_edges = join_null_safe(
            edges, labels.withColumnRenamed("node", "src"), ["src"], "inner"
        )
        same_label_edges = stage_to_parquet(
            join_null_safe(
                labeled_edges,
                labels.withColumnRenamed("node", "dst"),
                ["dst", "ahead", "behind"],
                "semi",
            )
        )
        cycle_node_dfs.append(
            same_label_edges.where("ahead = behind").selectExpr("src AS node")
        )
        edges = same_label_edges.where("ahead != behind").select("src", "dst")
    return union_all(cycle_node_dfs).distinct()


def _max_reachable_value(values: DataFrame, edges: DataFrame) -> DataFrame:
    for strides, _, _ in _iter_k_hop_edges(edges):
        values, prev_values = _propagate_max(values, strides, "value"), values
        if values.exceptAll(prev_values).isEmpty():
            return values


def _propagate_max(
    values: DataFrame, strides: DataFrame, message_expr: str
) -> DataFrame:
    """Update each node's `value` to the maximum of itself and `message_expr` over its successors in `strides`."""
    successor_values = join_null_safe(
        strides, values.withColumnRenamed("node", "dst"), ["dst"], "inner"
    )
    candidates = values.unionByName(
        successor_values.selectExpr("src AS node", f"{message_expr} AS value")
    )
    return stage_to_parquet(
        candidates.groupBy("node").agg(F.max("value").alias("value"))
    )


def _iter_k_hop_edges(edges: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield (k-hop edges, k, cumulative hops) indefinitely, doubling k whenever the edge budget allows."""
    strides = stage_to_parquet(edges.select("src", "dst").distinct())
    stride = 1
    total_hops = 0
    budget = MAX_EDGE_GROWTH * strides.count()
    while True:
        total_hops += stride
        yield strides, stride, total_hops
        if _count_two_hop_walks(strides) <= budget:
            strides = stage_to_parquet(_two_hop_edges(strides).distinct())
            stride = 2 * stride


def _advance(found: DataFrame, strides: DataFrame, stride: int) -> DataFrame:
    incoming_edges = join_null_safe(
        strides, found.withColumnRenamed("node", "dst"), ["dst"], "inner"
    )
    return checkpoint(
        found.unionByName(
            incoming_edges.selectExpr(
                "src AS node", f"hops + {stride} AS hops", "target"
            )
        )
        .groupBy("node")
        .agg(expr("min(struct(hops, target)) AS nearest"))
        .select("node", "nearest.*")
    )


def _double_hop_length(
    found: DataFrame, strides: DataFrame, stride: int, budget: int
) -> tuple[DataFrame, int]:
    """Return the outgoing edges of unvisited nodes and their stride, doubling the stride if `budget` allows."""
    remaining = join_null_safe(
        strides, found.selectExpr("node AS src"), ["src"], "left_anti"
    )
    if _count_two_hop_walks(remaining) > budget:
        return checkpoint(remaining), stride
    return checkpoint(_simplify_edges(_two_hop_edges(remaining))), 2 * stride


def _count_two_hop_walks(strides: DataFrame) -> float:
    """Count two-hop walks from node in-degrees and out-degrees, without running the self-join."""
    degrees = (
        strides.selectExpr(
            "stack(2, src, 1, 0, dst, 0, 1) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(expr("double(sum(leaving)) * sum(entering) AS walks"))
    )
    return degrees.agg(F.sum("walks")).first()[0] or 0


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").where("src != dst").distinct()


def _two_hop_edges(edges: DataFrame) -> DataFrame:
    first_hop = edges.selectExpr("src", "dst AS via")
    second_hop = edges.selectExpr("src AS via", "dst")
    return join_null_safe(first_hop, second_hop, ["via"], "inner").select("src", "dst")
