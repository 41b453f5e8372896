"""Near-duplicate document detection using MinHash LSH, odd sketches and exact Jaccard verification.

Candidate pairs are never materialized as rows. Candidates are compared within tiles of bounded size, and
each tile emits only enough edges to connect its matches:

1. Deduplicate identical shingle sets and assign each set to one LSH bucket per band.
2. Compare the members of each oversized bucket with a single hub. This resolves a large cluster of
   near-duplicates in linear time.
3. In every bucket that still spans multiple components, screen all cross-component pairs with odd
   sketches. Sets connected by candidate pairs form candidate clusters.
4. Shuffle the texts of each candidate cluster once and verify its candidate pairs on their full shingle sets.

Buckets are never truncated, and every match is verified with exact Jaccard similarity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from opsloom.llm.batches import split_batches, unpack_binary
from opsloom.llm.components import (
    connected_components,
    relabel_nodes,
    compute_star_edges,
)
from opsloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    repartition_and_group,
    nest_with_doc_key,
    select_text_columns,
)
from opsloom.llm.odd_sketches import SIGNATURE_DDL, Similarity
from opsloom.operators.joins import (
    broadcast_if_small,
    join_sparse,
    join_null_safe,
    with_group_aggregates,
)
from opsloom.session import stage_to_parquet

# Approximate limits for each side of a tile: the number of sets and, when texts are needed, their total size.
TILE_SETS = 1024
TILE_BYTES = 4 * 2**20

# Buckets with more sets than this are first compared with a hub.
CROWDED = 256

_EDGE_SCHEMA = "node long, other long"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate pairs.

    Returns `doc_key`, `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `is_first`,
    which marks the component's representative. Each input row yields one output row based on its own text, so
    duplicate rows get identical results. Null texts and texts without words match nothing. Null ids sort last,
    and if different texts share the minimum id, only one is marked first. Empty input yields an empty result.
    """
    rows = select_text_columns(docs)
    signatures = stage_to_parquet(
        rows.mapInArrow(
            partial(_compute_signatures, similarity),
            f"{DOC_KEY_DDL}, bytes int, {SIGNATURE_DDL}",
        )
    )
    shingle_sets = stage_to_parquet(
        signatures.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            _min_doc_key().alias(DOC_KEY),
            F.max("bytes").alias("bytes"),
            first("bands").alias("bands"),
            first("sketch").alias("sketch"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_shared_buckets(shingle_sets)

    hub_edges = stage_to_parquet(
        _verify_candidates(_group_by_hub(members), shingle_sets, rows, similarity)
    )
    hub_components = connected_components(hub_edges)
    candidate_components = connected_components(
        _screen_candidates(
            _find_unresolved_groups(members, hub_components), shingle_sets, similarity
        )
    )
    candidate_clusters = candidate_components.selectExpr(
        "component AS group", "explode(array(node, component)) AS node"
    ).distinct()
    remaining_edges = _verify_candidates(
        _find_unresolved_groups(candidate_clusters, hub_components),
        shingle_sets,
        rows,
        similarity,
    )
    components = connected_components(hub_edges.unionByName(remaining_edges))

    labeled_sets = relabel_nodes(
        shingle_sets.select("set_hash", DOC_KEY, "node"), "node", components
    )
    representatives = with_group_aggregates(
        labeled_sets, ["node"], _min_doc_key().alias("first")
    ).select("set_hash", "first")
    representative_key = coalesce("first", DOC_KEY)
    return signatures.join(representatives, "set_hash", "left").select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "n_shingles",
        representative_key.doc_id.alias("component_id"),
        (representative_key == col(DOC_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all columns, per `find_near_duplicates` component. Duplicate rows are also deduplicated."""
    key_counts = (
        find_near_duplicates(docs, similarity).groupBy(DOC_KEY, "is_first").count()
    )
    duplicate_keys = key_counts.where("NOT is_first OR count > 1").select(
        DOC_KEY, "is_first"
    )
    rows = join_sparse(nest_with_doc_key(docs), duplicate_keys, DOC_KEY, "left")
    return (
        rows.where("is_first IS NULL")
        .unionByName(rows.where("is_first").dropDuplicates([DOC_KEY]))
        .select("row.*")
    )


def _min_doc_key() -> Column:
    return F.min(struct(col(DOC_KEY).doc_id.isNull(), DOC_KEY))[DOC_KEY]


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_bytes = pc.binary_length(batch["text"]).cast(pa.int32())
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY],
                "bytes": text_bytes,
                **similarity.signatures(batch["text"]),
            }
        )


def _find_shared_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return `group`, `node`, `size` and `hub` for LSH buckets with multiple sets, deduplicated by membership."""
    memberships = shingle_sets.select("node", explode("bands").alias("group"))
    buckets = (
        memberships.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("hub"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .where("size > 1")
        .groupBy("size", "hub", "members")
        .agg(F.min("group").alias("group"))
    )
    return stage_to_parquet(memberships.join(broadcast_if_small(buckets), "group"))


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Group each set with the most frequent hub of its oversized buckets. The hub is the group's only `probe`."""
    oversized_members = members.where(
        (col("size") > CROWDED) & (col("node") != col("hub"))
    )
    spokes = (
        oversized_members.groupBy("node")
        .agg(mode("hub", deterministic=True).alias("group"))
        .select("group", "node")
    )
    hubs = spokes.select("group", col("group").alias("node")).distinct()
    return spokes.union(hubs).selectExpr(
        "group", "node", "node AS component", "node = group AS probe"
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return groups that span multiple components, marking each set outside the largest one as a `probe`."""
    members = relabel_nodes(
        members.select("group", "node", col("node").alias("component")),
        "component",
        components,
    )
    largest_components = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "component")).component.alias("largest"),
            count("*").alias("components"),
        )
        .where("components > 1")
    )
    return join_null_safe(members, largest_components, ["group"], "inner").selectExpr(
        "group", "node", "component", "component != largest AS probe"
    )


def _assign_tiles(members: DataFrame, share: Column) -> DataFrame:
    """Partition each group into a grid so that every probe (`asks`) is paired with every member (`answers`) in one `tile`.

    `share` is the fraction of one side of a tile that a member occupies.
    """
    with_grid_size = with_group_aggregates(
        stage_to_parquet(members),
        ["group"],
        ceil(F.sum(when(col("probe"), share))).alias("height"),
        ceil(F.sum(share)).alias("width"),
    )
    column_tiles_expr = "transform(sequence(0, height - 1), y -> y * width + across)"
    row_tiles_expr = (
        "if(probe, sequence(down * width, down * width + width - 1), array())"
    )
    return (
        with_grid_size.selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS down",
            "pmod(xxhash64(node, 1), width) AS across",
        )
        .selectExpr(
            "*", f"explode(array_union({column_tiles_expr}, {row_tiles_expr})) AS tile"
        )
        .selectExpr(
            "*",
            "probe AND tile div width = down AS asks",
            "tile % width = across AS answers",
        )
        .drop("probe", "height", "width", "down", "across")
    )


def _screen_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges that connect each probe to the members of its group with similar sketches."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        probe_indices, member_indices, candidate_mask = _find_candidate_pairs(
            tile, tile["sketch"].combine_chunks(), similarity
        )
        nodes, (ys, xs) = tile["node"].to_numpy(), np.nonzero(candidate_mask)
        return pa.table(
            list(
                compute_star_edges(nodes[probe_indices[ys]], nodes[member_indices[xs]])
            ),
            ["node", "other"],
        )

    tiles = _assign_tiles(members, lit(1 / TILE_SETS)).join(
        shingle_sets.select("node", "sketch"), "node"
    )
    return repartition_and_group(tiles, "group", "tile").applyInArrow(
        screen_tile, _EDGE_SCHEMA
    )


def _verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges, verified by exact Jaccard similarity, that connect each probe to all its near-duplicates in its group."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        # Recomputing the sketches is cheaper than shuffling the texts again to join the stored ones.
        probe_indices, member_indices, candidate_mask = _find_candidate_pairs(
            tile, similarity.signatures(texts)["sketch"], similarity
        )
        shingles = similarity.exact_sets(texts)
        labels = tile["component"].to_numpy().copy()
        edge_indices = []
        for probe, is_candidate in zip(probe_indices, candidate_mask):
            for candidate in member_indices[
                is_candidate & (labels[member_indices] != labels[probe])
            ]:
                if labels[probe] != labels[candidate] and similarity.alike(
                    shingles[probe], shingles[candidate]
                ):
                    labels[labels == labels[candidate]] = labels[probe]
                    edge_indices += [probe, candidate]
        endpoints = tile["node"].to_numpy()[edge_indices]
        return pa.table([endpoints[::2], endpoints[1::2]], ["node", "other"])

    share = least(greatest(col("bytes") / TILE_BYTES, lit(1 / TILE_SETS)), lit(1.0))
    tiles = _assign_tiles(
        members.join(shingle_sets.select("node", DOC_KEY, "bytes"), "node"), share
    ).drop("bytes")
    with_text = join_sparse(rows.select(DOC_KEY, "text"), tiles, DOC_KEY)
    # The input may hold any number of identical rows, including the id, so deduplicate to keep tiles bounded.
    return repartition_and_group(
        with_text.drop(DOC_KEY).distinct(), "group", "tile"
    ).applyInArrow(verify_tile, _EDGE_SCHEMA)


def _find_candidate_pairs(
    tile: pa.Table, sketches: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return probe row indices, member row indices, and a mask of cross-component pairs with similar sketches."""
    probe_indices, member_indices = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "answers")
    )
    sketch_bits = unpack_binary(sketches, np.uint64)[0].reshape(len(tile), -1)
    labels = tile["component"].to_numpy()
    is_cross_component = labels[probe_indices, None] != labels[member_indices]
    return (
        probe_indices,
        member_indices,
        is_cross_component
        & similarity.plausible(sketch_bits[probe_indices], sketch_bits[member_indices]),
    )
