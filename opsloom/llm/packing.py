"""Best-fit vector bin packing of documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared
lengths of its chunks. Chunks are hash-partitioned evenly into groups of bounded size, and each group is packed
independently, longest chunk first. Underfilled sequences from all groups are then repacked together.
"""

import math
from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    xxhash64,
)

from opsloom.llm.batches import split_batches, pack_binary, segment_indices
from opsloom.llm.corpus import repartition_and_group, select_text_columns
from opsloom.llm.subwords import make_encoder_provider, read_tokenizer
from opsloom.operators.joins import join_null_safe
from opsloom.operators.rows import union_all
from opsloom.session import stage_to_parquet

FitHeuristic = Literal["norm", "dot"]


class Resources(NamedTuple):
    """A capacity or weight for each resource that limits a sequence."""

    tokens: float
    documents: float
    attention: float


DEFAULT_CAPACITY = Resources(tokens=4096, documents=1024, attention=4096**2)

# Tokens are the binding constraint under the default capacities, so the other two weights only break near-ties.
DEFAULT_WEIGHTS = Resources(tokens=1.0, documents=1e-6, attention=1e-6)

# A sequence is underfilled if its utilization of every resource is below this fraction.
FILL_THRESHOLD = 0.99

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "_fill")


def plan_sequences(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    capacity: Resources = DEFAULT_CAPACITY,
) -> DataFrame:
    """Chunk and pack all documents. Token ids are replaced by the checksum `ids_crc32` to avoid shuffling them."""
    chunks = chunk_documents(
        docs, tokenizer_path=tokenizer_path, max_tokens=capacity.tokens
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=capacity
    )


def chunk_documents(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    max_tokens: int = DEFAULT_CAPACITY.tokens,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks of at most `max_tokens` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids`
    as little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only `eos_token_id`.
    Duplicate rows and rows with a null id each get their own chunks. Other columns are ignored.
    """
    get_encoder = make_encoder_provider(
        docs.sparkSession, read_tokenizer(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use smaller batches because the tokenizer and its word cache leave less memory for working arrays.
        for batch in split_batches(batches, share=0.5):
            token_ids, offsets = get_encoder().encode(batch["text"], eos_token_id)
            doc_indices, chunk_indices = segment_indices(
                -(-np.diff(offsets) // max_tokens)
            )
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * max_tokens, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": np.diff(chunk_offsets),
                    "ids": pack_binary(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        select_text_columns(docs)
        .select("doc_id", "text")
        .mapInArrow(chunk_batches, schema)
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: Resources = DEFAULT_CAPACITY,
    weights: Resources = DEFAULT_WEIGHTS,
    rule: FitHeuristic = "norm",
    group_size: int = 4096,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset` within it. Requires a `length` column.

    Other columns are passed through, so drop or hash `ids` first if only the plan is needed. Rows are
    partitioned by a hash of their input position, which avoids skew regardless of their ids and lengths.
    Underfilled sequences are repartitioned intact and repacked wherever that saves a sequence. This
    repeats until they fit in one group or the number of groups stops halving.
    A chunk that exceeds the sequence capacity raises an error. Empty input yields an empty result.
    """
    # Until a chunk is placed, `offset` holds its row id, which serves as a tiebreaker.
    initial_placement = dict(
        zip(
            _PLACEMENT_COLUMNS,
            (lit(0).cast("long"), monotonically_increasing_id(), lit(0.0)),
        )
    )
    indexed_chunks = stage_to_parquet(
        chunks.drop(*initial_placement).withColumns(initial_placement)
    )
    num_groups = initial_num_groups = max(
        1, math.ceil(indexed_chunks.count() / group_size)
    )

    def apply_best_fit(
        group: pa.Table, assign_ids: Callable[[np.ndarray], np.ndarray | None]
    ) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        group = group.drop_columns("_group").sort_by(sort_keys)
        lengths = group["length"].to_numpy()
        sequence_indices, offsets = best_fit(lengths, capacity, weights, rule)
        if (sequence_ids := assign_ids(sequence_indices)) is None:
            return group
        utilization = [
            np.bincount(sequence_indices, demand) / limit
            for demand, limit in zip(_resource_demands(lengths).T, capacity)
        ]
        for column, values in zip(
            _PLACEMENT_COLUMNS,
            (sequence_ids, offsets, np.max(utilization, axis=0)[sequence_indices]),
        ):
            group = group.drop_columns(column).append_column(column, [values])
        return group

    def pack_group(group: pa.Table) -> pa.Table:
        return apply_best_fit(
            group,
            lambda indices: indices * initial_num_groups + group["_group"][0].as_py(),
        )

    def repack_group(group: pa.Table) -> pa.Table:
        existing_ids = np.unique(group["sequence_id"].to_numpy())
        return apply_best_fit(
            group,
            lambda indices: (
                existing_ids[indices] if indices.max() + 1 < len(existing_ids) else None
            ),
        )

    def group_by_hash(df: DataFrame, key_column: str, num_buckets: int) -> GroupedData:
        return repartition_and_group(
            df.withColumn("_group", pmod(xxhash64(key_column), lit(num_buckets))),
            "_group",
        )

    filled_dfs = []
    packed = group_by_hash(indexed_chunks, "offset", num_groups).applyInArrow(
        pack_group, indexed_chunks.schema
    )
    previous_num_groups = math.inf
    while 1 < num_groups <= (previous_num_groups + 1) / 2:
        packed = stage_to_parquet(packed)
        filled_dfs.append(packed.where(col("_fill") >= FILL_THRESHOLD))
        underfilled = packed.where(col("_fill") < FILL_THRESHOLD)
        num_groups, previous_num_groups = (
            max(1, math.ceil(underfilled.count() / group_size)),
            num_groups,
        )
        packed = group_by_hash(underfilled, "sequence_id", num_groups).applyInArrow(
            repack_group, indexed_chunks.schema
        )
    return union_all([*filled_dfs, packed]).drop("_fill")


def best_fit(
    lengths: np.ndarray, capacity: Resources, weights: Resources, rule: FitHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return the sequence index and offset of each.

    Among the sequences that can fit it on every resource, a chunk goes to the one with the smallest
    residual, normalized by capacity. The score is either the weighted squared `norm` of the residual or the
    weighted `dot` product of the residual and the chunk's demand. Ties go to the earliest opened sequence.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    limits = np.array(capacity, float)
    demands = _resource_demands(lengths)
    if not (demands <= limits).all():
        raise ValueError(f"a piece of {lengths.max()} tokens exceeds {capacity}")
    scaled_weights = np.array(weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            residual = remaining[:, feasible] - demand[:, None]
            best_index = feasible[
                np.argmin(
                    scaled_weights @ residual**2
                    if rule == "norm"
                    else (scaled_weights * demand) @ residual
                )
            ]
        else:
            best_index = num_sequences
            num_sequences = num_sequences + 1
        sequence_indices[chunk_index], offsets[chunk_index] = (
            best_index,
            limits[0] - remaining[0, best_index],
        )
        remaining[:, best_index] -= demand
    return sequence_indices, offsets


def _resource_demands(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )


def fill_plan(
    plan: DataFrame,
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    capacity: Resources = DEFAULT_CAPACITY,
) -> DataFrame:
    """Materialize a plan as in `assemble_sequences`. Pass the same arguments that were given to `plan_sequences`.

    The join key includes the checksum, so chunks with null or duplicate document ids get the correct tokens.
    A planned chunk that is no longer in `docs` raises an error.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    chunks = chunk_documents(
        docs, tokenizer_path=tokenizer_path, max_tokens=capacity.tokens
    )
    chunks = (
        chunks.withColumn("ids_crc32", crc32("ids"))
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    missing_chunk_error = raise_error(
        format_string("document %s differs from the plan", "doc_id")
    )
    return assemble_sequences(
        join_null_safe(plan, chunks, join_keys).withColumn(
            "ids", coalesce("ids", missing_chunk_error)
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its chunks' `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
