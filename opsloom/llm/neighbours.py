"""Pair each document with its successor, using one shuffle of the texts and no single-partition window."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    when,
    xxhash64,
)

from opsloom.llm.corpus import get_shuffle_partitions, text_or_empty
from opsloom.operators.ordered import (
    MAX_SLICES,
    SLICE_COLUMN,
    SLICES_PER_PARTITION,
    Ordering,
)
from opsloom.session import checkpoint

_ORDER_COLUMNS = ["_rank", "_tie"]


def with_next_document(docs: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Return `doc_id`, each of `expressions` (over `text`), and the next document's values as `next_<name>`.

    Documents are ordered by id with nulls last, and ties are broken by text hash. The last document wraps
    around to the first. Rows are range-partitioned into slices, and each boundary row is replicated into
    the previous slice, so a window over each slice finds every successor.
    """
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    rows = rows.withColumns(
        {"_rank": coalesce("doc_id", lit(2**63 - 1)), "_tie": xxhash64("text")}
    )
    num_partitions = get_shuffle_partitions(docs)
    bounds = _sample_partition_bounds(
        checkpoint(rows.select(_ORDER_COLUMNS)),
        min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES - 1),
    )

    lower_bound = get(
        from_json(lit(json.dumps(bounds)), "array<array<bigint>>"),
        col(SLICE_COLUMN) - 1,
    )
    replica_flags = when(
        lower_bound == array(_ORDER_COLUMNS), lit([False, True])
    ).otherwise(lit([False]))
    previous_slice = when(col(SLICE_COLUMN) > 1, col(SLICE_COLUMN) - 1).otherwise(
        len(bounds)
    )
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy("_visitor", *_ORDER_COLUMNS)
    lead_columns = {
        f"next_{name}": lead(name).over(slice_window) for name in expressions
    }
    return (
        Ordering([], _ORDER_COLUMNS, [(0, *bound) for bound in bounds])
        .sliced(rows)
        .withColumn("_visitor", explode(replica_flags))
        .withColumn(
            SLICE_COLUMN,
            when(col("_visitor"), previous_slice).otherwise(col(SLICE_COLUMN)),
        )
        .repartition(num_partitions, SLICE_COLUMN)
        .withColumns(dict(expressions))
        .withColumns(lead_columns)
        .where(~col("_visitor"))
        .select("doc_id", *expressions, *lead_columns)
    )


def _sample_partition_bounds(
    sort_keys: DataFrame, sample_size: int
) -> list[tuple[int, int]]:
    """Return the minimum sort key and up to `sample_size` others sampled by hash, in ascending order."""
    sampled_keys = sort_keys.orderBy(xxhash64(*_ORDER_COLUMNS)).take(
        sample_size
    ) + sort_keys.orderBy(_ORDER_COLUMNS).take(1)
    return sorted(set(map(tuple, sampled_keys)))
