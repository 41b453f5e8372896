"""Shuffle one entry per corpus word at a cost of a few bytes each.

With one row per word, row overhead would far exceed the payload, so each task packs all its entries for a shard
into the arrays of a single row. When there are so many shards that these arrays would be nearly empty, entries
are first shuffled to a range of shards and repacked there.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from opsloom.llm.batches import (
    split_batches,
    pack_binary,
    find_run_starts,
    unpack_binary,
)
from opsloom.llm.corpus import repartition_and_group
from opsloom.llm.words import mix64

# `routes` holds each entry's destination shard, and is only populated for intermediate shuffles to a shard range.
PACKED_SCHEMA = "shard int, rows binary, positions binary, hashes binary, routes binary"


class Places(NamedTuple):
    """Word locations in the corpus, as parallel arrays of row IDs and word positions within each row's text."""

    rows: np.ndarray
    positions: np.ndarray

    def only(self, selector: np.ndarray) -> "Places":
        """Return the locations selected by a boolean mask or an index array."""
        return Places(self.rows[selector], self.positions[selector])


@dataclass(frozen=True)
class ShardRouter:
    """Routes entries to `count` shards through shuffles that each split a batch into at most `fan_out` rows."""

    count: int
    fan_out: int

    def by_hash(
        self, locations: Places, hashes: np.ndarray, routing_keys: np.ndarray
    ) -> pa.RecordBatch:
        """Pack locations with their hashes, sending equal `routing_keys` to the same shard."""
        return _pack_rows(routing_keys % self.count, self._widths[0], locations, hashes)

    def by_row(self, locations: Places) -> pa.RecordBatch:
        """Pack locations without hashes, sending those with the same row ID to the same shard."""
        return _pack_rows(
            mix64(locations.rows.view(np.uint64)) % self.count,
            self._widths[0],
            locations,
            None,
        )

    def gather(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle packed rows to their destination shards and group them by shard."""
        for width in self._widths[1:]:
            rebalanced_df = packed_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            packed_df = rebalanced_df.mapInArrow(
                partial(_repack_batches, width), PACKED_SCHEMA
            )
        return repartition_and_group(packed_df, "shard")

    @property
    def _widths(self) -> list[int]:
        """The number of shards covered by one packed row at each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def unpack_rows(packed: pa.Table) -> tuple[Places, np.ndarray | None]:
    """Unpack rows into locations and hashes. Either all rows or none must have hashes."""
    locations = Places(
        _unpack_column(packed, "rows", np.int64),
        _unpack_column(packed, "positions", np.int32),
    )
    if packed["hashes"].null_count:
        return locations, None
    hashes = _unpack_column(packed, "hashes", np.uint8)
    return locations, (
        hashes.view(f"u{len(hashes) // len(locations.rows)}") if len(hashes) else hashes
    )


def split_by_hashes(packed: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split packed rows into those with hashes and those without."""
    return packed.filter(packed["hashes"].is_valid()), packed.filter(
        packed["hashes"].is_null()
    )


def _repack_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "rows"):
        for part in split_by_hashes(pa.table(batch)):
            yield _pack_rows(
                _unpack_column(part, "routes", np.int32), width, *unpack_rows(part)
            )


def _pack_rows(
    routes: np.ndarray, width: int, locations: Places, hashes: np.ndarray | None
) -> pa.RecordBatch:
    """Pack entries into one row per range of `width` shards, preserving input order because it compresses well."""
    sort_keys = np.sort(
        (routes.astype(np.int64) // width) << 32 | np.arange(len(routes))
    )
    order = sort_keys & 0xFFFFFFFF
    run_starts = find_run_starts(sort_keys >> 32)
    offsets = np.append(run_starts, len(order))
    columns = {"shard": (sort_keys[run_starts] >> 32).astype(np.int32)}
    payload = {
        **locations._asdict(),
        "hashes": hashes,
        "routes": routes.astype(np.int32) if width > 1 else None,
    }
    for name, values in payload.items():
        columns[name] = (
            pa.nulls(len(run_starts), pa.binary())
            if values is None
            else pack_binary(values[order], offsets)
        )
    return pa.record_batch(columns)


def _unpack_column(packed: pa.Table, column: str, dtype: type) -> np.ndarray:
    return unpack_binary(packed[column].combine_chunks(), dtype)[0]
