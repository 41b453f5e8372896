"""Remove duplicate passages from a corpus, using fixed-size blocks as anchors.

Texts are split into blocks of half a window, so every window contains a complete block. Only these blocks
are indexed, and the index is probed with the rolling hash at every word position. Any window that also occurs
elsewhere therefore contains a hit on a block of the other occurrence. Each hit is extended to its surrounding
windows, confirmed duplicates are kept, and overlapping windows are merged into maximal repeats.

Hits are extended by comparing window hashes rather than pairs of occurrences, so the cost stays linear in the
word count even for a passage shared by a third of the corpus. Hashes are shuffled as packed arrays to shards
of bounded size, and duplicates within a batch are resolved before the shuffle to avoid hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    monotonically_increasing_id,
    octet_length,
)

from opsloom.llm.batches import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    segment_indices,
)
from opsloom.llm.corpus import get_shuffle_partitions, select_text_columns
from opsloom.llm.shards import (
    PACKED_SCHEMA,
    Places,
    ShardRouter,
    split_by_hashes,
    unpack_rows,
)
from opsloom.llm.words import hash_words, mix64, split_words
from opsloom.operators.joins import join_sparse
from opsloom.session import stage_to_parquet

# Target bytes of input text per shard, and the maximum fan-out of a single shuffle.
SHARD_BYTES = 8 * 2**20
FAN_OUT = 4096

# Two independent odd bases for polynomial hashes modulo 2^64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_SPANS_SCHEMA = "row long, spans array<struct<start: int, end: int>>"


def remove_repeated_spans(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within one text. Returns `doc_id`, `n_words`, `n_removed`, `repeats` (spans of word positions, end
    exclusive) and `text` (the remaining words joined by spaces). Windows are compared by a 64-bit hash within a
    shard selected by a second hash, giving a collision probability of about 1e-13.

    Returns one row per input row; duplicate rows count as repeated passages. Null text has no words, text shorter
    than the window keeps all its words, other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    metadata_cols = {
        "row": monotonically_increasing_id(),
        "bytes": octet_length("text"),
    }
    df = stage_to_parquet(
        select_text_columns(docs).select("doc_id", "text").withColumns(metadata_cols)
    )
    total_bytes = df.agg(F.sum("bytes")).first()[0] or 0
    shards = ShardRouter(
        max(get_shuffle_partitions(df), math.ceil(total_bytes / SHARD_BYTES)), FAN_OUT
    )
    block = (window + 1) // 2

    def expand_to_spans(locations_df: DataFrame, before: int, after: int) -> DataFrame:
        return stage_to_parquet(
            shards.gather(locations_df).applyInArrow(
                lambda shard: _merge(shard, before, after), _SPANS_SCHEMA
            )
        )

    probes_df = df.select("row", "text").mapInArrow(
        partial(_emit_probes, block, shards), PACKED_SCHEMA
    )
    hits_df = shards.gather(probes_df).applyInArrow(
        lambda shard: _find_probe_hits(shard, block, shards), PACKED_SCHEMA
    )
    candidates_df = join_sparse(
        df.select("row", "text"), expand_to_spans(hits_df, window - block, 1), "row"
    )

    windows_df = candidates_df.mapInArrow(
        partial(_emit_windows, window, shards), PACKED_SCHEMA
    )
    repeated_df = shards.gather(windows_df).applyInArrow(
        lambda shard: _find_repeated_windows(shard, shards), PACKED_SCHEMA
    )
    annotated_df = join_sparse(
        df, expand_to_spans(repeated_df, 0, window), "row", "left"
    )

    output_schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string"
    return annotated_df.select(
        "doc_id", "text", coalesce("spans", array()).alias("spans")
    ).mapInArrow(_remove_covered_words, output_schema)


def _emit_probes(
    block: int, shards: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_words(batch["text"])
        locations, starts = _window_starts(batch, offsets, block)
        hashes = _rolling_hash(words, block, _HASH_BASES[0])[starts]
        # Use the lowest bit to sort an indexed block first among its duplicates, so it is the one that is shuffled.
        order = np.argsort((hashes | 1) - (locations.positions % block == 0))
        is_duplicate, is_first = _copies(hashes | 1, order)
        yield shards.by_row(locations.only(is_duplicate))
        yield shards.by_hash(
            locations.only(is_first),
            (hashes[is_first] >> 1).astype(np.uint32),
            hashes[is_first] >> 33,
        )


def _find_probe_hits(shard: pa.Table, block: int, shards: ShardRouter) -> pa.Table:
    """Return probes that match a block other than themselves. Rare collisions of the short hashes only cost time."""
    pending, batch_matches = split_by_hashes(shard)
    locations, hashes = unpack_rows(pending)
    is_block = locations.positions % block == 0
    block_index = np.sort(hashes[is_block])
    candidate_hashes = np.append(block_index, [-1, -1])[
        np.searchsorted(block_index, hashes) + is_block
    ]
    return _merge_matches(
        batch_matches, locations.only(candidate_hashes == hashes), shards
    )


def _emit_windows(
    window: int, shards: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_words(batch["text"])
        locations, starts = _window_starts(batch, offsets, window)
        is_near_hit = _coverage_mask(batch["spans"], offsets)[starts]
        locations = locations.only(is_near_hit)
        hashes, routing_keys = (
            _rolling_hash(words, window, base)[starts[is_near_hit]]
            for base in _HASH_BASES
        )
        is_duplicate, is_first = _copies(hashes, np.argsort(hashes))
        yield shards.by_row(locations.only(is_duplicate))
        yield shards.by_hash(
            locations.only(is_first), hashes[is_first], routing_keys[is_first]
        )


def _find_repeated_windows(shard: pa.Table, shards: ShardRouter) -> pa.Table:
    pending, batch_matches = split_by_hashes(shard)
    locations, hashes = unpack_rows(pending)
    is_duplicate, _ = _copies(hashes, np.argsort(hashes))
    return _merge_matches(batch_matches, locations.only(is_duplicate), shards)


def _merge(shard: pa.Table, before: int, after: int) -> pa.Table:
    """Expand each position to the span [position - `before`, position + `after`) and union the spans per row."""
    locations, _ = unpack_rows(shard)
    row_ids, positions = locations.only(
        np.lexsort((locations.positions, locations.rows))
    )
    group_ids = np.cumsum(np.diff(positions, prepend=0) > before + after)
    first_indices = find_run_starts(row_ids, group_ids)
    last_indices = np.append(first_indices[1:], len(row_ids)) - 1
    bounds = [
        np.maximum(positions[first_indices] - before, 0),
        positions[last_indices] + after,
    ]
    row_starts = find_run_starts(row_ids[first_indices])
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.append(row_starts, len(first_indices)),
    )
    return pa.table({"row": row_ids[first_indices[row_starts]], "spans": spans})


def _remove_covered_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        keep_mask = ~_coverage_mask(batch["spans"], offsets)
        output_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "repeats": batch["spans"],
                "text": pc.binary_join(
                    to_list_array(words.filter(keep_mask), output_offsets), " "
                ),
            }
        )


def _rolling_hash(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every `length` consecutive words, using prefix sums modulo 2^64."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(words * powers, include_initial=True)
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix64(window_sums * inverse_powers[: len(window_sums)])


def _window_starts(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[Places, np.ndarray]:
    """Return the start of every `length`-word window within a text, as `Places` and as batch-level word indices."""
    row_indices, positions = segment_indices(
        np.maximum(np.diff(offsets) - length + 1, 0)
    )
    return (
        Places(batch["row"].to_numpy()[row_indices], positions.astype(np.int32)),
        offsets[row_indices] + positions,
    )


def _coverage_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a batch that are covered by a span of their text."""
    row_indices, _ = segment_indices(spans.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(
            np.minimum(
                offsets[row_indices] + bound.to_numpy(), offsets[row_indices + 1]
            ),
            minlength=offsets[-1] + 1,
        )
        for bound in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _copies(hashes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once, and the first occurrence of each hash in `order`."""
    sorted_hashes = hashes[order]
    pair_starts = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    seen_before = np.zeros(len(hashes), bool)
    seen_before[order[pair_starts + 1]] = True
    is_duplicate = seen_before.copy()
    is_duplicate[order[pair_starts]] = True
    return is_duplicate, ~seen_before


def _merge_matches(
    batch_matches: pa.Table, shard_matches: Places, shards: ShardRouter
) -> pa.Table:
    """Combine the locations already matched within their own batch with those matched in this shard."""
    return pa.Table.from_batches(
        [shards.by_row(unpack_rows(batch_matches)[0]), shards.by_row(shard_matches)]
    ).combine_chunks()
