"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text, so text is processed in small chunks.
HELPING_BYTES = 2 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", share: float = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `share * HELPING_BYTES` bytes in `column`, plus one extra value."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(
            [*find_run_starts(offsets // int(share * HELPING_BYTES)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        # Arrow's memory pool would otherwise retain the freed memory while the next batch is read.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous element."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unpack_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null string or binary array into a flat `dtype` array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    numbers = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def pack_binary(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array and its offsets into an Arrow binary array. Inverse of `unpack_binary`."""
    bounds = (offsets * numbers.itemsize).astype(np.int64)
    values = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (bounds, numbers))],
    )
    return values.cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
