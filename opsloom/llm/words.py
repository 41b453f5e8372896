"""Tokenize batches of text on ASCII whitespace and hash the resulting words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from opsloom.llm.batches import lengths_to_offsets, unpack_binary

# Words up to this many bytes use vectorized hashing in 8-byte blocks. Longer words are hashed individually.
_VECTOR_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the offset of each text in that array."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words if non_empty.all() else words.filter(non_empty), lengths_to_offsets(
        non_empty
    )[word_lists.offsets.to_numpy()]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like `split_words`, but return a 64-bit hash in place of each word."""
    data, text_offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    hashes = mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for offset in range(0, _VECTOR_BYTES, 8):
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
