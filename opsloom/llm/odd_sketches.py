"""MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) of word shingles.

An odd sketch flips one bit for each MinHash value. Values shared by two documents cancel when their
sketches are XORed, so the remaining set bits estimate how many values differ. The more similar two
documents are, the fewer bits remain set and the more precise the estimate is.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from opsloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    find_run_starts,
    segment_indices,
)
from opsloom.llm.words import hash_words, mix64, split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Maximum probability that a pair exactly at the threshold shares no band. It falls steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# A pair stays a candidate unless its estimate is this many standard errors below the threshold.
SCREEN_ERRORS = 6

SIGNATURE_DDL = "n_shingles long, set_hash binary, bands array<long>, sketch binary"

_SALTS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_PERMUTATIONS = _SALTS.astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 512
_SKETCH_BATCH_SIZE = 32


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: at least `min_percent` Jaccard similarity between sets of `shingle_words`-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` is one shingle.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and odd sketches a similarity of 50 to 100 percent"
            )

    @property
    def band_samples(self) -> int:
        """The largest number of MinHash values per band that satisfies `MAX_FALSE_NEGATIVE_RATE`."""
        threshold = self.min_percent / 100
        return max(
            size
            for size in range(1, NUM_PERMUTATIONS + 1)
            if (1 - threshold**size) ** (NUM_PERMUTATIONS // size)
            <= MAX_FALSE_NEGATIVE_RATE
        )

    def signatures(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the `SIGNATURE_DDL` columns for each text. Identical shingle sets have the same `set_hash`."""
        word_hashes, shingle_starts, offsets = self._padded(
            *hash_words(pc.ascii_lower(texts))
        )
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for position in range(self.shingle_words):
            shingles = mix64(shingles + word_hashes[shingle_starts + position])
        shingle_sets = _distinct_per_segment(shingles, offsets)
        minhashes = mix64(
            np.array([_compute_minhashes(shingle_set) for shingle_set in shingle_sets])
            + _SALTS
        )

        num_bands = NUM_PERMUTATIONS // self.band_samples
        bands = (
            minhashes[:, : num_bands * self.band_samples]
            .reshape(len(shingle_sets), num_bands, -1)
            .sum(axis=2)
        )
        parities = np.zeros((len(shingle_sets), SKETCH_BITS), np.uint8)
        np.bitwise_xor.at(
            parities,
            (np.arange(len(shingle_sets))[:, None], minhashes % SKETCH_BITS),
            np.uint8(1),
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_hash": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": to_list_array(
                bands.view(np.int64).ravel(), row_offsets * num_bands
            ),
            "sketch": pack_binary(
                np.packbits(parities), row_offsets * (SKETCH_BITS // 8)
            ),
        }

    def plausible(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a pairwise mask of the sketches that may meet the threshold. Each sketch is a row of 64-bit words."""
        threshold = self.min_percent / 100
        min_estimate = threshold - SCREEN_ERRORS * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS
        )
        passes_by_distance = (
            estimate_jaccard(np.arange(SKETCH_BITS + 1)) >= min_estimate
        )
        batches = np.split(
            left_sketches,
            range(_SKETCH_BATCH_SIZE, len(left_sketches), _SKETCH_BATCH_SIZE),
        )
        return np.vstack(
            [
                passes_by_distance[
                    np.bitwise_count(batch[:, None] ^ right_sketches).sum(axis=2)
                ]
                for batch in batches
            ]
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text's shingle set as collision-free integer ids, comparable only within this call."""
        words, offsets = split_words(pc.ascii_lower(texts))
        word_ids, shingle_starts, offsets = self._padded(
            words.dictionary_encode().indices.to_numpy() + 1, offsets
        )
        shingles = word_ids[shingle_starts].astype(np.int64)
        for position in range(1, self.shingle_words):
            shingles = np.unique(
                (shingles << 32) + word_ids[shingle_starts + position],
                return_inverse=True,
            )[1]
        return _distinct_per_segment(shingles, offsets)

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets from `exact_sets` meet the Jaccard similarity threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )

    def _padded(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words zero-padded after each text, the shingle start indices, and each text's offset into those indices."""
        lengths = np.diff(offsets)
        pad_width = self.shingle_words - 1
        shingle_counts = np.maximum(lengths - pad_width, lengths > 0)
        text_indices, positions = segment_indices(shingle_counts)
        padded = np.insert(words, np.repeat(offsets[1:], pad_width), 0)
        return (
            padded,
            offsets[text_indices] + pad_width * text_indices + positions,
            lengths_to_offsets(shingle_counts),
        )


def estimate_jaccard(hamming_distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the number of set bits in the XOR of two sketches."""
    symmetric_difference_size = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - symmetric_difference_size / (2 * NUM_PERMUTATIONS), 0)


def _distinct_per_segment(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_segments = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [segment[find_run_starts(segment)] for segment in sorted_segments]


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    minhashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    odd_hashes = shingles.astype(np.uint32) | 1
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            np.multiply.outer(
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE], _PERMUTATIONS
            ).min(axis=0),
            minhashes,
        )
    return minhashes
