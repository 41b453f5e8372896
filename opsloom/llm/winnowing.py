"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) as a column expression."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_repeat,
    array_union,
    bitwise_not,
    concat,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opsloom.llm.arrays import let

# Number of bits a token's hash is rotated by for each subsequent token in the n-gram.
ROTATION_BITS = 7

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class Winnowing:
    """Hashes every n-gram of `gram` tokens and selects the minimum of every `window` consecutive hashes.

    Two token arrays with a common run of `guarantee` tokens share a fingerprint inside that run, at the
    same offset from its start.

    An array with fewer than `short` tokens has too few windows to estimate similarity. It gets one extra
    unigram hash for each token below `short`, smallest hash first, so the extras taper off as arrays grow.
    """

    gram: int
    window: int
    short: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError(
                "winnowing needs a gram of 1 to 63 tokens and a window of at least 1"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length of a common token run that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprints(self, tokens: Column) -> Column:
        """Return structs of `position` (zero-based start of the n-gram) and `hash`, sorted by position.

        Hashes are ranked by their upper 32 bits, with ties going to the rightmost. An array shorter than an
        n-gram or a window is treated as a single n-gram or window. An empty array has no fingerprints.
        """
        return let(
            transform(tokens, lambda token: xxhash64(token)),
            lambda hashes: when(size(hashes) > 0, self._of_hashes(hashes)).otherwise(
                array()
            ),
        )

    def _of_hashes(self, hashes: Column) -> Column:
        padding = array_repeat(lit(0).cast("long"), self.gram - size(hashes))
        padded = when(size(hashes) < self.gram, concat(hashes, padding)).otherwise(
            hashes
        )
        minima = let(
            let(padded, lambda arr: rolling_hashes(arr, self.gram)), self._window_minima
        )
        return (
            let(minima, lambda arr: self._with_single_tokens(arr, hashes))
            if self.short
            else minima
        )

    def _with_single_tokens(self, minima: Column, hashes: Column) -> Column:
        def to_fingerprint(value: Column) -> Column:
            return struct(
                (array_position(hashes, value) - 1).cast("int").alias("position"),
                value.alias("hash"),
            )

        shortfall = self.short - size(hashes)
        unigrams = transform(
            F.slice(sort_array(array_distinct(hashes)), 1, shortfall), to_fingerprint
        )
        return when(shortfall > 0, sort_array(array_union(minima, unigrams))).otherwise(
            minima
        )

    def _window_minima(self, ngram_hashes: Column) -> Column:
        # Pack the inverted position into the low 32 bits of the rank so that ties go to the rightmost hash.
        ranks = transform(
            ngram_hashes,
            lambda value, position: value.bitwiseOR(_LOW_32_BITS_MASK) - position,
        )
        starts = sequence(
            lit(1), greatest(size(ngram_hashes) - self.window + 1, lit(1))
        )
        min_ranks = let(
            ranks,
            lambda arr: transform(
                starts, lambda i: array_min(F.slice(arr, i, self.window))
            ),
        )

        def to_fingerprint(rank: Column) -> Column:
            position = bitwise_not(rank).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return struct(
                position.alias("position"), ngram_hashes[position].alias("hash")
            )

        return transform(array_distinct(min_ranks), to_fingerprint)


def rolling_hashes(hashes: Column, ngram_size: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of every `ngram_size` consecutive token hashes.

    Array functions cannot carry state between elements, so the same values are computed by combining
    the hashes of shorter n-grams, in O(log `ngram_size`) passes.
    """

    def combine_hashes(
        prefixes: Column, suffixes: Column, suffix_length: int
    ) -> Column:
        shift = ROTATION_BITS * suffix_length % 64

        def rotate_and_xor(suffix: Column, i: Column) -> Column:
            return (
                shiftleft(prefixes[i], shift)
                .bitwiseOR(shiftrightunsigned(prefixes[i], 64 - shift))
                .bitwiseXOR(suffix)
            )

        return transform(
            F.slice(suffixes, ngram_size - suffix_length + 1, size(suffixes)),
            rotate_and_xor,
        )

    if ngram_size == 1:
        return hashes
    if ngram_size % 2:
        return let(
            rolling_hashes(hashes, ngram_size - 1),
            lambda prefixes: combine_hashes(prefixes, hashes, 1),
        )
    return let(
        rolling_hashes(hashes, ngram_size // 2),
        lambda halves: combine_hashes(halves, halves, ngram_size // 2),
    )
