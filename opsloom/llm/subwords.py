"""Encode text as subword token IDs using a public tokenizer file."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from opsloom.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from opsloom.llm.words import hash_words, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token IDs are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# An encoder stops caching new words once the cached words and token IDs reach this size.
CACHE_BYTES = 40 * 2**20

_WORDS_PER_CALL = 256

# Latin-1 letters and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")]*#$%&'


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` definition file, defaulting to DEFAULT_TOKENIZER in the TOKENIZER_DIR directory.

    The file is read on the driver and shipped with the job, so executors do not need a local copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class _WordCache:
    """Cache of packed token IDs by word. Arrays sorted by hash use a third of the memory of a dict."""

    def __init__(self) -> None:
        self._words = pa.nulls(1, pa.string())
        self._ids = pa.nulls(1, pa.binary())
        self._hashes = np.full(1, 2**64 - 1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for each word, or null on a cache miss."""
        rows = self._rows[np.searchsorted(self._hashes, self._hashed(words))]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(rows), words), rows, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words unless the cache is full."""
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            hashes, rows = np.unique(self._hashed(words), return_index=True)
            insert_positions = np.searchsorted(self._hashes, hashes)
            self._hashes = np.insert(self._hashes, insert_positions, hashes)
            self._rows = np.insert(
                self._rows, insert_positions, rows + len(self._words)
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, words]
            ), pa.concat_arrays([self._ids, ids])

    @staticmethod
    def _hashed(words: pa.Array) -> np.ndarray:
        # Add a prefix so that the empty string is also hashed as a word.
        return hash_words(pc.binary_join_element_wise("_", words, ""))[0]


class SubwordEncoder:
    """Encodes texts word by word, caching results so that each distinct word is tokenized only once.

    For tokenizers that discard whitespace, such as the default, the token IDs match those of encoding the whole text.
    Other tokenizers see each word preceded by a single space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known = _WordCache()
        split_samples, joined_samples = (
            [f"{stem}{mark}" for mark in _PUNCTUATION] for stem in ("word ", "Word")
        )
        self._stems_suffice = self._tokenize(split_samples) == self._tokenize(
            joined_samples
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the offset of each text."""
        words, word_offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        parts = (
            _split_stems_and_punctuation(dict_encoded.dictionary)
            if self._stems_suffice
            else [dict_encoded.dictionary]
        )
        packed_ids = pc.binary_join_element_wise(*map(self._spell, parts), b"")
        ids, token_offsets = unpack_binary(
            packed_ids.take(dict_encoded.indices), TOKEN_ID_DTYPE
        )
        text_offsets = token_offsets[word_offsets]
        return np.insert(ids, text_offsets[1:], end_id), text_offsets + np.arange(
            len(text_offsets)
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs for each word, tokenizing only cache misses."""
        dict_encoded = words.dictionary_encode()
        packed_ids = self._known.look_up(dict_encoded.dictionary)
        uncached_words = dict_encoded.dictionary.filter(packed_ids.is_null())
        if len(uncached_words):
            chunks = (
                uncached_words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(uncached_words), _WORDS_PER_CALL)
            )
            new_ids = pa.concat_arrays(
                [self._tokenize(chunk.to_pylist()) for chunk in chunks]
            )
            self._known.add(uncached_words, new_ids)
            packed_ids = pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_ids)
        return packed_ids.take(dict_encoded.indices)

    def _tokenize(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            " " + " ".join(words), add_special_tokens=False
        )
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pack_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), token_offsets)


def make_encoder_provider(
    spark: SparkSession, definition: str
) -> Callable[[], SubwordEncoder]:
    """Return a function that gives tasks their worker's encoder, reusing its word cache across tasks."""
    # Each worker keeps its own copy of a broadcast value for as long as its tasks use it.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> SubwordEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = SubwordEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _split_stems_and_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split words like `Word,` into `word` and `,` to reduce cardinality. Words of any other form are unchanged."""
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    return [
        pc.if_else(
            is_splittable, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        ),
        pc.if_else(is_splittable, suffixes, ""),
    ]
