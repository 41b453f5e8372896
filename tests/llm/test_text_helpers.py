import operator
import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from opsloom.llm import batches, subwords
from opsloom.llm.arrays import running
from opsloom.llm.spans import (
    as_spans,
    merge_sorted_spans,
    find_matches,
    format_spans,
    redact_spans,
    add_uncovered_spans,
)
from opsloom.llm.subwords import SubwordEncoder, read_tokenizer
from opsloom.llm.words import hash_words, split_words
from tests.support import evaluate_expression

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\x00aB'sİΣé́漢😀1.",
    "<|endoftext|>",
    "x" * 7,
    "y" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_hash_consistently(texts):
    sliced = pa.array(["before", *texts])[1:]
    words, offsets = split_words(sliced)
    hashes, hash_offsets = hash_words(sliced)
    words = words.to_pylist()
    assert [words[start:end] for start, end in pairwise(offsets)] == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    assert hash_offsets.tolist() == offsets.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("cache_bytes", [0, subwords.CACHE_BYTES])
def test_per_word_encoding_matches_full_text_tokenization(monkeypatch, cache_bytes):
    monkeypatch.setattr(subwords, "CACHE_BYTES", cache_bytes)
    encoder = SubwordEncoder(read_tokenizer())

    @hypothesis_settings
    @given(TEXTS_STRATEGY)
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts), end_id=1)
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


def test_split_batches_splits_by_byte_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "HELPING_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", "", "efghij", "k" * 30, "l", "m"]})
    actual = [
        sub_batch["text"].to_pylist()
        for sub_batch in batches.split_batches([batch, batch.slice(0, 0)])
    ]
    assert actual == [["abcd", "", "efghij"], ["k" * 30], ["l", "m"]]


def test_running_computes_cumulative_sums(spark):
    arrays = [list(range(1, size + 1)) for size in range(35)]
    assert evaluate_expression(
        spark, "array<int>", arrays, running(col("x"), operator.add)
    ) == [list(accumulate(values)) for values in arrays]


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark):
    text_col = col("x")
    letter_spans = as_spans(find_matches(text_col, "[ab]+"), "letters")
    mixed_spans = as_spans(find_matches(text_col, "b+1*"), "mixed")
    texts = ["😀ab1 b", "", "none: z"]
    assert evaluate_expression(
        spark,
        "string",
        texts,
        format_spans(merge_sorted_spans(letter_spans, mixed_spans)),
    ) == [
        "letters:1:3,mixed:2:4,letters:5:6,mixed:5:6",
        "",
        "",
    ]
    assert evaluate_expression(
        spark,
        "string",
        texts[:1],
        format_spans(add_uncovered_spans(letter_spans, mixed_spans)),
    ) == ["letters:1:3,mixed:2:4,letters:5:6"]
    assert evaluate_expression(
        spark,
        "string",
        texts,
        redact_spans(text_col, merge_sorted_spans(letter_spans, mixed_spans), "#"),
    ) == ["😀# #", "", "none: z"]
