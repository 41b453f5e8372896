import random

import pytest
import xxhash
from pyspark.sql.functions import col, size

from opsloom.llm.fingerprints import (
    DEFAULT_WINNOWING,
    fingerprint,
    fingerprint_documents,
    likeness,
    shared_positions,
)
from opsloom.llm.neighbours import with_next_document
from opsloom.llm.winnowing import ROTATION_BITS, Winnowing
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_words,
    generate_text,
)
from tests.support import create_df, rows

SPARK_SEED = 42


def rotate_left(value, bits):
    return (value << bits % 64 | value >> (64 - bits % 64)) % 2**64


def reference_winnowing(tokens, ngram_size, window_size):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), SPARK_SEED) for token in tokens
    ] + [0] * (ngram_size - len(tokens))
    ngram_hashes, rolling_hash = [], 0
    for position, incoming_hash in enumerate(token_hashes):
        outgoing_hash = (
            rotate_left(token_hashes[position - ngram_size], ROTATION_BITS * ngram_size)
            if position >= ngram_size
            else 0
        )
        rolling_hash = (
            rotate_left(rolling_hash, ROTATION_BITS) ^ outgoing_hash ^ incoming_hash
        )
        if position >= ngram_size - 1:
            ngram_hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    windows = (
        range(len(ngram_hashes))[start : start + window_size]
        for start in range(max(1, len(ngram_hashes) - window_size + 1))
    )
    selected_positions = {
        min(positions, key=lambda position: (ngram_hashes[position] >> 32, -position))
        for positions in windows
    }
    return [
        {"position": position, "hash": ngram_hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (4, 8), (7, 3), (11, 5)])
def test_fingerprints_match_reference_with_rightmost_tie_breaking(spark, gram, window):
    rng = random.Random(1)
    token_lists = [
        generate_words(length, length) for length in (1, 3, 4, 5, 11, 12, 300)
    ]
    token_lists += [["same"] * 30, rng.choices("ab", k=200)]
    result_df = fingerprint_documents(
        documents(spark, enumerate(map(" ".join, token_lists))), Winnowing(gram, window)
    )
    assert rows(result_df) == [
        (n, reference_winnowing(tokens, gram, window))
        for n, tokens in enumerate(token_lists)
    ]


def compare_fingerprints(spark, pairs, compare_fn):
    pairs_df = create_df(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.withColumns(
        {col_name: fingerprint(col(col_name)) for col_name in ("one", "other")}
    )
    return [
        value
        for _, value in rows(fingerprints_df, "n", compare_fn(col("one"), col("other")))
    ]


def test_shared_positions_locates_every_match_of_guaranteed_length(spark):
    passages = [generate_text(DEFAULT_WINNOWING.guarantee, n) for n in range(60)]
    pairs = [
        (
            f"{generate_text(n, 'a')} {passage} {generate_text(9, 'b')}",
            f"{generate_text(20, 'c')} {passage}",
        )
        for n, passage in enumerate(passages)
    ]
    for n, matches in enumerate(compare_fingerprints(spark, pairs, shared_positions)):
        assert {match["position"] - match["other_position"] for match in matches} == {
            n - 20
        }


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(400, 1)
    variants = [
        text.upper().replace(" ", ",\n"),
        f"{generate_text(300, 1)} {generate_text(100, 2)}",
        generate_text(400, 2),
        None,
    ]
    same, edited, unrelated, missing, both_empty = compare_fingerprints(
        spark, [*zip([text] * 4, variants), (None, "!")], likeness
    )
    assert (same, unrelated, missing, both_empty) == (1, 0, 0, 1)
    assert edited == pytest.approx(0.6, abs=0.1)


def test_short_text_is_partially_similar_to_edited_copy(spark):
    token_lists = [
        [f"word{length}x{n}" for n in range(length)] for length in range(4, 21)
    ]
    edited_token_lists = [
        tokens[: -(len(tokens) // 4)] + [f"new{n}" for n in range(len(tokens) // 4)]
        for tokens in token_lists
    ]
    pairs = [
        (" ".join(original), " ".join(edited))
        for original, edited in zip(token_lists, edited_token_lists)
    ]
    *edited_scores, same, unrelated = compare_fingerprints(
        spark, [*pairs, ("a b c d", "A, b c d"), ("a b c d", "e f g h")], likeness
    )
    assert all(0.25 < score < 0.9 for score in edited_scores), edited_scores
    assert (same, unrelated) == (1, 0)


def test_unigram_hashes_taper_with_length_and_preserve_window_minima(spark):
    token_lists = [[f"word{n}" for n in range(length)] for length in range(1, 40)]
    for n, fingerprints in rows(
        fingerprint_documents(documents(spark, enumerate(map(" ".join, token_lists))))
    ):
        minima, length = reference_winnowing(token_lists[n], 4, 8), len(token_lists[n])
        assert [entry for entry in fingerprints if entry in minima] == minima
        assert len(fingerprints) - len(minima) == max(0, min(length, 32 - length))


def test_handles_edge_case_rows_and_empty_input(spark):
    has_fingerprint = rows(
        fingerprint_documents(documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        size("fingerprint") > 0,
    )
    assert has_fingerprint == sort_nulls_first(
        (doc_id, bool(text and text.strip())) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows(fingerprint_documents(documents(spark, []))) == []


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_with_next_document_pairs_consecutive_documents_and_wraps_around(spark, count):
    paired_df = with_next_document(
        documents(spark, [(n * n - 9, str(n)) for n in range(count)]),
        {"text": col("text")},
    )
    assert rows(paired_df) == [
        (n * n - 9, str(n), str((n + 1) % count)) for n in range(count)
    ]


def test_with_next_document_keeps_duplicates_adjacent_and_sorts_null_ids_last(spark):
    paired_df = with_next_document(
        documents(spark, [(None, "z"), (1, "a"), (1, "a"), (2, None)]),
        {"text": col("text")},
    )
    assert rows(paired_df) == [
        (None, "z", "a"),
        (1, "a", ""),
        (1, "a", "a"),
        (2, "", "z"),
    ]
