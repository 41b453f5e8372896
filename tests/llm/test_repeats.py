import random
from collections import Counter

import pytest

from opsloom.llm import repeats
from opsloom.llm.repeats import remove_repeated_spans
from opsloom.operators import joins
from opsloom.session import settings
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.support import rows


def brute_force_remove_repeats(records, window_size):
    words_by_doc = [(text or "").encode().split() for _, text in records]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(records, words_by_doc, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        remaining_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_text.decode()


@pytest.mark.parametrize(
    ("window", "partitions", "fan_out"),
    [(35, 1, 64), (35, 11, 64), (8, 5, 2), (1, 2, 3)],
)
def test_removal_matches_brute_force_at_every_alignment(
    spark, monkeypatch, window, partitions, fan_out
):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = random.Random(1)
    texts = [
        f"{generate_text(prefix_length, f'before {n} {copy}')}\n{generate_text(window - 1 + n % 3, n)} {generate_text(n % 4, f'after {n} {copy}')}"
        for n in range(120)
        for copy, prefix_length in enumerate([n % 19, rng.randrange(40)])
    ]
    repeated_passage = generate_text(40, "within")
    texts += [
        f"{repeated_passage} between {repeated_passage}",
        repeated_passage.upper(),
        "a " * window,
        "b " * (window + 1),
        "c d e " * 30,
    ]
    texts += [
        f"{generate_text(n, n / 2)} {generate_text(50, 'hot')}" for n in range(60)
    ] + [" ".join(rng.choices("xy", k=300))]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = remove_repeated_spans(
        documents(spark, records).repartition(partitions), window=window
    )
    assert rows(result_df.drop("repeats")) == sort_nulls_first(
        brute_force_remove_repeats(records, window)
    )


def test_detects_repeats_across_single_row_arrow_batches(spark):
    records = [
        (n, f"{generate_text(n, n)} {generate_text(35, -1 - n % 20)}")
        for n in range(30)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        actual = rows(remove_repeated_spans(documents(spark, records)).drop("repeats"))
    assert actual == list(brute_force_remove_repeats(records, 35))


def test_removal_matches_brute_force_when_spans_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    records = [
        (n, f"{generate_text(n, n)} {generate_text(35, -1 - n % 50)}")
        for n in range(60)
    ]
    assert rows(
        remove_repeated_spans(documents(spark, records)).drop("repeats")
    ) == list(brute_force_remove_repeats(records, 35))


def test_overlapping_windows_merge_into_maximal_repeats(spark):
    long_passage = generate_text(100, 1)
    short_passage = generate_text(35, 2)
    result_df = remove_repeated_spans(
        documents(
            spark,
            [
                (1, f"x {long_passage} y {short_passage}"),
                (2, f"{short_passage} {long_passage}"),
            ],
        )
    )
    assert rows(result_df, "doc_id", "repeats", "text") == [
        (1, [{"start": 1, "end": 101}, {"start": 102, "end": 137}], "x y"),
        (2, [{"start": 0, "end": 135}], ""),
    ]


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, generate_text(100, 1))]])
def test_handles_input_without_repeats(spark, records):
    assert rows(
        remove_repeated_spans(documents(spark, records)).drop("repeats")
    ) == list(brute_force_remove_repeats(records, 35))
