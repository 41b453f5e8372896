import random
import re

import pytest

from opsloom.llm.decontamination import drop_contaminated, find_contamination
from opsloom.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_words,
    generate_text,
)
from tests.support import create_df, rows


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        if ngram_size := min(13, len(item := words(item))):
            ngrams = {
                tuple(item[start : start + ngram_size])
                for start in range(len(item) - ngram_size + 1)
            }
            for start in range(len(doc_words)):
                if tuple(doc_words[start : start + ngram_size]) in ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(item_ids - {None}),
        len(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_find_contamination_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(1)
    items = [
        (length, generate_text(length, length))
        for length in (1, 2, 3, 5, 7, 8, 12, 13, 14, 30, 40)
    ]
    items += [
        (None, generate_text(20, "a")),
        (30, generate_text(20, "b")),
        (50, None),
        (51, "?!"),
    ]
    items += [(52, "ha " * 20), (53, generate_text(40, 40))]

    def generate_text_with_excerpt(seed):
        excerpt = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(11, 30)
        ]
        padding = generate_words(rng.choice([0, 3, 150]), seed)
        return rng.choice([" ", ", ", "\n"]).join(padding + excerpt + padding).title()

    records = (
        [(n, generate_text_with_excerpt(n)) for n in range(150)]
        + EDGE_CASE_ROWS
        + [(9005, items[9][1]), (None, items[8][1])]
    )
    result_df = find_contamination(documents(spark, records), benchmark(spark, items))
    assert rows(result_df.drop("doc_key")) == sort_nulls_first(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in records
    )


def test_drops_documents_at_five_percent_overlap_ignoring_ascii_case_only(spark):
    item = "É " + generate_text(12, "item")
    texts = [
        f"{item} {generate_text(247, 1)}",
        f"{item} {generate_text(248, 1)}",
        item.lower(),
        None,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, "clean"), (0, "clean"), (None, item)]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (0, "clean"),
        (0, "clean"),
        *list(enumerate(texts))[1:],
    ]


def test_handles_empty_inputs(spark):
    assert (
        rows(find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result_df.drop("doc_key")) == [(1, 2, [], [], 0, False)]
