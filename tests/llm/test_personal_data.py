"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from opsloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.support import create_df, rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_plain_rules(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(result, column):
    return sort_nulls_first(
        (row.doc_id, list(map(tuple, row[column])))
        for row in result.documents.collect()
    )


def discovered(texts, result):
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, spans in collect_spans(result, "spans")
        for kind, start, end in set(spans) - set(by_plain_rules(texts[doc_id]))
    }


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "256",
        "0004",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        *"_@.-+ 😀\n1x",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "u@v.w " * 3000,
    ]
    result = find_personal_data(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    expected = [
        *enumerate(map(by_plain_rules, texts)),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_spans(result, "base_spans") == sort_nulls_first(expected)
    assert all(
        set(base_spans) <= set(spans)
        for (_, base_spans), (_, spans) in zip(
            sort_nulls_first(expected), collect_spans(result, "spans")
        )
    )


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    seeds = [f"+1 555 010 {1000 + n}" for n in range(150)]
    local_numbers = [f"555-{2000 + n}" for n in range(20)]
    texts = [
        *(f"Please call me at {number} today" for number in seeds + local_numbers),
        *(f"Fax: {number}" for number in [*local_numbers, "555-9999"]),
        *(f"Order {number}" for number in [*seeds[:6], *range(700_000, 700_020)]),
        *["Rarely said +1 555 010 1000", "Rarely said 555-7777"] * 10,
        *(
            f"Write to {email}"
            for email in [
                *(f"u{n}@example.com" for n in range(9)),
                "kim [at] example [dot] com",
            ]
        ),
    ]
    docs = documents(spark, enumerate(texts))
    expected_first_pass = {("phone", number) for number in local_numbers} | {
        ("email", "kim [at] example [dot] com")
    }
    assert (
        discovered(
            texts, find_personal_data(docs, bootstrapping=BootstrapConfig(max_passes=1))
        )
        == expected_first_pass
    )

    result = find_personal_data(docs)
    assert discovered(texts, result) == expected_first_pass | {("phone", "555-9999")}
    kind_by_pattern = dict(rows(result.patterns, "pattern", "kind"))
    assert (
        kind_by_pattern["call me at <number>"]
        == kind_by_pattern["fax <number>"]
        == "phone"
    )
    assert "order <number>" not in kind_by_pattern


def test_bootstrapping_runs_to_convergence_unless_max_passes_is_set(spark):
    # Each context word becomes a trusted pattern only after the previous word's pattern has discovered its number.
    context_words = ["call", "fax", "ring", "dial", "text", "page"]
    seeds = [f"+1 555 010 {1000 + n}" for n in range(6)]
    local_numbers = [f"555-{2000 + n}" for n in range(6)]
    texts = [
        f"{word} {number}"
        for n, word in enumerate(context_words)
        for number in seeds + local_numbers[max(n - 1, 0) : n + 1]
    ]
    docs = documents(spark, enumerate(texts))
    assert discovered(texts, find_personal_data(docs)) == {
        ("phone", number) for number in local_numbers
    }

    with pytest.warns(UserWarning, match="max_passes=1"):
        single_pass_result = find_personal_data(
            docs, bootstrapping=BootstrapConfig(max_passes=1)
        )
    assert rows(single_pass_result.patterns, "pattern") == [("call <number>",)]


def test_custom_seeds_add_new_kind_and_all_matches_are_redacted(spark):
    texts = [f"badge EMP-{4000 + n}" for n in range(10)] + [
        "model TX-90210 at 10.0.0.1",
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (9, texts[9])])
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [("staff", f"EMP-{4000 + n}") for n in range(9)] + [(None, None)],
    )
    redacted_df = redact_personal_data(
        docs, find_personal_data(docs, seeds=seeds_df), placeholder="#"
    )
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "text") == [
        (None,),
        *[("badge #",)] * 11,
        ("model TX-90210 at #",),
    ]


def test_handles_empty_input(spark):
    result = find_personal_data(documents(spark, []))
    assert rows(result.documents) == rows(result.patterns) == []
