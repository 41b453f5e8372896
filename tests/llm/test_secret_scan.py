"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

import pyarrow as pa
import pytest

from opsloom.llm.secret_samples import KEY_ALPHABETS, generate_labeled_tokens
from opsloom.llm.secret_scan import find_secrets, fit_randomness_model, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_words,
    generate_text,
)
from tests.support import create_df, rows

# Maps each secret kind to (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, generate_text(50, n)) for n in range(300)] + EDGE_CASE_ROWS
    )
    return fit_randomness_model(generate_labeled_tokens(docs, sample_size=400))


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df, column):
    return sort_nulls_first(
        (row.doc_id, list(map(tuple, row[column]))) for row in df.collect()
    )


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "SECRET=",
        "ſecret=",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        *" :=\"'😀z",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(600)] + [
        "secret=token : abcdefg"
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_secrets(documents(spark, records), model)
    expected = sort_nulls_first(
        (doc_id, reference_secret_spans(text)) for doc_id, text in records
    )
    assert collect_spans(result_df, "base_spans") == expected
    assert all(
        set(base_spans) <= set(spans)
        for (_, base_spans), (_, spans) in zip(
            expected, collect_spans(result_df, "spans")
        )
    )


def test_randomness_model_separates_held_out_keys_from_identifiers(model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(16, 48)))
        for alphabet in KEY_ALPHABETS * 100
    ]
    identifiers = ["".join(generate_words(4, f"new {n}")) for n in range(300)]
    identifiers += [
        "ArrayIndexOutOfBoundsException",
        "internationalization",
        "MAX_KEEPALIVE_SECONDS",
        "usr/local/share/doc",
    ]
    assert (model.bits_per_character(pa.array(keys)) >= 1).mean() > 0.97
    assert model.bits_per_character(pa.array(identifiers)).max() < 1


def test_randomness_model_detects_keys_missed_by_rules(spark, model):
    non_secrets = (
        "getUserAccountBalance 4111111111111111 123e4567-e89b-12d3-a456-426614174000"
    )
    docs = documents(
        spark,
        [
            (1, f"é q7Zx0Kp2VbN9mT4wYc== {non_secrets}"),
            (2, "token=q7Zx0Kp2VbN9mT4wYc!"),
            (3, None),
        ],
    )
    assert collect_spans(find_secrets(docs, model), "spans") == [
        (1, [("random", 2, 22)]),
        (2, [("assign", 0, 24)]),
        (3, []),
    ]
    redacted_df = redact_secrets(docs, model, placeholder="#")
    assert redacted_df.columns == docs.columns
    assert rows(redacted_df, "text", "spans") == [
        (None, "extra"),
        ("#!", "extra"),
        (f"é # {non_secrets}", "extra"),
    ]


def test_handles_empty_input_and_unusable_training_data(spark, model):
    assert rows(find_secrets(documents(spark, []), model)) == []
    untrained_model = fit_randomness_model(
        create_df(
            spark, "token string, is_secret boolean", [(None, True), ("abc", None)]
        )
    )
    assert untrained_model.bits_per_character(
        pa.array(["q7Zx0Kp2VbN9mT4wYc", ""])
    ).tolist() == [0, 0]
