"""Small synthetic corpora for the tests."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "aa": "th er on in ed ing wh st ly".split(),
    "bb": "sch ung kei ü ach zu pf ö".split(),
    "cc": "eau é oi que ai ment ç vi".split(),
}

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = [
    "doc_key",
    "row",
    "node",
    "words",
    "spans",
    "hash",
    "length",
    "id",
    "count",
    "score",
    "is_first",
]


def generate_words(count, seed, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(count, seed, lang="aa"):
    return " ".join(generate_words(count, seed, lang))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, records):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) records, and add `CONFLICTING_COLUMNS`."""
    padded_records = [(*record, None)[:3] for record in records]
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, padded_records))


# Null and boundary IDs; null, empty, blank and very long texts; a duplicate row; and two texts sharing an ID.
EDGE_CASE_ROWS = [
    (None, generate_text(50, "no id")),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, generate_text(60, "twice")),
    (9004, generate_text(60, "twice")),
    (9005, generate_text(40, "one")),
    (9005, generate_text(40, "other")),
    (9006, generate_text(30_000, "long")),
    (9007, "x" * 100_000),
    (9008, "7" * 50_000),
    (-(2**63), "İ ΟΔΟΣ é ́ 😀 漢字 \x00 it's <|endoftext|>"),
    (2**63 - 1, "Word"),
]


def sort_nulls_first(records):
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
