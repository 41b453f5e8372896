import json
import operator
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import array

from opsloom.functions.json_values import as_whole_number, json_type
from opsloom.operators.documents import (
    documents,
    extract_strings,
    get_field,
    field_matches,
    parse_json_objects,
    with_fields,
)
from tests.support import create_df, rows


def create_documents_df(spark, bodies):
    return create_df(spark, "n int, body string", enumerate(bodies))


def create_documents_with_values(spark, values):
    """Create one parsed document per JSON literal, stored in field `v`. None omits the field."""
    return parse_json_objects(
        create_documents_df(
            spark, ["{}" if value is None else f'{{"v": {value}}}' for value in values]
        ),
        "body",
    )


def test_document_must_be_single_strict_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": 1, "b": 2}}']
    # Synthetic inputs that are intentionally malformed or not JSON objects.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"a"',
        "5",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": "\t"}',
    ]
    assert rows(
        documents(create_documents_df(spark, valid + invalid), "body"), "body"
    ) == sorted((body,) for body in valid)


def test_extract_strings_decodes_escapes_and_uses_last_duplicate_key(spark):
    field_name = "a.b['\"] ї"
    bodies = [
        json.dumps({field_name: "é\n"}),
        json.dumps({field_name: 5, "v": {"v": "x"}}),
        '{"v": "first", "\\u0076": "last"}',
        "[",
    ]
    extracted_df = extract_strings(
        create_documents_df(spark, bodies), "body", {"odd": field_name, "plain": "v"}
    )
    assert rows(extracted_df, "n", "odd", "plain") == [
        (0, "é\n", None),
        (1, None, None),
        (2, None, "last"),
        (3, None, None),
    ]


JSON_VALUES = [
    "30",
    "30.0",
    "3e1",
    "30.5",
    "30.000000000000000001",
    "29",
    "1e300",
    '"30"',
    "true",
    "[30]",
    "null",
    None,
]


@pytest.mark.parametrize(
    ("op", "operand", "expected"),
    [
        ("eq", 30, ["30", "30.0", "3e1"]),
        ("ne", 30, JSON_VALUES[3:]),
        ("gt", 30, ["30.5", "30.000000000000000001", "1e300"]),
        ("gte", 30.5, ["30.5", "1e300"]),
        ("lt", 30, ["29"]),
        ("lte", 1, []),
        ("in", [29, "30"], ["29", '"30"']),
        ("in", [], []),
        ("gte", "3", ['"30"']),
        ("eq", True, ["true"]),
        ("eq", None, ["null", None]),
    ],
)
def test_comparisons_do_not_coerce_types(spark, op, operand, expected):
    actual = rows(
        create_documents_with_values(spark, JSON_VALUES).where(
            field_matches("v", op, operand)
        ),
        "n",
    )
    assert [JSON_VALUES[n] for (n,) in actual] == expected


def test_rejects_unknown_comparison_operator(spark):
    with pytest.raises(ValueError, match="like"):
        field_matches("v", "like", "x")


def test_whole_numbers_are_exact_across_int64_range(spark):
    cases = {
        "3": 3,
        "3.0": 3,
        "3e0": 3,
        "-0.0": 0,
        f"{2**63 - 1}": 2**63 - 1,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    cases |= dict.fromkeys(["3.5", f"{2**63}", "1e300", '"3"', "true", "null", None])
    actual = rows(
        create_documents_with_values(spark, cases), "n", as_whole_number(get_field("v"))
    )
    assert [number for _, number in actual] == list(cases.values())


def test_json_types(spark):
    cases = {
        '"a"': "string",
        "1.5": "number",
        "false": "boolean",
        "null": "null",
        "[]": "array",
        "{}": "object",
        None: None,
    }
    actual = rows(
        create_documents_with_values(spark, cases), "n", json_type(get_field("v"))
    )
    assert [type_name for _, type_name in actual] == list(cases.values())


def test_with_fields_preserves_other_fields(spark):
    document = {
        "type": "old",
        "age": "35",
        "part": 30.5,
        "gone": None,
        "nested": {"list": [1, None]},
    }
    updated_body = with_fields("body", {"type": "new", "added": None})
    [(body,)] = rows(
        parse_json_objects(create_documents_df(spark, [json.dumps(document)]), "body"),
        updated_body,
    )
    assert json.loads(body) == {**document, "type": "new", "added": None}


def test_with_fields_preserves_raw_json_of_other_fields(spark):
    other_fields = (
        f'"huge": 1e400, "long": {"1234567" * 6}, "in": {{"type": [1, "],\\""]}}'
    )
    bodies = ['{ "typ\\u0065": 1,' + other_fields + ',"type": 2}', " { } "]
    actual = rows(
        create_documents_df(spark, bodies), "n", with_fields("body", {"type": "new"})
    )
    assert actual == [
        (0, "{" + other_fields + ',"type": "new"}'),
        (1, '{"type": "new"}'),
    ]


def test_numbers_are_compared_without_rounding(spark):
    literals = [
        "30.0000000000000000001",
        "3.0000000000000000001",
        "3." + "0" * 30,
        "9." + "9" * 37,
        "30",
        "3e0",
        "300.0",
    ]
    literals += ["0." + "0" * 36 + "1", "0", "0.5", "9" * 38, str(2**63 - 1), "1e400"]
    literals += [f"-{literal}" for literal in literals]
    cases = list(product(["eq", "gt", "lt"], [0, 3, 10, 30, -30, 0.5, 2**63 - 2, 1e50]))
    parsed_df = parse_json_objects(
        create_documents_df(spark, [f'{{"x": {literal}}}' for literal in literals]),
        "body",
    )
    actual = rows(
        parsed_df,
        "n",
        as_whole_number(get_field("x")),
        array(*(field_matches("x", *case) for case in cases)),
    )
    for (_, whole_number, matches), value in zip(
        actual, map(Fraction, literals), strict=True
    ):
        assert whole_number == (
            value if value.denominator == 1 and abs(value) < 2**63 else None
        )
        assert matches == [
            getattr(operator, op)(value, operand) for op, operand in cases
        ]
