from pyspark.sql.functions import col, expr

from opsloom.functions import tags
from tests.support import evaluate_expression

TAGS_TYPE = "map<string,string>"


def test_has_tags_requires_exact_key_and_value_matches(spark):
    tag_maps = [
        {"a": "1", "b": "2", "c": "3"},
        {"a": "1"},
        {"A": "1", "b": "2"},
        {"a": "1", "b": None},
        None,
    ]
    actual = evaluate_expression(
        spark, TAGS_TYPE, tag_maps, tags.has_tags(col("x"), {"a": "1", "b": "2"})
    )
    assert actual == [True, False, False, False, False]


def test_merge_tags_overrides_with_empty_string_but_not_null(spark):
    merged = tags.merge_tags(expr("map('a', 'default', 'b', NULL)"), "x")
    actual = evaluate_expression(
        spark, TAGS_TYPE, [{"a": ""}, {"a": None, "c": "3"}, None], merged
    )
    assert list(map(dict, actual)) == [
        {"a": ""},
        {"a": "default", "c": "3"},
        {"a": "default"},
    ]


def test_label_text_is_sorted_by_key(spark):
    tag_maps = [{"a-b": "1", "a": "2", "z": None, "B": ""}, {}, None]
    assert evaluate_expression(spark, TAGS_TYPE, tag_maps, tags.label_text("x")) == [
        "B=,a=2,a-b=1",
        "",
        "",
    ]
