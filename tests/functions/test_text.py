from pyspark.sql.functions import array, col, lit

from opsloom.functions import text
from tests.support import evaluate_expression


def test_render_template_inserts_values_verbatim_and_nulls_as_empty(spark):
    rendered = evaluate_expression(
        spark,
        "string",
        ["{y} 100%s", None],
        text.render_template("<{x}> {{{y}}}", y=lit(7)),
    )
    assert rendered == ["<{y} 100%s> {7}", "<> {7}"]


def test_matches_wildcard_treats_only_asterisk_as_special(spark):
    paths = [
        "a_.log",
        "a_x/y.log",
        "a_\n.log",
        "ab.log",
        "a_xlog",
        "a_.log\n",
        "A_.log",
    ]
    matches_across_folders = text.matches_wildcard(col("x"), "a_*.log")
    matches_within_folder = text.matches_wildcard(
        col("x"), "a_*.log", within_folder=True
    )
    assert evaluate_expression(spark, "string", paths, matches_across_folders) == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, "string", paths, matches_within_folder) == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]


def test_mentions_ignores_ascii_case_only(spark):
    lines = ["an ERROR", "terrors", "err or", "\N{CYRILLIC SMALL LETTER IE}rror", ""]
    assert evaluate_expression(spark, "string", lines, text.mentions("x", "error")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_piece_supports_positive_and_negative_indexes(spark):
    parts = array(*(text.piece("x", " ", position) for position in (1, 2, 3, -1, -3)))
    assert evaluate_expression(spark, "string", ["é  b c"], parts) == [
        ["é", "", "b", "c", ""]
    ]


def test_normalization_preserves_punctuation(spark):
    normalized = evaluate_expression(
        spark,
        "string",
        ["\t ДЕ  моє\r\nOrder? ", " \n"],
        text.normalize_case_and_whitespace("x"),
    )
    assert normalized == ["де моє order?", ""]
