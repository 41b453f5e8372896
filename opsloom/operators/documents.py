"""Parse, filter and update schemaless JSON documents.

Parsed rows have a `fields` column that maps each top-level key to its value as a variant, which
preserves the JSON type. Use `opsloom.functions.json_values` to read and compare these values.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    arrays_overlap,
    concat,
    expr,
    json_object_keys,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    try_element_at,
    when,
)

from opsloom.functions.json_values import as_string, compare
from opsloom.operators.rows import compute_once
from opsloom.session import ALLOW_DUPLICATE_KEYS_CONF_KEY

# Matches a string literal, a bracket, a comma, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'


def parse_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Add a `fields` column, which is null unless `json_col` contains exactly one strictly valid JSON object.

    Duplicate keys resolve to the last value. Spark supports this only through a session config, which must
    still be set when the result is evaluated. `build_session` sets it; if it is unset, it is enabled here.
    """
    conf = df.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_CONF_KEY, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_CONF_KEY, "true")
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an
    # array with its own hash as a sentinel and check that the sentinel is parsed as the second element.
    wrapped = compute_once(
        df,
        _wrapped=expr(
            f"try_parse_json('[' || `{json_col}` || ',' || xxhash64(`{json_col}`) || ']')"
        ),
    )
    fields = expr(f"""if(
        try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64(`{json_col}`),
        try_variant_get(_wrapped, '$[0]', 'map<string,variant>'),
        NULL)""")
    return compute_once(wrapped, fields=fields).drop("_wrapped")


def documents(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` and keep only the rows that contain a valid JSON object."""
    return parse_json_objects(df, json_col).where("fields IS NOT NULL")


def get_field(name: str) -> Column:
    """Return a top-level field's value, or null if it is missing. Any name is allowed, including dots and quotes."""
    return try_element_at("fields", lit(name))


def field_matches(name: str, op: str, operand: Any) -> Column:
    """Build a predicate on one field using `compare` semantics. Combine predicates with `&`, `|` and `~`."""
    return compare(get_field(name), op, operand)


def extract_strings(
    df: DataFrame, json_col: str, column_to_field: Mapping[str, str]
) -> DataFrame:
    """Extract fields of the JSON object in `json_col` into columns. Missing or non-string values become null."""
    string_cols = {
        column: as_string(get_field(name)) for column, name in column_to_field.items()
    }
    return compute_once(parse_json_objects(df, json_col), **string_cols).drop("fields")


def with_fields(json_col: str, updates: Mapping[str, Any]) -> Column:
    """Return the JSON object in `json_col` with `updates` upserted. All other fields are preserved verbatim."""
    updated_keys = lit(list(updates))
    unchanged_members = F.filter(
        _split_members(json_col),
        lambda member: ~arrays_overlap(
            json_object_keys(_wrap_in_braces(member)), updated_keys
        ),
    )
    updated_members = [
        json.dumps({name: value}, allow_nan=False)[1:-1]
        for name, value in updates.items()
    ]
    return _wrap_in_braces(
        array_join(concat(unchanged_members, lit(updated_members)), ",")
    )


def _split_members(json_col: str) -> Column:
    """Split the text of a valid JSON object into its members at the top-level commas."""

    def mark_delimiter(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        # NUL is a safe delimiter because valid JSON never contains it unescaped.
        marked = when((token == ",") & (depth == 0), "\0").otherwise(token)
        return struct(depth.alias("depth"), concat(acc.text, marked).alias("text"))

    body = regexp_extract(json_col, r"(?s)\{\s*+(.*)\}", 1)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    marked = aggregate(
        regexp_extract_all(body, lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        mark_delimiter,
    ).text
    return array_remove(split(marked, "\0"), "")


def _wrap_in_braces(members: Column) -> Column:
    return concat(lit("{"), members, lit("}"))
