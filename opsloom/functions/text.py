"""String helpers for templating, wildcard matching and substring extraction."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    trim,
)

from opsloom.functions.clock import format_utc_timestamp


def render_template(template: str, **fields: Column) -> Column:
    """Fill `{name}` placeholders from `fields`, falling back to the column of the same name.

    Values are inserted verbatim, even if they contain braces. Nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            parts.append((fields[name] if name in fields else col(name)).cast("string"))
    return concat_ws("", *parts)


def format_log_line(ts: Column | str, message: Column) -> Column:
    """Format a log line as `[<UTC timestamp>] <message>`."""
    return render_template(
        "[{time}] {message}", time=format_utc_timestamp(ts), message=message
    )


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each carriage return and line feed with a space, so that `text` is written as a single line."""
    return regexp_replace(text, r"[\r\n]", " ")


def escape_html(text: Column | str) -> Column:
    """Escape `text` for use as HTML element content."""
    for char, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        text = replace(text, lit(char), lit(entity))
    return text


def matches_wildcard(
    text: Column, pattern: str, *, within_folder: bool = False
) -> Column:
    """Check whether `text` fully matches `pattern`, where `*` is a wildcard and everything else is literal.

    With `within_folder`, `*` does not match slashes. The literal prefix is also checked separately,
    because that predicate can be pushed down to the Parquet scan.
    """
    literals = pattern.split("*")
    wildcard_regex = "[^/]*" if within_folder else ".*"
    return text.startswith(literals[0]) & text.rlike(
        rf"(?s)\A{wildcard_regex.join(map(re.escape, literals))}\z"
    )


def mentions(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring ASCII case."""
    return rlike(text, lit(f"(?i){re.escape(substring)}"))


def piece(text: Column | str, delimiter: str, position: int) -> Column:
    """Return the delimited field at the 1-based `position`. Negative positions count from the end.

    The field must exist. Unlike `split`, this scans only as much of the string as needed.
    """
    return substring_index(
        substring_index(text, delimiter, position), delimiter, -1 if position > 0 else 1
    )


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Lowercase `text`, collapse runs of spaces, tabs and line breaks into one space, and trim it."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))
