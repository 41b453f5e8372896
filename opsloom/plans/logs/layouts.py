"""Parsers for logs whose lines start with a bracketed timestamp: website monitor and backup logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    substr,
    when,
)

from opsloom.functions.clock import DATE_PATTERN, TIME_PATTERN, parse_utc_timestamp
from opsloom.functions.text import piece
from opsloom.operators.rows import compute_once

_PREFIX_PATTERN = rf"\A\[({DATE_PATTERN} {TIME_PATTERN})\] "
_PREFIX_LENGTH = len("[yyyy-MM-dd HH:mm:ss] ")

# Monitor message formats for an HTTP response and for a connection failure.
_HTTP_RESPONSE_PATTERN = r"(?:UP  |WARN) \| [^ ]+ \| HTTP [0-9]{3}"
_CONNECTION_FAILED_PATTERN = (
    r"DOWN \| [^ ]+ \| Connection failed \(curl exit code: [0-9]{1,9}\)"
)


def parse_timestamped_messages(
    lines: DataFrame, message_pattern: str = ""
) -> DataFrame:
    """Add `logged_at` and `message`. Both are null unless the timestamp is valid and `message_pattern` matches."""
    logged_at = parse_utc_timestamp(
        regexp_extract("line", _PREFIX_PATTERN + message_pattern, 1)
    )
    return compute_once(lines, logged_at=logged_at).selectExpr(
        "*",
        f"if(logged_at IS NULL, NULL, substr(line, {_PREFIX_LENGTH + 1})) AS message",
    )


def parse_probe_lines(lines: DataFrame) -> DataFrame:
    """Parse monitor log lines into typed rows. Malformed rows have null parsed fields and retain `raw_line`."""
    status = piece("message", " ", 1)
    code = btrim(piece("message", " ", -1), lit(")")).cast("int")
    return parse_timestamped_messages(
        lines, rf"(?:{_HTTP_RESPONSE_PATTERN}|{_CONNECTION_FAILED_PATTERN})\z"
    ).select(
        "line_id",
        "host",
        isnotnull("logged_at").alias("well_formed"),
        col("logged_at").alias("probed_at"),
        status.alias("status"),
        piece(substr("message", lit(len("WARN | ") + 1)), " ", 1).alias("url"),
        when(status != "DOWN", code).alias("http_code"),
        when(status != "DOWN", 0).otherwise(code).alias("exit_code"),
        expr("if(logged_at IS NULL, line, NULL) AS raw_line"),
    )
