"""Parse access log lines in the combined log format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    substring_index,
    try_to_timestamp,
    when,
)

from opsloom.functions.clock import TIME_PATTERN, YEAR_PATTERN, to_utc_date
from opsloom.functions.text import piece
from opsloom.operators.rows import compute_once

ACCESS_LOG_PATH = "/var/log/nginx/access.log"

# Match only valid calendar dates. Validating them in the regex avoids parsing the timestamp when it is not needed.
_LEAP_YEAR_PATTERN = (
    "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_INVALID_DAY_PATTERN = (
    f"31/(?:Feb|Apr|Jun|Sep|Nov)|30/Feb|29/Feb/(?!{_LEAP_YEAR_PATTERN})"
)
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_DATE_PATTERN = f"(?!{_INVALID_DAY_PATTERN})(?:0[1-9]|[12][0-9]|3[01])/{_MONTH_PATTERN}/{YEAR_PATTERN}"
_UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"

# CLIENT - USER [dd/Mon/yyyy:HH:mm:ss +/-hhmm] "REQUEST" CODE BYTES "REFERER" "AGENT"
_ACCESS_LINE_PATTERN = (
    rf"\A[^ ]++ - [^ ]++ \[{_DATE_PATTERN}:{TIME_PATTERN} {_UTC_OFFSET_PATTERN}\] "
    r'"[^"]*+" [0-9]{3} [0-9]{1,18} "[^"]*+" "[^"]*+"\z'
)


def requests(lines: DataFrame) -> DataFrame:
    """Parse well-formed access log lines into fields. Redelivered rows are not deduplicated."""
    return (
        _filter_access_log(lines)
        .where(col("line").rlike(_ACCESS_LINE_PATTERN))
        .withColumns(_fields("line"))
    )


def response_status() -> Column:
    """Return the HTTP status code for well-formed access log lines, and null for all other rows."""
    return when(
        (col("path") == ACCESS_LOG_PATH) & col("line").rlike(_ACCESS_LINE_PATTERN),
        _fields("line")["status"],
    )


def split_request(df: DataFrame) -> DataFrame:
    """Split `request` into `method`, `target` and `protocol`. All are null unless it has exactly three tokens."""
    tokens = when(
        col("request").rlike(r"\A[^ ]++ [^ ]++ [^ ]++\z"), split("request", " ")
    )
    return compute_once(df, words=tokens).selectExpr(
        "* EXCEPT (request, words)",
        "words[0] AS method",
        "words[1] AS target",
        "words[2] AS protocol",
    )


def build_access_log_table(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the access log. Rows that are `well_formed` get fields and `day`; others keep `raw_line`."""
    valid_line = when(col("line").rlike(_ACCESS_LINE_PATTERN), col("line"))
    parsed_lines = compute_once(
        _filter_access_log(lines).distinct(), fitting=valid_line
    ).withColumns(_fields("fitting"))
    return split_request(parsed_lines).select(
        "line_id",
        "host",
        isnotnull("fitting").alias("well_formed"),
        "client",
        "user_name",
        "requested_at",
        "method",
        "target",
        "protocol",
        "status",
        "bytes_sent",
        "referer",
        "agent",
        when(isnotnull("fitting"), to_utc_date("ts")).alias("day"),
        when(isnull("fitting"), col("line")).alias("raw_line"),
    )


def _filter_access_log(lines: DataFrame) -> DataFrame:
    return lines.where(col("path") == ACCESS_LOG_PATH).select(
        "line_id", "ts", "host", "line"
    )


def _fields(line_col: str) -> dict[str, Column]:
    """Extract the fields of a well-formed line. Splitting on delimiters avoids one regex match per field."""
    raw_timestamp = substring_index(substring_index(line_col, " ", 5), " ", -2)
    # Index quotes from the end of the line, because the client and user fields may contain quotes.
    status_and_bytes = piece(line_col, '"', -5)
    null_marker = lit("-")
    return {
        "client": piece(line_col, " ", 1),
        "user_name": nullif(piece(line_col, " ", 3), null_marker),
        "requested_at": try_to_timestamp(
            raw_timestamp, lit("'['dd/MMM/yyyy:HH:mm:ss Z']'")
        ),
        "request": piece(line_col, '"', -6),
        "status": piece(status_and_bytes, " ", 2).try_cast("int"),
        "bytes_sent": piece(status_and_bytes, " ", 3).try_cast("bigint"),
        "referer": nullif(piece(line_col, '"', -4), null_marker),
        "agent": nullif(piece(line_col, '"', -2), null_marker),
    }
