"""Parse login attempts from sshd logs and detect bursts of failures."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from opsloom.functions.text import piece
from opsloom.operators.bursts import trailing_counts
from opsloom.operators.rows import compute_once

# Attempts are counted per host and source IP.
SOURCE_KEY = ["host", "source_ip"]

# sshd message patterns. The user name is attacker-controlled, so the source IP is parsed from the end of the line.
_SSHD_PATTERN = r" sshd\[[0-9]{1,9}\]: "
_ORIGIN_PATTERN = r" from [^ ]+ port [0-9]{1,9} ssh2\z"
_FAILED_LOGIN_PATTERN = (
    rf"(?s)\A(?>.*?{_SSHD_PATTERN}Failed password for ).*{_ORIGIN_PATTERN}"
)
_ACCEPTED_LOGIN_PATTERN = rf"{_SSHD_PATTERN}Accepted [^ ]+ for [^ ]+{_ORIGIN_PATTERN}"


def parse_login_attempts(lines: DataFrame) -> DataFrame:
    """Parse failed and successful logins, with `user_name` set only on success. Redelivered rows are not deduplicated."""
    line = col("line")
    is_failed = when(line.rlike(_FAILED_LOGIN_PATTERN), True).when(
        line.rlike(_ACCEPTED_LOGIN_PATTERN), False
    )
    return (
        compute_once(lines.where("job = 'sshd'"), failed=is_failed)
        .where("failed IS NOT NULL")
        .select(
            "line_id",
            "host",
            piece(line, " ", -4).alias("source_ip"),
            "ts",
            when(~col("failed"), piece(line, " ", -6)).alias("user_name"),
            "failed",
        )
    )


def failures(lines: DataFrame) -> DataFrame:
    """Return the failed login attempts."""
    return parse_login_attempts(lines).where("failed").drop("user_name", "failed")


def flag_failure_bursts(
    failed_logins: DataFrame, threshold: int, window_duration: timedelta
) -> DataFrame:
    """Add a rolling `recent_failures` count per source and set `flagged` once it reaches `threshold`. Bans do not reset it."""
    rolling_counts = trailing_counts(
        failed_logins,
        SOURCE_KEY,
        "line_id",
        window_duration,
        lit(True),
        "recent_failures",
    )
    return rolling_counts.selectExpr(
        "*", f"recent_failures >= {threshold:d} AS flagged"
    )


def find_logins_after_failures(
    attempts: DataFrame, threshold: int, window_duration: timedelta
) -> DataFrame:
    """Return successful logins whose source had at least `threshold` failures in the preceding `window_duration`."""
    rolling_counts = trailing_counts(
        attempts,
        SOURCE_KEY,
        "line_id",
        window_duration,
        col("failed"),
        "recent_failures",
    )
    return rolling_counts.where(
        f"NOT failed AND recent_failures >= {threshold:d}"
    ).drop("failed")
