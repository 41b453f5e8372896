"""Format-independent log queries: volume, tail and search."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from opsloom.functions.clock import period_start
from opsloom.functions.text import matches_wildcard, mentions
from opsloom.operators.ranking import recent

LABEL_COLUMNS = ["job", "host"]


def aggregate_log_volume(lines: DataFrame, every: timedelta, keyword: str) -> DataFrame:
    """Count lines, bytes and lines containing `keyword` per job, host and period."""
    # Compute per-line stats first to keep the line text out of the deduplication shuffle.
    line_stats = lines.select(
        "line_id",
        *LABEL_COLUMNS,
        period_start("ts", every).alias("period_start"),
        octet_length("line").alias("bytes"),
        mentions("line", keyword).alias("mentions"),
    )
    return (
        line_stats.distinct()
        .groupBy(*LABEL_COLUMNS, "period_start")
        .agg(
            count("*").alias("line_count"),
            F.sum("bytes").alias("byte_count"),
            count_if("mentions").alias("error_lines"),
        )
    )


def tail_logs(lines: DataFrame, num_lines: int) -> DataFrame:
    """Return the latest `num_lines` lines per job and host by event time, numbered oldest first."""
    latest_lines = recent(
        lines.drop("path"), LABEL_COLUMNS, ["ts", "line_id"], num_lines
    )
    return latest_lines.select("line_id", *LABEL_COLUMNS, "position", "ts", "line")


def search_logs(lines: DataFrame, path_pattern: str, text_pattern: str) -> DataFrame:
    """Return deduplicated lines whose path matches the glob and whose text contains a regex match."""
    return (
        lines.where(matches_wildcard(col("path"), path_pattern, within_folder=True))
        .where(col("line").rlike(text_pattern))
        .select("line_id", "ts", "host", "path", "line")
        .distinct()
    )
