"""Log retention and rotation. The source is never modified; retained rows are written to a separate table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, row_number

from opsloom.functions.clock import to_utc_date
from opsloom.operators.rows import split_by_retention, is_expired
from opsloom.plans.logs.panels import LABEL_COLUMNS
from opsloom.session import checkpoint
from opsloom.sources.daily import (
    DailyPartitionedTable,
    format_utc_day,
    digest,
    day_range_filter,
)
from opsloom.sources.tables import Table

# Compression codec for each rotation state of a retained partition.
CODECS = {"plain": "uncompressed", "compressed": "zstd"}


def apply_retention(
    lines: DataFrame, table: Table, now: datetime, retention_days: int
) -> DataFrame:
    """Write rows at most `retention_days` whole days old, and count retained and expired rows per job and host."""
    retained_lines, _ = split_by_retention(lines, "ts", now, retention_days)
    table.replace(retained_lines)
    return (
        lines.withColumn("expired", is_expired("ts", now, retention_days))
        .groupBy(LABEL_COLUMNS)
        .agg(
            expr("count_if(NOT expired) AS kept_rows"),
            expr("count_if(expired) AS expired_rows"),
            expr("min(if(expired, NULL, ts)) AS oldest_kept"),
        )
    )


def rotate_daily(
    lines: DataFrame,
    table: DailyPartitionedTable,
    max_rotations: int,
    uncompressed_days: int,
) -> DataFrame:
    """Write the latest non-empty day and `max_rotations` older days, compressing all but the latest `uncompressed_days`.

    Each day is one partition, which is rewritten only when its lines or its state have changed.
    Returns every day with its `rotation`, `line_count` and `state`.
    """
    # An unpartitioned window is safe here because its input has only one row per day.
    rotation = row_number().over(Window.orderBy(desc("day"))) - 1
    state = f"CASE WHEN rotation > {max_rotations:d} THEN 'removed' WHEN rotation < {uncompressed_days:d} THEN 'plain' ELSE 'compressed' END"
    daily_summary = checkpoint(
        lines.select(to_utc_date("ts").alias("day"), "line_id")
        .distinct()
        .groupBy("day")
        .agg(count("*").alias("line_count"), digest("line_id").alias("digest"))
        .select("day", rotation.alias("rotation"), "line_count", "digest")
        .withColumn("state", expr(state))
    )
    retained_days = (
        daily_summary.where("state != 'removed'")
        .selectExpr("string(day)", "state", "digest")
        .collect()
    )

    table.create(lines.schema)
    for state, codec in CODECS.items():
        stale_days = table.outdated(
            {
                row.day: f"{state} {row.digest}"
                for row in retained_days
                if row.state == state
            }
        )
        table.replace_days(
            lines.where(
                day_range_filter(stale_days) & format_utc_day().isin(list(stale_days))
            ).distinct(),
            stale_days,
            codec,
        )
    table.keep_days([row.day for row in retained_days])
    return daily_summary.drop("digest")
