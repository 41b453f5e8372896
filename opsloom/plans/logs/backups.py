"""Derive run history and archive expiry from each host's backup log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, regexp_extract, when

from opsloom.functions.clock import age_in_days
from opsloom.functions.text import matches_wildcard
from opsloom.operators.joins import with_group_aggregates
from opsloom.operators.ordered import Ordering
from opsloom.operators.rows import compute_once, is_expired
from opsloom.plans.logs.layouts import parse_timestamped_messages

# Patterns for the backup script's log messages and archive file names.
RUN_START_PATTERN = r"\A(?:Start of backup:|ERROR: Directory)"
CREATED_PATTERN = r"\ASUCCESS: Created ([^ ]+) \(size: ([^ ]+)\)\z"
DELETED = r"\AOld backups deleted: ([0-9]{1,9})\z"
COMPLETED_MESSAGE = "Backup completed successfully"
ERROR_PREFIX = "ERROR:"
ARCHIVE_GLOB = "backup_*.tar.gz"


def parse_backup_lines(lines: DataFrame) -> DataFrame:
    """Parse backup log lines into typed rows. Malformed rows have null parsed fields and retain `raw_line`."""
    message = col("message")
    event = (
        when(message.startswith(ERROR_PREFIX), "error")
        .when(message.rlike(RUN_START_PATTERN), "started")
        .when(message.rlike(CREATED_PATTERN), "created")
        .when(message.rlike(DELETED), "deleted")
        .when(message == COMPLETED_MESSAGE, "completed")
        .when(message.isNotNull(), "other")
    )

    def extract_field(event_type: str, pattern: str, group: int) -> Column:
        return when(col("event") == event_type, regexp_extract(message, pattern, group))

    return compute_once(parse_timestamped_messages(lines), event=event).select(
        "line_id",
        "host",
        "ts",
        isnotnull("logged_at").alias("well_formed"),
        "logged_at",
        "event",
        "message",
        extract_field("created", CREATED_PATTERN, 1).alias("archive"),
        extract_field("created", CREATED_PATTERN, 2).alias("size_text"),
        extract_field("deleted", DELETED, 1).cast("bigint").alias("deleted_archives"),
        expr("if(logged_at IS NULL, line, NULL) AS raw_line"),
    )


def build_run_history(lines: DataFrame) -> DataFrame:
    """Sessionize events into one row per backup run, with its outcome: failed, completed or interrupted.

    A run includes all events until the next run starts on the same host.
    """
    events = (
        parse_backup_lines(lines)
        .where("well_formed")
        .withColumn("begins_run", col("message").rlike(RUN_START_PATTERN))
        .drop("logged_at", "message", "raw_line")
        .distinct()
    )
    ordering = Ordering.fit(lines, ["host"], ["ts", "line_id"])
    return (
        ordering.running(
            events, "run", "max", expr("if(begins_run, struct(ts, line_id), NULL)")
        )
        .where("run IS NOT NULL")
        .groupBy("host", "run")
        .agg(
            expr("max(ts) AS ended_at"),
            expr("bool_or(event = 'error') AS failed"),
            expr("bool_or(event = 'completed') AS completed"),
            expr(
                "min(if(event = 'created', struct(ts, line_id, archive, size_text), NULL)) AS created"
            ),
            expr("sum(deleted_archives) AS deleted"),
        )
        .selectExpr(
            "run.line_id AS first_line_id",
            "host",
            "run.ts AS started_at",
            "ended_at",
            "CASE WHEN failed THEN 'failed' WHEN completed THEN 'completed' ELSE 'interrupted' END AS outcome",
            "created.archive",
            "created.size_text",
            "coalesce(deleted, 0) AS deleted_archives",
        )
    )


def flag_expired_archives(
    lines: DataFrame, now: datetime, retention_days: int
) -> DataFrame:
    """Return each logged archive with its age, an `expired` flag and its host's count of unexpired archives."""
    archives = (
        parse_backup_lines(lines)
        .where(matches_wildcard(col("archive"), ARCHIVE_GLOB))
        .groupBy("host", "archive")
        .agg(F.max("ts").alias("created_at"))
        .withColumns(
            {
                "age_days": age_in_days("created_at", now),
                "expired": is_expired("created_at", now, retention_days),
            }
        )
    )
    return with_group_aggregates(
        archives, ["host"], expr("count_if(NOT expired) AS host_kept")
    )
