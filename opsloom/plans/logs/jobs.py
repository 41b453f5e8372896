"""Jobs that process the log_lines table. Redelivered rows are deduplicated unless a job states otherwise."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from opsloom.functions.clock import HOUR, MINUTE
from opsloom.functions.text import mentions
from opsloom.plans import defaults
from opsloom.plans.logs import backups, layouts, panels, retention
from opsloom.plans.web.access import ACCESS_LOG_PATH
from opsloom.session import new_scratch_dir
from opsloom.sources.daily import DailyPartitionedTable
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.sources.tables import ValidatedTable, Table
from opsloom.streaming.rollup import stream_rollup


def log_volume(
    spark: SparkSession, data_dir: str, *, every: timedelta = HOUR, word: str = "error"
) -> DataFrame:
    """Count lines, bytes and error lines per job, host and period."""
    return panels.aggregate_log_volume(_read_log_lines(spark, data_dir), every, word)


def log_error_volume_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    word: str = "error",
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a sliding-window count of error lines per job and host. Writes and returns `windows`."""
    errors = read_table_stream(spark, data_dir, "log_lines").where(
        mentions("line", word)
    )
    return stream_rollup(
        errors.select("line_id", "ts", *panels.LABEL_COLUMNS),
        panels.LABEL_COLUMNS,
        [count("*").alias("error_lines")],
        output_dir or new_scratch_dir(spark),
        length=length,
        slide=slide,
        lateness=lateness,
        follow=follow,
    )


def log_tail(spark: SparkSession, data_dir: str, *, last: int = 20) -> DataFrame:
    """Return the latest lines for each job and host, numbered in time order."""
    return panels.tail_logs(_read_log_lines(spark, data_dir), last)


def log_search(
    spark: SparkSession,
    data_dir: str,
    *,
    path_pattern: str = "/var/log/nginx/*.log",
    text_pattern: str = "upstream [^ ]+ (timed out|Connection refused)",
) -> DataFrame:
    """Search all logs using a glob on the file path and a regular expression on the line text."""
    return panels.search_logs(
        _read_log_lines(spark, data_dir), path_pattern, text_pattern
    )


def log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = defaults.NOW,
    days: int = 7,
) -> DataFrame:
    """Expire rows more than `days` whole days old, and report retained and expired row counts.

    Writes the retained rows to `kept` unchanged, including redelivered duplicates.
    """
    table = Table(spark, f"{output_dir or new_scratch_dir(spark)}/kept")
    return retention.apply_retention(_read_log_lines(spark, data_dir), table, now, days)


def log_rotation_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    path: str = ACCESS_LOG_PATH,
    keep: int = 14,
    plain: int = 2,
) -> DataFrame:
    """Rotate a log daily: retain the latest day and `keep` older days, and compress all but the latest `plain`.

    Writes `rotated` and returns each day's rotation state. A missing or empty log is not an error.
    """
    lines = read_table(spark, data_dir, "log_lines", missing_ok=True).where(
        col("path") == path
    )
    table = DailyPartitionedTable(
        spark, f"{output_dir or new_scratch_dir(spark)}/rotated"
    )
    return retention.rotate_daily(lines, table, keep, plain)


def probe_log_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the website monitor's text log into typed rows.

    Writes `probe_log`. Malformed rows are quarantined with their raw line.
    """
    lines = (
        _read_log_lines(spark, data_dir)
        .where("job = 'monitor'")
        .select("line_id", "host", "line")
        .distinct()
    )
    table = ValidatedTable(spark, f"{output_dir or new_scratch_dir(spark)}/probe_log")
    return table.replace(layouts.parse_probe_lines(lines), col("well_formed")).drop(
        "raw_line"
    )


def backup_log_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the backup logs into typed events: started, created, deleted, completed, error or other.

    Writes `backup_log`. Malformed rows are quarantined with their raw line.
    """
    lines = _read_log_lines(spark, data_dir).where("job = 'backup'").distinct()
    table = ValidatedTable(spark, f"{output_dir or new_scratch_dir(spark)}/backup_log")
    return table.replace(backups.parse_backup_lines(lines), col("well_formed")).drop(
        "raw_line"
    )


def backup_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every backup run and its outcome from the backup logs of all hosts."""
    return backups.build_run_history(
        _read_log_lines(spark, data_dir).where("job = 'backup'")
    )


def backup_archive_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = defaults.NIGHTLY_BACKUP_TIME,
    days: int = 7,
) -> DataFrame:
    """Evaluate the retention policy for every logged archive, showing which hosts would have no archives left."""
    return backups.flag_expired_archives(
        _read_log_lines(spark, data_dir).where("job = 'backup'"), now, days
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
