"""Recurring backup of the school tables, logged in the format that the backup reports parse."""

from datetime import datetime

from pyspark.sql import SparkSession

from opsloom.plans.logs.backups import COMPLETED_MESSAGE
from opsloom.plans.school.tables import read_tables_with_all_columns
from opsloom.sources.snapshots import Snapshots
from opsloom.sources.textlog import TextLog

# Log message templates for a backup run.
STARTED_MESSAGE = "Start of backup: {label}"
CREATED_MESSAGE = "SUCCESS: Created {name} (size: {size})"
EXPIRED = "Old backups deleted: {count}"
MISSING_SOURCE_MESSAGE = "ERROR: Directory {label} does not exists!"
FAILED_MESSAGE = "ERROR: Failed to create backup!"


def run_backup(
    spark: SparkSession,
    source_dir: str,
    label: str,
    snapshots: Snapshots,
    log: TextLog,
    now: datetime,
    keep_days: int = 7,
) -> str:
    """Create the snapshot for `now`, expire snapshots older than `keep_days` full days, and return the new snapshot's name.

    If the backup fails, the error is logged and re-raised, and no snapshots are expired.
    """
    try:
        tables = read_tables_with_all_columns(spark, source_dir)
        log.write(now, STARTED_MESSAGE.format(label=label))
        snapshot_name = snapshots.take(tables, now)
    except Exception as error:
        log.write(
            now,
            (
                MISSING_SOURCE_MESSAGE.format(label=label)
                if isinstance(error, FileNotFoundError)
                else FAILED_MESSAGE
            ),
        )
        raise
    log.write(
        now,
        CREATED_MESSAGE.format(
            name=snapshot_name, size=size_text(snapshots.size(snapshot_name))
        ),
    )
    if expired := snapshots.expire(now, keep_days):
        log.write(now, EXPIRED.format(count=len(expired)))
    log.write(now, COMPLETED_MESSAGE)
    return snapshot_name


def size_text(num_bytes: int) -> str:
    """Format a byte count in human-readable binary units, such as 4.0K or 12M."""
    exponent = max(1, (num_bytes.bit_length() - 1) // 10)
    scaled_size = num_bytes / 1024**exponent
    return f"{scaled_size:.{1 if scaled_size < 10 else 0}f}{'KMGTPE'[exponent - 1]}"
