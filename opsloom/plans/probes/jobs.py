"""Jobs for the probes table. Redelivered probes are deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from opsloom.functions.clock import HOUR
from opsloom.functions.text import replace_line_breaks
from opsloom.plans.probes import health, status
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.sources.tables import Table
from opsloom.streaming.in_order import stream_alerts
from opsloom.streaming.rollup import stream_rollup


def website_monitor_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each probe as UP, WARN or DOWN, and write one line per probe to the text log `monitor_log`."""
    log_lines = checkpoint(status.format_monitor_lines(_read_probes(spark, data_dir)))
    log_table = Table(
        spark, f"{output_dir or new_scratch_dir(spark)}/monitor_log", file_format="text"
    )
    log_table.replace(log_lines.select(replace_line_breaks("line").alias("value")))
    return log_lines


def probe_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's daily availability and its last status of the day."""
    return status.compute_daily_availability(_read_probes(spark, data_dir))


def probe_availability_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each site's hourly availability as probes arrive. Writes and returns `windows`."""
    return stream_rollup(
        status.select_checks(read_table_stream(spark, data_dir, "probes")),
        health.SITE_KEY,
        status.availability_aggregates(),
        output_dir or new_scratch_dir(spark),
        length=HOUR,
        lateness=lateness,
        follow=follow,
    ).drop("window_end")


def probe_failure_streaks(
    spark: SparkSession, data_dir: str, *, retries: int = 5
) -> DataFrame:
    """Count each site's consecutive failed checks, and mark it unhealthy once the count reaches `retries`."""
    return health.compute_failure_streaks(
        status.select_checks(_read_probes(spark, data_dir)), retries
    )


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed checks into outages with a start time, recovery time and duration."""
    return health.find_outages(status.select_checks(_read_probes(spark, data_dir)))


def health_changes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    retries: int = 3,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream the checks and emit only the transitions between healthy and unhealthy.

    Writes and returns `alerts`. Without `lateness`, late checks are always accepted and may revise earlier
    transitions. With it, a check is buffered until it is that far behind the newest, and transitions are final.
    """
    checks = status.select_checks(read_table_stream(spark, data_dir, "probes"))
    rule = health.build_health_rule(retries)
    return stream_alerts(
        checks,
        rule,
        output_dir or new_scratch_dir(spark),
        lateness=lateness,
        follow=follow,
    )


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probes")
