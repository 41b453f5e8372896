"""Jobs for the host_snapshots table. Redelivered snapshots are counted once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsloom.plans import defaults
from opsloom.plans.hosts import disks, processes
from opsloom.plans.hosts.snapshots import build_resource_report
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table
from opsloom.sources.tables import Table


def host_resource_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Summarize each snapshot's load, memory usage, device-backed disks and top processes by CPU and memory.

    Also writes each summary as human-readable text to `reports`.
    """
    reports = checkpoint(build_resource_report(_read_snapshots(spark, data_dir), top))
    report_table = Table(
        spark, f"{output_dir or new_scratch_dir(spark)}/reports", file_format="text"
    )
    report_table.replace(reports.selectExpr("report AS value"))
    return reports.drop("report")


def host_device_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of each device-backed disk in each host's latest snapshot."""
    return disks.get_current_disk_usage(_read_snapshots(spark, data_dir))


def disk_fill_forecast(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.NOW
) -> DataFrame:
    """Fit each disk's growth rate and forecast the number of days from `now` until it is full."""
    return disks.forecast_disk_full(_read_snapshots(spark, data_dir), now)


def host_top_commands(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Find each host's top commands by peak CPU usage across all snapshots."""
    return processes.get_top_commands(_read_snapshots(spark, data_dir), top)


def fleet_top_processes(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Find the top processes across the fleet by current CPU and memory usage."""
    return processes.get_fleet_top_processes(_read_snapshots(spark, data_dir), top)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_snapshots")
