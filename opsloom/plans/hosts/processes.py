"""Top processes by resource usage, per host and across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, desc

from opsloom.operators.ranking import top_k
from opsloom.plans.hosts.snapshots import get_latest_snapshots


def get_top_commands(snapshots: DataFrame, top_n: int) -> DataFrame:
    """Return each host's top commands by peak CPU usage, with the number of snapshots they appear in."""
    cpu_peaks = (
        snapshots.selectExpr("host", "snapshot_id", "inline(processes)")
        .where("command IS NOT NULL AND cpu_pct IS NOT NULL AND NOT isnan(cpu_pct)")
        .groupBy("host", "command")
        .agg(
            F.max("cpu_pct").alias("peak_cpu_pct"),
            count_distinct("snapshot_id").alias("snapshots"),
        )
    )
    top_commands = top_k(cpu_peaks, ["host"], [desc("peak_cpu_pct"), "command"], top_n)
    return top_commands.select(
        "host", "position", "command", "peak_cpu_pct", "snapshots"
    )


def get_fleet_top_processes(snapshots: DataFrame, top_n: int) -> DataFrame:
    """Return the top processes by CPU and by memory usage across the latest snapshots of all hosts."""
    process_metrics = (
        get_latest_snapshots(snapshots)
        .selectExpr("host", "inline(processes)")
        .selectExpr(
            "host",
            "pid",
            "command",
            "stack(2, 'cpu', cpu_pct, 'memory', mem_pct) AS (measure, pct)",
        )
        .where("pid IS NOT NULL AND pct IS NOT NULL AND NOT isnan(pct)")
    )
    top_processes = top_k(
        process_metrics,
        ["measure"],
        [desc("pct"), "host", "pid", asc_nulls_last("command")],
        top_n,
    )
    return top_processes.select("measure", "position", "host", "pid", "command", "pct")
