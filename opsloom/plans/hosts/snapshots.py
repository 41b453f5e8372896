"""Per-snapshot resource reports. Each report is computed from a single snapshot row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, transform

from opsloom.functions.clock import format_utc_timestamp
from opsloom.functions.text import render_template, replace_line_breaks
from opsloom.operators.ranking import latest_per_key
from opsloom.operators.rows import compute_once

# Filesystems without this prefix, such as tmpfs, are not device-backed.
DEVICE_PREFIX = "/dev/"

REPORT_TEMPLATE = """Host {host} at {time} UTC (snapshot {snapshot_id})
  Uptime: {uptime_s} s
  Load: {load_1}
  Memory: {mem_used_kb} of {mem_total_kb} kB used ({memory_pct}%)
  Disks:{disks}
  Top processes by CPU:{by_cpu}
  Top processes by memory:{by_memory}
"""
DISK_LINE_TEMPLATE = "\n    {filesystem} on {mount}: {used_kb} of {size_kb} kB used"
PROCESS_LINE_TEMPLATE = "\n    {pid}: {pct}% {command}"


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each host."""
    return latest_per_key(snapshots, ["host"], ["ts", "snapshot_id"])


def build_resource_report(snapshots: DataFrame, top_n: int) -> DataFrame:
    """Return one row per snapshot with memory usage, device-backed disks, top processes and a text `report`."""
    summary = compute_once(
        snapshots,
        memory_pct=_percent_to_one_decimal("mem_used_kb", "mem_total_kb"),
        devices=F.filter(
            "disks", lambda disk: disk.filesystem.startswith(DEVICE_PREFIX)
        ),
        by_cpu=_top_processes("cpu_pct", top_n),
        by_memory=_top_processes("mem_pct", top_n),
    )
    report_text = render_template(
        REPORT_TEMPLATE,
        time=format_utc_timestamp("ts"),
        disks=concat_ws("", transform("devices", _format_disk_line)),
        by_cpu=concat_ws("", transform("by_cpu", _format_process_line)),
        by_memory=concat_ws("", transform("by_memory", _format_process_line)),
    )
    # The large process arrays are truncated before the shuffle that deduplicates redelivered snapshots.
    return summary.dropDuplicates(["snapshot_id"]).select(
        "snapshot_id",
        "host",
        "ts",
        "uptime_s",
        "load_1",
        "memory_pct",
        expr("concat_ws(',', devices.mount) AS device_mounts"),
        expr("concat_ws(',', CAST(by_cpu.pid AS array<string>)) AS top_cpu_pids"),
        expr("concat_ws(',', CAST(by_memory.pid AS array<string>)) AS top_mem_pids"),
        report_text.alias("report"),
    )


def _percent_to_one_decimal(part: str, total: str) -> Column:
    """Compute a percentage, rounded half up with integer arithmetic because an inexact quotient could misround ties."""
    abs_part, abs_total = (
        f"abs(CAST({column} AS decimal(20)))" for column in (part, total)
    )
    dividend = f"(2000 * {abs_part} + {abs_total})"
    divisor = f"nullif(2 * {abs_total}, 0)"
    return expr(
        f"sign({part}) * sign({total}) * double(({dividend} - {dividend} % {divisor}) / {divisor} / 10) + 0"
    )


def _top_processes(metric: str, top_n: int) -> Column:
    return expr(f"""slice(
        sort_array(transform(
            filter(processes, p -> p.pid IS NOT NULL AND p.{metric} IS NOT NULL AND NOT isnan(p.{metric})),
            p -> named_struct('rank', -p.{metric}, 'pid', p.pid, 'pct', p.{metric}, 'command', p.command))),
        1, {top_n:d})""")


def _format_disk_line(disk: Column) -> Column:
    return render_template(
        DISK_LINE_TEMPLATE,
        **{name: disk[name] for name in ("filesystem", "mount", "used_kb", "size_kb")},
    )


def _format_process_line(process: Column) -> Column:
    return render_template(
        PROCESS_LINE_TEMPLATE,
        pid=process.pid,
        pct=process.pct,
        command=replace_line_breaks(process.command),
    )
