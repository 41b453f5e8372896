"""Disk usage and capacity forecasts for device-backed filesystems."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from opsloom.functions.clock import DAY, to_microseconds
from opsloom.plans.hosts.snapshots import DEVICE_PREFIX, get_latest_snapshots

# Disks growing below this rate get a null `days_to_full`.
MIN_GROWTH_KB_PER_DAY = 1


def get_current_disk_usage(snapshots: DataFrame) -> DataFrame:
    """Return each device-backed disk in each host's latest snapshot, with its `used_pct`."""
    disks = _explode_device_disks(get_latest_snapshots(snapshots))
    used_pct = expr("try_divide(100D * used_kb, size_kb) AS used_pct")
    return disks.select(
        "host", "position", "ts", "filesystem", "mount", "size_kb", "used_kb", used_pct
    )


def forecast_disk_full(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Forecast days until full by linear regression, for each mount with at least three distinct timestamps."""
    # Measure days relative to `now` so the intercept is the fitted usage at `now`.
    day_offset = (unix_micros("ts") - unix_micros(lit(now))) / to_microseconds(DAY)
    trends = (
        _explode_device_disks(snapshots)
        .where("mount IS NOT NULL AND used_kb IS NOT NULL AND size_kb > 0")
        .drop("filesystem")
        .distinct()
        .withColumn("day", day_offset)
        .groupBy("host", "mount")
        .agg(
            expr("count(*) AS readings"),
            expr("count(DISTINCT ts) AS times"),
            expr(
                "if(min(used_kb) = max(used_kb), 0, regr_slope(used_kb, day)) AS growth_kb_per_day"
            ),
            expr(
                "if(min(used_kb) = max(used_kb), max(used_kb), regr_intercept(used_kb, day)) AS fitted_used_kb"
            ),
            expr("max(struct(ts, size_kb)).size_kb AS size_kb"),
        )
        .where("times >= 3")
    )
    return trends.selectExpr(
        "* EXCEPT (times, size_kb)",
        f"""CASE WHEN growth_kb_per_day >= {MIN_GROWTH_KB_PER_DAY}
            THEN greatest((size_kb - fitted_used_kb) / growth_kb_per_day, 0) END AS days_to_full""",
    )


def _explode_device_disks(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.selectExpr(
            "snapshot_id", "host", "ts", "posexplode(disks) AS (place, disk)"
        )
        .selectExpr("snapshot_id", "host", "ts", "place + 1 AS position", "disk.*")
        .where(col("filesystem").startswith(DEVICE_PREFIX))
    )
