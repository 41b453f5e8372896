"""Result tables partitioned by day, so that an update overwrites only the affected partitions, not the full history."""

from collections.abc import Callable, Collection, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    split,
    when,
)

from opsloom.functions.clock import DAY, add_duration, to_utc_date
from opsloom.sources.files import Folder
from opsloom.sources.tables import Table


class DailyPartitionedTable(Table):
    """A table partitioned by the UTC day of its `ts` column. Days are formatted as `yyyy-MM-dd`.

    Each partition has a note: writer-defined metadata, such as a digest of the input it was computed from.
    """

    def __init__(self, spark: SparkSession, path: str, ts: str = "ts"):
        super().__init__(spark, path)
        self._ts = ts

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the partitions for `days` without opening any others."""
        manifest = self._manifest()
        return self._read(
            manifest,
            [part for part in manifest.parts if _parse_partition_day(part) in days],
        )

    def outdated(self, notes: Mapping[str, str]) -> dict[str, str]:
        """Return the entries of `notes` that differ from the stored note for the same day."""
        stored_notes = self.notes()
        return {
            day: note for day, note in notes.items() if stored_notes.get(day) != note
        }

    def replace_days(
        self, df: DataFrame, notes: Mapping[str, str], compression: str | None = None
    ) -> None:
        """Overwrite the partitions for the days in `notes` with `df`. Every row must belong to one of those days."""
        if not notes:
            return
        # Rebalancing keeps the file count per day low while still splitting a skewed day across many tasks.
        writer = (
            df.withColumn("day", format_utc_day(self._ts))
            .hint("rebalance", "day")
            .write.partitionBy("day")
        )
        new_part = self._new_part(
            lambda path: writer.parquet(path, compression=compression)
        )
        partition_dirs = [
            name
            for name in Folder(self.spark, f"{self._folder.path}/{new_part}").names()
            if "=" in name
        ]
        manifest = self._manifest()
        retained_parts = [
            part for part in manifest.parts if _parse_partition_day(part) not in notes
        ]
        manifest.parts = dict.fromkeys(
            sorted(
                [*retained_parts, *(f"{new_part}/{name}" for name in partition_dirs)],
                key=_parse_partition_day,
            ),
            0,
        )
        manifest.notes |= notes
        self._publish(manifest)

    def keep_days(self, days: Collection[str]) -> None:
        """Drop all partitions except those for `days` from the manifest."""
        manifest = self._manifest()
        if any(day not in days for day in manifest.notes):
            manifest.parts = {
                part: 0 for part in manifest.parts if _parse_partition_day(part) in days
            }
            manifest.notes = {
                day: note for day, note in manifest.notes.items() if day in days
            }
            self._publish(manifest)


def format_utc_day(ts: Column | str = "ts") -> Column:
    """Format the UTC date of a timestamp as `yyyy-MM-dd`."""
    return to_utc_date(ts).cast("string")


def collect_distinct_days(
    df: DataFrame,
    where: str = "true",
    during: Callable[[DataFrame], None] | None = None,
) -> list[str]:
    """Collect the distinct UTC days of `ts` for the rows matching `where`. The result is bounded by the date range.

    `during` is an action that must consume every row of its input. If it is given, the days are collected as
    observed metrics of that action, which saves a scan.
    """
    if during is None:
        return [
            day
            for (day,) in df.where(where).select(format_utc_day()).distinct().collect()
        ]
    # Formatting every row's date would cost as much as the saved scan, so aggregate the dates first and then cast.
    days = (
        collect_set(when(expr(where), to_utc_date("ts")))
        .cast("array<string>")
        .alias("days")
    )
    has_null_ts = bool_or(isnull("ts") & expr(where)).alias("undated")
    observation = Observation()
    during(df.observe(observation, days, has_null_ts))
    return (
        [*observation.get["days"], None]
        if observation.get["undated"]
        else observation.get["days"]
    )


def day_range_filter(days: Collection[str], after: timedelta = timedelta(0)) -> Column:
    """Build a filter for `ts` from the start of the first day until `after` past the end of the last.

    The predicate is pushed down to the scan.
    """
    if not days:
        return lit(False)
    day_starts = split(lit(",".join(f"{day} 00:00:00Z" for day in days)), ",").cast(
        "array<timestamp>"
    )
    return (col("ts") >= array_min(day_starts)) & (
        col("ts") < add_duration(array_max(day_starts), DAY + after)
    )


def digest(*columns: str, where: Column | None = None) -> Column:
    """Aggregate rows into an order-independent checksum string that changes when a row is added or modified."""
    row_hash = F.hash(*columns) if where is None else when(where, F.hash(*columns))
    return concat_ws(":", count(row_hash), F.sum(row_hash.cast("decimal(10,0)")))


def _parse_partition_day(part: str) -> str:
    return part.rpartition("=")[2]
