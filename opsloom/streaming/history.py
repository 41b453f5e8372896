"""Persistent event history for streams that accept arbitrarily late events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from opsloom.functions.clock import to_utc_date
from opsloom.operators.joins import join_null_safe
from opsloom.session import checkpoint
from opsloom.sources.daily import collect_distinct_days
from opsloom.sources.tables import MicroBatch, Table


class EventHistory:
    """Deduplicated events, partitioned by the `day` of `ts`. Unlike a state store, it scales without a watermark."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = Table(spark, path, partition_by=["day"])
        self._table.create(StructType(list(schema)).add("day", DateType()))

    def is_empty(self) -> bool:
        """Return whether nothing has been appended yet."""
        return not self._table.folders()

    def read(self, day_filter: Column | None = None) -> DataFrame:
        """Return the stored events, optionally pruning partitions with a predicate on `day`."""
        df = self._table.read()
        return (df if day_filter is None else df.where(day_filter)).drop("day")

    def unseen(self, events: DataFrame) -> DataFrame:
        """Deduplicate `events` on all columns and drop those already stored. Evaluated eagerly."""
        events = checkpoint(events.distinct())
        if self.is_empty():
            return events
        stored_events = self.read(
            col("day").cast("string").isin(collect_distinct_days(events))
        )
        # Semi-join first so a small batch can be checked against large daily partitions without shuffling them.
        duplicates = join_null_safe(stored_events, events, events.columns, "left_semi")
        return checkpoint(
            join_null_safe(events, duplicates, events.columns, "left_anti")
        )

    def add(self, new_events: DataFrame, batch: MicroBatch) -> None:
        """Append new events. Call this last, so that a partially processed batch still sees them as new on replay."""
        self._table.append(new_events.withColumn("day", to_utc_date("ts")), batch)
