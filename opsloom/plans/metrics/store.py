"""Time-series storage for metric samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from opsloom.functions.tags import sorted_entries
from opsloom.operators.rows import split_by
from opsloom.plans.metrics.series import IS_FINITE, SERIES_KEY, points, readings
from opsloom.sources.daily import DailyPartitionedTable, collect_distinct_days
from opsloom.sources.inputs import SCHEMAS
from opsloom.sources.tables import MicroBatch, Table


class MetricStore:
    """Store of the maximum value received per series and timestamp, with a quarantine table for invalid samples.

    `series` lists the series key columns. It can use either `label_text` or `labels`, which is stored as sorted entries.
    """

    def __init__(
        self, spark: SparkSession, path: str, series: Sequence[str] = SERIES_KEY
    ):
        self._series = series
        self.quarantine = Table(spark, f"{path}/quarantine")
        self.quarantine.create(SCHEMAS["metric_samples"])
        self.points = DailyPartitionedTable(spark, f"{path}/points")
        self.points.create(self._as_points(self.quarantine.read()).schema)

    def ingest(self, samples: DataFrame, batch: MicroBatch | None = None) -> None:
        """Merge finite samples into their daily partitions, regardless of lateness, and quarantine the rest."""

        def quarantine_invalid(df: DataFrame) -> None:
            _, invalid_samples = split_by(df, expr(IS_FINITE))
            self.quarantine.append(invalid_samples, batch)

        # The quarantine write skips an already committed batch, so a replay needs a separate scan to collect its days.
        is_replay = batch and self.quarantine.holds(batch)
        self._merge(
            samples,
            collect_distinct_days(
                samples, IS_FINITE, during=None if is_replay else quarantine_invalid
            ),
        )

    def summary(self) -> DataFrame:
        """Return the point count, time range and latest value of each series."""
        return (
            self.points.read()
            .groupBy(*self._series)
            .agg(
                count("*").alias("points"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                max_by("value", "ts").alias("last_value"),
            )
        )

    def _merge(self, samples: DataFrame, days: Sequence[str]) -> None:
        # Taking the maximum is idempotent, so replayed batches need no special handling.
        merged_points = points(
            self.points.read_days(days).unionByName(self._as_points(samples)),
            self._series,
        )
        self.points.replace_days(merged_points, dict.fromkeys(days, ""))

    def _as_points(self, samples: DataFrame) -> DataFrame:
        return (
            readings(samples)
            .withColumn("labels", sorted_entries("labels"))
            .select(*self._series, "ts", "value")
        )
