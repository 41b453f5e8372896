"""Time-based rollups of metric series."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    expr,
    lit,
    max_by,
    nullif,
    percentile_approx,
)

from opsloom.functions.clock import to_microseconds, period_start, to_utc_date
from opsloom.operators.joins import broadcast_if_small, join_null_safe
from opsloom.plans.metrics.series import IS_FINITE, SERIES_KEY, points, readings
from opsloom.sources.daily import (
    DailyPartitionedTable,
    format_utc_day,
    digest,
    day_range_filter,
)

ROLLUP_KEY = (*SERIES_KEY, "period_start")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rollup_metrics(samples: DataFrame, every: timedelta) -> DataFrame:
    """Compute the point count and the min, mean, max and last value per series and period."""
    return _aggregate_by_period(points(readings(samples)), every)


def select_window_readings(samples: DataFrame) -> DataFrame:
    """Select each reading's series key, timestamp and value, which form its streaming deduplication key."""
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
    return readings(samples).selectExpr(*SERIES_KEY, "ts", "value + 0 AS value")


def window_aggregates() -> list[Column]:
    """Return the aggregate expressions for a window of readings. `last_value` breaks timestamp ties by max value."""
    return [
        count("*").alias("readings"),
        *_spread(),
        expr("max(struct(ts, value)).value AS last_value"),
    ]


def estimate_daily_quantiles(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Estimate p50, p95 and p99 per metric and day over all finite samples."""
    return (
        samples.where(col("metric").isin(*metrics))
        .where(IS_FINITE)
        .groupBy("metric", to_utc_date("ts").alias("day"))
        .agg(
            count("*").alias("samples"),
            percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "metric",
            "day",
            "samples",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )


class IncrementalRollup:
    """A rollup built from on-time samples and updated incrementally with late-arriving data.

    A sample is late if it was received more than `grace` after its event time. A row's `merge_action` is
    `kept` if none of its samples were late, `inserted` if all were, and `updated` otherwise.

    Each daily partition's metadata holds one digest of its on-time samples and one of the late samples
    merged into it. `build` and `merge_late` rewrite only the partitions whose digest has changed.
    """

    def __init__(
        self, spark: SparkSession, path: str, every: timedelta, grace: timedelta
    ):
        self.table = DailyPartitionedTable(spark, path, ts="period_start")
        self._every = every
        self._is_late = expr(
            f"unix_micros(received_at) - unix_micros(ts) > {to_microseconds(grace)}"
        )

    def read(self) -> DataFrame:
        """Return the stored rollup, with one row per series and period."""
        return self.table.read()

    def build(self, samples: DataFrame) -> None:
        """Roll up the on-time samples, rewriting only the partitions where they have changed."""
        on_time_samples = samples.where(~self._is_late)
        self.table.create(self._rows(readings(on_time_samples)).schema)
        digests = self._digests(samples)
        stored_digests = self.table.notes()
        stale_days = {
            day: on_time_digest
            for day, (on_time_digest, _) in digests.items()
            if not stored_digests.get(day, "").startswith(on_time_digest)
        }
        self.table.replace_days(
            self._rows(self._of_days(on_time_samples, stale_days)), stale_days
        )
        self.table.keep_days(digests)

    def merge_late(self, samples: DataFrame) -> None:
        """Upsert the periods affected by late samples, in partitions with new late data. Call after `build`.

        A late sample may duplicate or supersede an already aggregated point, which cannot be detected
        from a stored mean. Affected periods are therefore recomputed from all their samples, which makes
        the merge idempotent.
        """
        stale_days = self.table.outdated(
            {
                day: on_time_digest + late_digest
                for day, (on_time_digest, late_digest) in self._digests(samples).items()
            }
        )
        if not stale_days:
            return
        period_readings = self._of_days(samples, stale_days)
        affected_keys = broadcast_if_small(
            period_readings.where(self._is_late).select(*ROLLUP_KEY).distinct()
        )
        unchanged_rows = join_null_safe(
            self.table.read_days(stale_days), affected_keys, ROLLUP_KEY, "left_anti"
        )
        self.table.replace_days(
            unchanged_rows.unionByName(
                self._rows(
                    join_null_safe(
                        period_readings, affected_keys, ROLLUP_KEY, "left_semi"
                    )
                )
            ),
            stale_days,
        )

    def _digests(self, samples: DataFrame) -> dict[str, tuple[str, str]]:
        """Map each day to its on-time and late sample digests. The late digest is empty if no samples were late."""
        on_time_agg, late_agg = (
            digest("ts", "value", "received_at", where=condition)
            for condition in (~self._is_late, self._is_late)
        )
        daily_digests = samples.groupBy(
            format_utc_day(period_start("ts", self._every))
        ).agg(on_time_agg, nullif(late_agg, lit("0")))
        return {
            day: (
                f"{to_microseconds(self._every)} {on_time_digest};",
                late_digest or "",
            )
            for day, on_time_digest, late_digest in daily_digests.collect()
        }

    def _of_days(self, samples: DataFrame, days: Collection[str]) -> DataFrame:
        """Return the readings whose period starts on one of `days`."""
        candidate_readings = readings(
            samples.where(day_range_filter(days, self._every))
        )
        period_readings = candidate_readings.withColumn(
            "period_start", period_start("ts", self._every)
        )
        return period_readings.where(format_utc_day("period_start").isin(list(days)))

    def _rows(self, period_readings: DataFrame) -> DataFrame:
        flagged_points = period_readings.groupBy(*SERIES_KEY, "ts").agg(
            F.max("value").alias("value"),
            bool_or(self._is_late).alias("any_late"),
            bool_and(self._is_late).alias("all_late"),
        )
        action_sql = "CASE WHEN bool_and(all_late) THEN 'inserted' WHEN bool_or(any_late) THEN 'updated' ELSE 'kept' END"
        return _aggregate_by_period(
            flagged_points, self._every, expr(action_sql).alias("merge_action")
        )


def _spread() -> list[Column]:
    return [
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    ]


def _aggregate_by_period(
    series_points: DataFrame, every: timedelta, *extra_aggs: Column
) -> DataFrame:
    return series_points.groupBy(
        *SERIES_KEY, period_start("ts", every).alias("period_start")
    ).agg(
        count("*").alias("points"),
        *_spread(),
        max_by("value", "ts").alias("last_value"),
        *extra_aggs,
    )
