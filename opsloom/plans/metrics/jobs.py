"""Jobs that process the metric_samples table. Null, NaN and infinite values are excluded from all results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from opsloom.functions.clock import HOUR, MINUTE
from opsloom.plans.metrics import dashboards, rollups, series
from opsloom.plans.metrics.store import MetricStore
from opsloom.session import new_scratch_dir
from opsloom.sources.inputs import read_table_stream, read_table
from opsloom.streaming.rollup import stream_rollup
from opsloom.streaming.runner import await_termination, start_stream


def metric_store_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Merge streaming samples into a store with one point per series and timestamp.

    Writes `points` and `quarantine`. Returns the time range and latest value of each series.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    store = MetricStore(spark, output_dir)
    samples = read_table_stream(spark, data_dir, "metric_samples")
    await_termination(start_stream(samples, store.ingest, output_dir, follow=follow))
    return store.summary()


def metric_rollup(
    spark: SparkSession, data_dir: str, *, every: timedelta = 5 * MINUTE
) -> DataFrame:
    """Downsample every series to its min, mean, max and last value per period."""
    return rollups.rollup_metrics(_read_samples(spark, data_dir), every)


def metric_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    length: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain sliding-window statistics for every series as samples arrive. Writes and returns `windows`.

    Redelivered samples are deduplicated; distinct values at the same timestamp are counted separately.
    """
    return stream_rollup(
        rollups.select_window_readings(
            read_table_stream(spark, data_dir, "metric_samples")
        ),
        series.SERIES_KEY,
        rollups.window_aggregates(),
        output_dir or new_scratch_dir(spark),
        length=length,
        slide=slide,
        lateness=lateness,
        follow=follow,
    ).drop("window_end")


def metric_rollup_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: timedelta = HOUR,
    grace: timedelta = MINUTE,
) -> DataFrame:
    """Roll up the samples received within `grace`, then upsert the periods affected by late samples.

    Writes and returns `rollup`, which matches a full rollup of all samples. Subsequent runs rewrite only
    the daily partitions that have new samples.
    """
    samples = _read_samples(spark, data_dir)
    rollup = rollups.IncrementalRollup(
        spark, f"{output_dir or new_scratch_dir(spark)}/rollup", every, grace
    )
    rollup.build(samples)
    rollup.merge_late(samples)
    return rollup.read()


def metric_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("node_load1", "nginx_connections_active"),
) -> DataFrame:
    """Estimate the daily fleet-wide p50, p95 and p99 of the given metrics, for capacity planning."""
    return rollups.estimate_daily_quantiles(_read_samples(spark, data_dir), metrics)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to per-second rates, treating any decrease as a counter reset."""
    return series.compute_counter_rates(_read_samples(spark, data_dir))


def node_dashboard(
    spark: SparkSession, data_dir: str, *, every: timedelta = HOUR
) -> DataFrame:
    """Compute the host dashboard: CPU, memory, disk and network usage per instance and period."""
    return dashboards.build_node_panels(_read_samples(spark, data_dir), every)


def nginx_dashboard(
    spark: SparkSession, data_dir: str, *, every: timedelta = HOUR
) -> DataFrame:
    """Compute the web server dashboard: requests, request rate and connections per instance and period."""
    return dashboards.build_nginx_panels(_read_samples(spark, data_dir), every)


def scrape_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current up/down status and scrape success rate of each target."""
    return dashboards.get_target_status(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
