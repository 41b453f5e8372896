"""Aggregations for the host, web server and scrape target dashboards."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    map_from_entries,
    try_divide,
    when,
)

from opsloom.functions.clock import period_start
from opsloom.functions.tags import sorted_entries
from opsloom.operators.rows import split_by
from opsloom.plans.metrics.series import IS_FINITE, compute_counter_increases, points

NODE_JOB, NGINX_JOB = "node-exporter", "nginx"

_CPU_METRIC = "node_cpu_seconds_total"
_NETWORK_RECEIVE_METRIC = "node_network_receive_bytes_total"
_REQUESTS_METRIC = "nginx_http_requests_total"

# Maps each dashboard counter to the scrape job it must come from.
_JOB_BY_COUNTER = {
    _CPU_METRIC: NODE_JOB,
    _NETWORK_RECEIVE_METRIC: NODE_JOB,
    _REQUESTS_METRIC: NGINX_JOB,
}


def aggregate_panel_measures(
    samples: DataFrame,
    every: timedelta,
    jobs: Sequence[str] = (NODE_JOB, NGINX_JOB),
    *,
    unique: bool = False
) -> DataFrame:
    """Aggregate the base measures for the host and web server panels per job, instance and period.

    Set `unique` only if there is at most one sample per series and timestamp, as with `MetricStore` points.
    """
    connections = _when_metric_matches("value", "nginx_connections_active")
    return _group_points_by_period(samples, jobs, every, unique).agg(
        F.sum(_when_metric_matches("increase", _CPU_METRIC, mode="idle")).alias(
            "idle_seconds"
        ),
        F.sum(_when_metric_matches("increase", _CPU_METRIC)).alias("cpu_seconds"),
        avg(_when_metric_matches("value", "node_memory_MemAvailable_bytes")).alias(
            "memory_free"
        ),
        avg(_when_metric_matches("value", "node_memory_MemTotal_bytes")).alias(
            "memory_size"
        ),
        avg(
            _when_metric_matches("value", "node_filesystem_avail_bytes", mountpoint="/")
        ).alias("disk_free"),
        avg(
            _when_metric_matches("value", "node_filesystem_size_bytes", mountpoint="/")
        ).alias("disk_size"),
        F.sum(_when_metric_matches("increase", _NETWORK_RECEIVE_METRIC)).alias(
            "received_bytes"
        ),
        F.sum(_when_metric_matches("increase", _REQUESTS_METRIC)).alias("requests"),
        F.sum(_when_metric_matches("seconds", _REQUESTS_METRIC)).alias(
            "request_seconds"
        ),
        avg(connections).alias("mean_connections"),
        F.max(connections).alias("peak_connections"),
    )


def build_node_panels(
    samples: DataFrame, every: timedelta, measures: DataFrame | None = None
) -> DataFrame:
    """Compute CPU, memory, root disk and network usage per instance and period, with nulls for missing data.

    Pass a precomputed `aggregate_panel_measures` result as `measures` to avoid rescanning the samples.
    """
    return _get_job_measures(NODE_JOB, samples, every, measures).select(
        "instance",
        "period_start",
        _used_pct("idle_seconds", "cpu_seconds").alias("cpu_busy_pct"),
        _used_pct("memory_free", "memory_size").alias("memory_used_pct"),
        _used_pct("disk_free", "disk_size").alias("disk_used_pct"),
        "received_bytes",
    )


def build_nginx_panels(
    samples: DataFrame, every: timedelta, measures: DataFrame | None = None
) -> DataFrame:
    """Compute request count, request rate and active connections per instance and period.

    See `build_node_panels` for `measures`.
    """
    return _get_job_measures(NGINX_JOB, samples, every, measures).select(
        "instance",
        "period_start",
        "requests",
        try_divide("requests", "request_seconds").alias("requests_per_s"),
        "mean_connections",
        "peak_connections",
    )


def get_target_status(samples: DataFrame) -> DataFrame:
    """Return each target's latest scrape status and overall scrape success rate."""
    scrapes = (
        samples.where("metric = 'up' AND (value = 0 OR value = 1)")
        .groupBy("job", "instance", "ts")
        .agg(expr("max(value) = 1 AS up"))
    )
    return scrapes.groupBy("job", "instance").agg(
        expr("count(*) AS scrapes"),
        expr("count_if(up) / count(*) AS up_share"),
        expr("max(ts) AS last_scrape_at"),
        expr("if(max_by(up, ts), 'UP', 'DOWN') AS status"),
        expr("max(if(up, ts, NULL)) AS last_up_at"),
    )


def _get_job_measures(
    job: str, samples: DataFrame, every: timedelta, measures: DataFrame | None
) -> DataFrame:
    return (
        aggregate_panel_measures(samples, every, [job])
        if measures is None
        else measures.where(col("job") == job)
    )


def _group_points_by_period(
    samples: DataFrame, jobs: Sequence[str], every: timedelta, unique: bool
) -> GroupedData:
    finite_samples = (
        samples.where(col("job").isin(*jobs))
        .where(IS_FINITE)
        .withColumn("labels", sorted_entries("labels"))
    )
    series_key = ["instance", "metric", "labels"]
    # Only the dashboard counters need their points sorted by time.
    counter_job = coalesce(
        *(when(col("metric") == name, job) for name, job in _JOB_BY_COUNTER.items())
    )
    counters, other_samples = split_by(
        finite_samples,
        col("metric").isin(*_JOB_BY_COUNTER) & (col("job") == counter_job),
    )
    # Keep `job` out of the point-level shuffles when it is constant or can be derived from the metric.
    if len(jobs) == 1:
        other_samples = other_samples.withColumn("job", lit(jobs[0]))
    increases = compute_counter_increases(
        counters, series_key, unique=unique
    ).withColumn("job", counter_job)
    all_points = increases.unionByName(
        points(other_samples, ["job", *series_key], unique=unique),
        allowMissingColumns=True,
    )
    return all_points.groupBy(
        "job", "instance", period_start("ts", every).alias("period_start")
    )


def _when_metric_matches(column: str, metric: str, **labels: str) -> Column:
    """Return `column` for rows matching the given metric and labels, and null otherwise."""
    condition = col("metric") == metric
    for key, value in labels.items():
        condition &= map_from_entries("labels")[key] == value
    return when(condition, col(column))


def _used_pct(free_col: str, total_col: str) -> Column:
    return 100 * (1 - try_divide(free_col, total_col))
