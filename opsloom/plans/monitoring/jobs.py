"""Jobs that combine the metric_samples and log_lines tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_entries

from opsloom.functions.clock import HOUR
from opsloom.functions.text import matches_wildcard
from opsloom.plans.logs.panels import aggregate_log_volume
from opsloom.plans.metrics import dashboards
from opsloom.plans.metrics.store import MetricStore
from opsloom.plans.monitoring.overview import build_host_overview
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table_stream
from opsloom.sources.tables import replace_tables
from opsloom.streaming.history import EventHistory
from opsloom.streaming.runner import await_termination, start_stream


def monitoring_ingest_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    logs_dir: str | None = None,
    output_dir: str | None = None,
    web_logs: str = "/var/log/nginx/*.log",
    every: timedelta = HOUR,
) -> DataFrame:
    """Ingest new metrics and web log lines, refresh the dashboards, and return the per-host overview.

    Reads log_lines from `logs_dir` if given. Writes the `metrics` and `logs` stores, builds `dashboards` from
    them, and returns its `overview` table. Safe to rerun after new data, late data or an interruption.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    metric_store = MetricStore(
        spark, f"{output_dir}/metrics", series=["job", "instance", "metric", "labels"]
    )
    await_termination(
        start_stream(
            read_table_stream(spark, data_dir, "metric_samples"),
            metric_store.ingest,
            f"{output_dir}/metrics",
        )
    )

    log_stream = read_table_stream(spark, logs_dir or data_dir, "log_lines")
    log_stream = log_stream.where(
        matches_wildcard(col("path"), web_logs, within_folder=True)
    )
    log_store = EventHistory(spark, f"{output_dir}/logs/lines", log_stream.schema)
    await_termination(
        start_stream(
            log_stream,
            lambda df, batch: log_store.add(log_store.unseen(df), batch),
            f"{output_dir}/logs",
        )
    )

    points = metric_store.points.read().withColumn("labels", map_from_entries("labels"))
    log_lines = log_store.read()
    measures = checkpoint(
        dashboards.aggregate_panel_measures(points, every, unique=True)
    )
    panels = {
        "targets": dashboards.get_target_status(points),
        "hosts": dashboards.build_node_panels(points, every, measures),
        "web_servers": dashboards.build_nginx_panels(points, every, measures),
        "logs": aggregate_log_volume(log_lines, every, "error"),
        "overview": build_host_overview(points, log_lines, every),
    }
    return replace_tables(spark, f"{output_dir}/dashboards", panels)["overview"]
