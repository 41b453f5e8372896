from unittest import mock

import pytest

from opsloom.operators.ordered import MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING
from opsloom.plans.metrics.jobs import nginx_dashboard, node_dashboard
from opsloom.plans.monitoring.jobs import monitoring_ingest_to_dashboards
from opsloom.plans.registry import load_expected_sql
from opsloom.plans.web.access import ACCESS_LOG_PATH
from opsloom.session import settings
from opsloom.sources.daily import DailyPartitionedTable
from opsloom.sources.tables import Table, read_output
from opsloom.streaming.history import EventHistory
from tests.support import (
    assert_matches_sql,
    at,
    with_row_counter,
    crashing,
    make_log_rows,
    rows,
)

# Synthetic test data.
ACCESS_LOG_LINE = (
    '10.0.0.1 - - [20/Mar/2024:02:00:00 +0200] "GET / HTTP/1.1" 503 5 "-" "-"'
)


def sample(metric, value, labels=None):
    return at(), "node-exporter", "web-1:9100", metric, labels, value, at()


def test_outputs_recover_after_crash_with_late_and_duplicate_rows(spark, inputs, out):
    colliding_labels = [{"a": "1", "b": "2"}, {"a": "1,b=2"}]
    inputs.add(
        "metric_samples",
        [
            sample("up", 0.0),
            *(sample("node_load1", 2.0, labels) for labels in colliding_labels),
        ],
    )
    inputs.add("log_lines", make_log_rows("nginx", [ACCESS_LOG_LINE], ACCESS_LOG_PATH))
    with crashing(EventHistory, "add"):
        monitoring_ingest_to_dashboards(spark, inputs.dir, output_dir=out)

    inputs.add("metric_samples", [sample("up", 1.0, {}), sample("node_load1", None)])
    non_access_log_rows = make_log_rows(
        "nginx", [ACCESS_LOG_LINE], "/var/log/nginx/error.log", None, 7
    ) + make_log_rows("app", [ACCESS_LOG_LINE], first_id=8)
    inputs.add(
        "log_lines",
        make_log_rows("nginx", [ACCESS_LOG_LINE, "cut off"], ACCESS_LOG_PATH)
        + non_access_log_rows,
    )
    assert rows(monitoring_ingest_to_dashboards(spark, inputs.dir, output_dir=out)) == [
        (None, at(), 0, 1, 0, None, None, 0, 0),
        ("web-1", at(), 3, 2, 0, 2.0, None, 1, 1),
    ]
    assert rows(read_output(spark, f"{out}/dashboards/targets"), "status") == [("UP",)]


def test_host_and_web_server_dashboards_share_metric_store_scans(spark, inputs, out):
    inputs.add("metric_samples", [sample("node_cpu_seconds_total", 1.0)])
    scan_count = spark.sparkContext.accumulator(0)
    with mock.patch.object(
        DailyPartitionedTable,
        "read",
        lambda table: with_row_counter(Table.read(table), scan_count),
    ):
        monitoring_ingest_to_dashboards(
            spark, inputs.add("log_lines", []), output_dir=out
        )
    assert 0 < scan_count.value <= 5


@pytest.mark.parametrize("slice_rows", [1, MIN_SLICE_ROWS])
def test_jobs_with_same_instance_and_metric_names_are_aggregated_separately(
    spark, inputs, out, slice_rows
):
    counters = [
        "node_cpu_seconds_total",
        "node_network_receive_bytes_total",
        "nginx_http_requests_total",
    ]
    gauges = [
        "node_memory_MemAvailable_bytes",
        "node_memory_MemTotal_bytes",
        "nginx_connections_active",
    ]
    samples = [
        (at(7 * n), job, "web-1", metric, labels, float((n * step + offset) % 11), at())
        for step, job in enumerate(["node-exporter", "nginx", "other"], 1)
        for metric in counters + gauges
        for offset, labels in enumerate([None, {}, {"mode": None}, {"mode": "idle"}])
        for n in range(20)
    ]
    inputs.add("metric_samples", samples * 2)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        monitoring_ingest_to_dashboards(
            spark, inputs.add("log_lines", []), output_dir=out
        )
    for name, job in {"hosts": node_dashboard, "web_servers": nginx_dashboard}.items():
        assert_matches_sql(
            read_output(spark, f"{out}/dashboards/{name}"),
            load_expected_sql(job),
            inputs.dir,
        )


def test_dashboard_keeps_periods_with_only_unnamed_or_unused_metrics(
    spark, inputs, out
):
    received_bytes_metric = "node_network_receive_bytes_total"
    readings = [
        (0, received_bytes_metric, 5.0),
        (1, received_bytes_metric, 8.0),
        (1, received_bytes_metric, 7.0),
        (2, received_bytes_metric, 1.0),
    ]
    readings += [
        (60, None, 1.0),
        (120, "node_forks_total", 1.0),
        (180, "", 1.0),
        (240, received_bytes_metric, None),
    ]
    samples = [
        (at(minute), "node-exporter", None, metric, None, value, at())
        for minute, metric, value in readings
    ]
    inputs.add(
        "metric_samples",
        [
            *samples,
            *samples,
            (at(300), None, None, received_bytes_metric, None, 1.0, at()),
        ],
    )
    monitoring_ingest_to_dashboards(spark, inputs.add("log_lines", []), output_dir=out)
    assert rows(
        read_output(spark, f"{out}/dashboards/hosts"),
        "instance",
        "period_start",
        "received_bytes",
    ) == [
        (None, at(), 4.0),
        (None, at(60), None),
        (None, at(120), None),
        (None, at(180), None),
    ]
