"""Per-host overview that combines metrics and web logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from opsloom.functions.clock import period_start
from opsloom.plans.web.access import response_status


def build_host_overview(
    points: DataFrame, web_lines: DataFrame, interval: timedelta
) -> DataFrame:
    """Aggregate metric points and web log lines by host and period. Both inputs must already be deduplicated."""
    host = regexp_replace("instance", r":[^:]*\z", "").alias("host")
    log_statuses = web_lines.select("host", "ts", response_status().alias("status"))
    return (
        points.select(host, "ts", "metric", "value")
        .unionByName(log_statuses, allowMissingColumns=True)
        .groupBy("host", period_start("ts", interval).alias("period_start"))
        .agg(
            expr("count(value) AS points"),
            expr("count_if(value IS NULL) AS web_lines"),
            expr("count_if(metric = 'up' AND value = 0) AS failed_scrapes"),
            expr("max(if(metric = 'node_load1', value, NULL)) AS peak_load"),
            expr(
                "max(if(metric = 'nginx_connections_active', value, NULL)) AS peak_connections"
            ),
            expr("count(status) AS requests"),
            expr("count_if(status BETWEEN 500 AND 599) AS server_errors"),
        )
    )
