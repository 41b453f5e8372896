"""Probe status classification, monitor log formatting and availability metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, rpad, when

from opsloom.functions.clock import to_utc_date
from opsloom.functions.text import format_log_line, render_template

# Templates for a monitor message and its detail field (connection failure or HTTP response).
MESSAGE_TEMPLATE = "{status} | {url} | {detail}"
DOWN_DETAIL_TEMPLATE = "Connection failed (curl exit code: {exit_code})"
RESPONSE_DETAIL_TEMPLATE = "HTTP {code}"


def classify_probes(probes: DataFrame) -> DataFrame:
    """Add `status`: DOWN if the client failed, UP for HTTP 200 to 399, and WARN for any other response."""
    return probes.selectExpr(
        "*",
        "CASE WHEN exit_code != 0 THEN 'DOWN' WHEN http_code BETWEEN 200 AND 399 THEN 'UP' ELSE 'WARN' END status",
    )


def select_checks(probes: DataFrame) -> DataFrame:
    """Classify each probe and select its id, URL, timestamp and status."""
    return classify_probes(probes).select("probe_id", "url", "ts", "status")


def format_monitor_lines(probes: DataFrame) -> DataFrame:
    """Deduplicate the probes and return each one's status and formatted monitor log `line`."""
    response_detail = render_template(
        RESPONSE_DETAIL_TEMPLATE,
        code=expr("format_string('%03d', coalesce(http_code, 0))"),
    )
    detail = when(
        col("status") == "DOWN", render_template(DOWN_DETAIL_TEMPLATE)
    ).otherwise(response_detail)
    message = render_template(
        MESSAGE_TEMPLATE, status=rpad("status", 4, " "), detail=detail
    )
    return classify_probes(probes.distinct()).select(
        "probe_id", "status", format_log_line("ts", message).alias("line")
    )


def availability_aggregates() -> list[Column]:
    """Return aggregate expressions for deduplicated checks: count per status, UP ratio and latest status."""
    return [
        expr("count_if(status = 'UP') AS up_probes"),
        expr("count_if(status = 'WARN') AS warn_probes"),
        expr("count_if(status = 'DOWN') AS down_probes"),
        expr("count_if(status = 'UP') / count(*) AS up_share"),
        expr("max_by(status, struct(ts, probe_id)) AS last_status"),
    ]


def compute_daily_availability(probes: DataFrame) -> DataFrame:
    """Compute each site's availability for every UTC day on which it was probed."""
    return (
        select_checks(probes)
        .distinct()
        .groupBy("url", to_utc_date("ts").alias("day"))
        .agg(*availability_aggregates())
    )
