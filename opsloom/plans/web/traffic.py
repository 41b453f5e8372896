"""Reports on web requests.

Each report selects only the columns it needs before deduplicating redelivered rows, so the
raw log text is never shuffled.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    expr,
    hll_sketch_agg,
    substring_index,
)

from opsloom.functions.clock import period_start, to_utc_date
from opsloom.operators.joins import join_null_safe
from opsloom.plans.web.access import split_request

# 2^16 HyperLogLog buckets give a distinct count with a standard error of about 0.4%.
SKETCH_PRECISION = 16

_SERVER_ERRORS_EXPR = "count_if(status BETWEEN 500 AND 599) AS server_errors"


def aggregate_traffic(requests: DataFrame, window_duration: timedelta) -> DataFrame:
    """Aggregate requests, errors, bytes sent and distinct clients per host and tumbling window."""
    return (
        requests.withColumn("period_start", period_start("ts", window_duration))
        .select("line_id", "host", "period_start", "client", "status", "bytes_sent")
        .distinct()
        .groupBy("host", "period_start")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(status BETWEEN 400 AND 499) AS client_errors"),
            expr(_SERVER_ERRORS_EXPR),
            expr("server_errors / requests AS server_error_share"),
            expr("try_sum(bytes_sent) AS bytes_sent"),
            expr("count(DISTINCT client) AS client_count"),
        )
    )


def estimate_distinct_clients(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients per day and over the 7-day window ending on that day.

    Only daily HyperLogLog sketches are shuffled. Duplicates do not affect a sketch, and the weekly
    estimate comes from the union of the daily sketches.
    """
    return (
        requests.groupBy(to_utc_date("ts").alias("seen"))
        .agg(hll_sketch_agg("client", SKETCH_PRECISION).alias("sketch"))
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("seen", "age").alias("day"))
        .agg(
            expr(
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS daily_clients"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS weekly_clients"),
        )
        .where("daily_clients IS NOT NULL")
    )


def find_heavy_hitter_pages(requests: DataFrame, min_percent: float) -> DataFrame:
    """Return the pages that receive at least `min_percent` of all page requests.

    Redelivered rows must be deduplicated before counting, which a frequency sketch cannot do. After that
    shuffle, exact counts cost little more than approximate ones, so `estimated_requests` is exact.
    """
    page_counts = (
        split_request(requests)
        .where("target IS NOT NULL")
        .groupBy(substring_index("target", "?", 1).alias("page"))
        .agg(count_distinct("line_id").alias("estimated_requests"))
    )
    total_requests = page_counts.agg(F.sum("estimated_requests")).scalar()
    return page_counts.where(
        col("estimated_requests") * 100 >= total_requests * min_percent
    )


def compute_error_rates_by_role(requests: DataFrame, instances: DataFrame) -> DataFrame:
    """Aggregate requests and server errors by day and by the serving host's Environment and Role tags."""
    daily_host_counts = (
        requests.select("line_id", "host", to_utc_date("ts").alias("day"), "status")
        .distinct()
        .groupBy("day", "host")
        .agg(expr("count(*) AS requests"), expr(_SERVER_ERRORS_EXPR))
    )
    host_roles = instances.selectExpr(
        "resource_id AS host",
        "tags['Environment'] AS environment",
        "tags['Role'] AS role",
    )
    return (
        join_null_safe(daily_host_counts, host_roles.distinct(), ["host"])
        .groupBy("day", "environment", "role")
        .agg(
            count("host").alias("hosts"),
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
        )
        .selectExpr("*", "server_errors / requests AS server_error_share")
    )
