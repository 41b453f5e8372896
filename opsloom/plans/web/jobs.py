"""Jobs for the access log in the log_lines table. Redelivered rows are deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsloom.functions.clock import HOUR
from opsloom.plans.cloud.resources import actual
from opsloom.plans.web import access, networks, traffic
from opsloom.session import new_scratch_dir
from opsloom.sources.inputs import read_table
from opsloom.sources.tables import ValidatedTable, Table


def access_log_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw access log lines into typed rows.

    Writes `access_log` partitioned by day. Malformed rows are quarantined with their raw line.
    """
    table = ValidatedTable(
        spark,
        f"{output_dir or new_scratch_dir(spark)}/access_log",
        partition_by=["day"],
    )
    parsed_lines = access.build_access_log_table(
        read_table(spark, data_dir, "log_lines")
    )
    return table.replace(parsed_lines, col("well_formed")).drop("day", "raw_line")


def access_traffic_hourly(
    spark: SparkSession, data_dir: str, *, every: timedelta = HOUR
) -> DataFrame:
    """Report each web server's requests, errors, bytes sent and distinct clients per hour."""
    return traffic.aggregate_traffic(_read_requests(spark, data_dir), every)


def access_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients across all web servers, per day and over the trailing week."""
    return traffic.estimate_distinct_clients(_read_requests(spark, data_dir))


def access_heavy_paths(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find pages that receive at least `min_percent` of all requests, ignoring query strings."""
    return traffic.find_heavy_hitter_pages(_read_requests(spark, data_dir), min_percent)


def access_network_labels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label each request with the most specific known network that contains its client IP.

    Networks with an invalid or unaligned CIDR are skipped and written to `rejected_networks`.
    """
    valid_networks, rejected_networks = networks.validate_networks(
        actual(read_table(spark, data_dir, "cloud_resources"))
    )
    Table(spark, f"{output_dir or new_scratch_dir(spark)}/rejected_networks").replace(
        rejected_networks
    )
    clients = _read_requests(spark, data_dir).select("line_id", "client").distinct()
    return networks.enrich_by_network(clients, "client", valid_networks)


def role_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily server error rates by each host's environment and role in the inventory."""
    instances = actual(read_table(spark, data_dir, "cloud_resources"), "instance")
    return traffic.compute_error_rates_by_role(
        _read_requests(spark, data_dir), instances
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.requests(read_table(spark, data_dir, "log_lines"))
