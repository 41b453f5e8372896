"""Reports on request volume and on notifications suppressed by email deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from opsloom.functions.clock import to_utc_date
from opsloom.plans.intake.ledger import get_valid_requests
from opsloom.session import checkpoint


def aggregate_daily_volume(df: DataFrame) -> DataFrame:
    """Count valid requests and first-seen email addresses per UTC day, request type and priority."""
    group_cols = ["day", "request_type", "priority"]
    requests = checkpoint(get_valid_requests(df).drop("name").distinct()).withColumn(
        "day", to_utc_date("polled_at")
    )
    first_requests = requests.groupBy("email").agg(
        F.min(struct("polled_at", "row_id", *group_cols)).alias("first")
    )
    return (
        requests.selectExpr(*group_cols, "false AS is_new")
        .unionByName(
            first_requests.select("first.*").selectExpr(*group_cols, "true AS is_new")
        )
        .groupBy(group_cols)
        .agg(
            expr("count_if(NOT is_new) AS requests"),
            expr("count_if(is_new) AS new_emails"),
        )
    )


def count_suppressed_duplicates(df: DataFrame) -> DataFrame:
    """Count suppressed requests, total and high-priority, for each email address with repeat requests."""
    requests = get_valid_requests(df).selectExpr(
        "email", "polled_at", "row_id", "priority <=> 'High' AS urgent"
    )
    return (
        requests.distinct()
        .groupBy("email")
        .agg(
            expr("min(struct(polled_at, row_id, urgent)) AS announced"),
            expr("count(*) - 1 AS suppressed"),
            expr("count_if(urgent) AS urgent"),
            expr("max(polled_at) AS last_polled_at"),
        )
        .where("suppressed > 0")
        .selectExpr(
            "email",
            "announced.row_id AS announced_row_id",
            "suppressed",
            "urgent - int(announced.urgent) AS suppressed_high",
            "last_polled_at",
        )
    )
