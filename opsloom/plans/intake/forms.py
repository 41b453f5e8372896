"""Parsing and validation of support form rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from opsloom.functions.clock import parse_day_first_timestamp
from opsloom.operators.documents import extract_strings
from opsloom.operators.joins import mark_existing

# Form definition: column-to-JSON-field mapping, allowed values of the two dropdowns, and time zone.
FORM_FIELDS = {
    "name": "Name",
    "email": "Email",
    "request_type": "Request type",
    "description": "Problem description",
    "priority": "Priority",
    "sent_time": "Отметка времени",
}
REQUEST_TYPES = ["Technical Issue", "Billing", "General Question", "Feature Request"]
PRIORITIES = ["Low", "Medium", "High"]
FORM_TIMEZONE = "Europe/Kyiv"

# Sort columns that define arrival order.
ARRIVAL_ORDER = ["polled_at", "row_id"]


def extract_form_fields(rows: DataFrame, *columns: str) -> DataFrame:
    """Add the given `FORM_FIELDS` columns, or all by default. Missing and non-string fields are null."""
    return extract_strings(
        rows,
        "payload",
        {column: FORM_FIELDS[column] for column in columns or FORM_FIELDS},
    )


def parse_submissions(rows: DataFrame, timezone: str = FORM_TIMEZONE) -> DataFrame:
    """Deduplicate rows and parse them into typed columns with a `valid` flag. Invalid rows keep their `raw_payload`."""
    answer_columns = ["name", "email", "description", "request_type", "priority"]
    is_valid = (
        expr("submitted_at IS NOT NULL AND name != '' AND email != ''")
        & col("request_type").isin(REQUEST_TYPES)
        & col("priority").isin(PRIORITIES)
    )
    return (
        extract_form_fields(rows.select("row_id", "payload").distinct())
        .withColumn(
            "submitted_at", parse_day_first_timestamp(col("sent_time"), timezone)
        )
        .withColumn("valid", is_valid.eqNullSafe(True))
        .selectExpr(
            "row_id",
            "submitted_at",
            *answer_columns,
            "valid",
            "if(valid, NULL, payload) AS raw_payload"
        )
    )


def flag_known_emails(rows: DataFrame, since: datetime) -> DataFrame:
    """Return rows polled at or after `since`, flagged `already_known` if their email appeared before `since`."""

    def extract_emails(df: DataFrame) -> DataFrame:
        return extract_form_fields(df, "email").selectExpr(
            "row_id", "nullif(email, '') AS email"
        )

    incoming = extract_emails(rows.where(col("polled_at") >= since)).distinct()
    return mark_existing(
        incoming,
        extract_emails(rows.where(col("polled_at") < since)),
        ["email"],
        "already_known",
    )
