"""Ledger table with one row per email address, taken from its first request.

Emails are matched exactly, so addresses that differ in case or trailing whitespace are distinct.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, lit, pmod, when
from pyspark.sql.types import StructType

from opsloom.operators.mutation import apply_defaults, select_rows_to_insert
from opsloom.operators.ordered import assign_ids
from opsloom.plans.intake.forms import ARRIVAL_ORDER, extract_form_fields
from opsloom.session import checkpoint
from opsloom.sources.tables import MicroBatch, Table

LEDGER_SCHEMA = """
    email string, id bigint, name string, request_type string, priority string, status string,
    created_at timestamp"""

# Form fields stored in the ledger, with their maximum lengths in characters.
MAX_LENGTHS = {"email": 255, "name": 255, "request_type": 100, "priority": 50}

# The ledger is hash-partitioned by email so each poll reads only the buckets for its own emails.
NUM_BUCKETS = 16


def rejection_reason() -> Column:
    """Return the reason a request fails ledger validation, or null if it is valid."""
    reason = when(expr("email IS NULL OR email = ''"), "no email")
    for name, max_length in MAX_LENGTHS.items():
        reason = reason.when(length(name) > max_length, f"{name} is too long")
    return reason


def get_valid_requests(rows: DataFrame) -> DataFrame:
    """Return the form rows that pass ledger validation, with the ledger fields and arrival order columns."""
    return (
        extract_form_fields(rows, *MAX_LENGTHS)
        .where(rejection_reason().isNull())
        .drop("payload")
    )


def mark_as_sent(requests: DataFrame) -> DataFrame:
    """Add a `status` of 'sent' and use the poll time as `created_at`."""
    return requests.selectExpr("*", "'sent' AS status", "polled_at AS created_at")


class Ledger:
    """Ledger table, created if it does not exist. IDs are consecutive from 1 in arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._schema = StructType.fromDDL(LEDGER_SCHEMA)
        self._table = Table(spark, path, partition_by=["bucket"])
        self._table.create(f"{LEDGER_SCHEMA}, bucket int")

    def read(self) -> DataFrame:
        """Return all ledger rows."""
        return self._table.read().drop("bucket")

    def newcomers(self, requests: DataFrame) -> DataFrame:
        """Return the earliest request for each email that is not in the ledger at call time."""
        existing = self._table.read()
        if self._table.folders():
            existing = existing.where(
                col("bucket").isin(
                    requests.agg(collect_set(_email_bucket())).first()[0]
                )
            )
        return checkpoint(
            select_rows_to_insert(requests, existing, ["email"], ARRIVAL_ORDER)
        )

    def insert(self, new_requests: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append requests with the next IDs and commit the last ID as metadata. Requires `status` and `created_at`."""
        last_id = self._table.notes().get("last_id", 0)
        rows_with_ids = assign_ids(
            new_requests, "id", ARRIVAL_ORDER, last_id + 1
        ).select(*self._schema.names, _email_bucket())
        self._table.append(
            rows_with_ids, batch, {"last_id": last_id + new_requests.count()}
        )

    def merge(self, requests: DataFrame, now: datetime) -> None:
        """Insert requests from new emails. `status` defaults to 'pending' and `created_at` to `now`."""
        defaults = {"status": lit("pending"), "created_at": lit(now)}
        self.insert(apply_defaults(self.newcomers(requests), defaults))


def _email_bucket() -> Column:
    return pmod(F.hash("email"), lit(NUM_BUCKETS)).alias("bucket")
