"""Joins between memberships and clients. The document store does not enforce referential integrity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from opsloom.functions.clock import parse_strict_date
from opsloom.functions.json_values import as_string, as_whole_number
from opsloom.operators.documents import get_field
from opsloom.operators.joins import mark_existing
from opsloom.operators.ranking import first_per_key
from opsloom.operators.rows import compute_once
from opsloom.plans.gym.search import collection


def find_orphaned_memberships(rows: DataFrame) -> DataFrame:
    """Return memberships with no matching client, labeled `no_client_id` or `unknown_client`."""
    flagged = mark_existing(
        _extract_with_client_id(rows, "memberships"),
        _extract_with_client_id(rows, "clients"),
        ["client_id"],
        "known",
    )
    return flagged.where("NOT known").selectExpr(
        "doc_id",
        "client_id",
        "if(client_id IS NULL, 'no_client_id', 'unknown_client') AS problem",
    )


def find_active_members(rows: DataFrame, day: date) -> DataFrame:
    """Return clients with an active membership on `day`. Start and end dates are inclusive."""
    date_columns = {
        name: parse_strict_date(as_string(get_field(name)))
        for name in ("start_date", "end_date")
    }
    active = (
        _extract_with_client_id(rows, "memberships", **date_columns)
        .where(lit(day).between(col("start_date"), col("end_date")))
        .groupBy("client_id")
        .agg(
            count("*").alias("active_memberships"),
            F.max("end_date").alias("covered_until"),
        )
    )
    clients = first_per_key(
        _extract_with_client_id(rows, "clients", name=as_string(get_field("name"))),
        ["client_id"],
        ["doc_id"],
    )
    return clients.select("client_id", "name").join(active, "client_id")


def _extract_with_client_id(
    rows: DataFrame, collection_name: str, **columns: Column
) -> DataFrame:
    return compute_once(
        collection(rows, collection_name),
        client_id=as_whole_number(get_field("client_id")),
        **columns
    )
