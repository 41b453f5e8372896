"""Jobs for the gym_docs table. Filters apply to top-level fields and never compare across JSON types."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from opsloom.functions.json_values import as_string
from opsloom.operators.documents import (
    get_field,
    field_matches,
    parse_json_objects,
    with_fields,
)
from opsloom.operators.mutation import delete_one, update_one
from opsloom.plans import defaults
from opsloom.plans.gym import memberships, search
from opsloom.plans.gym.store import DocumentStore
from opsloom.session import checkpoint, new_scratch_dir
from opsloom.sources.inputs import read_table
from opsloom.sources.tables import Table


def gym_load_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load JSON documents into their collections and quarantine bodies that are not JSON objects.

    Writes `documents`. Returns the status and field count of every stored row.
    """
    store = DocumentStore(spark, f"{output_dir or new_scratch_dir(spark)}/documents")
    store.insert(_rows(spark, data_dir))
    return store.contents()


def gym_clients_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with a numeric age greater than 30."""
    return search.find(
        _rows(spark, data_dir), "clients", field_matches("age", "gt", 30)
    )


def gym_medium_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workouts whose difficulty is exactly "medium"."""
    return search.find(
        _rows(spark, data_dir), "workouts", field_matches("difficulty", "eq", "medium")
    )


def gym_client_memberships(
    spark: SparkSession, data_dir: str, *, client_id: int = 3
) -> DataFrame:
    """Find all memberships for the given client."""
    return search.find(
        _rows(spark, data_dir),
        "memberships",
        field_matches("client_id", "eq", client_id),
    )


def gym_find_comparisons(
    spark: SparkSession, data_dir: str, *, age: int = 30, since: str = "2024-01-01"
) -> DataFrame:
    """Segment clients by age using several comparison operators, and memberships by start date, in one pass."""
    filters = {
        **{
            op: ("clients", field_matches("age", op, age))
            for op in ("eq", "ne", "gte", "lt", "lte")
        },
        "in": ("clients", field_matches("age", "in", [25, 35, 42])),
        "all": ("clients", lit(True)),
        "gte_text": ("memberships", field_matches("start_date", "gte", since)),
    }
    return search.find_all_matches(_rows(spark, data_dir), filters).select(
        "filter_name", "doc_id"
    )


def gym_find_one(
    spark: SparkSession, data_dir: str, *, client_id: int = 3
) -> DataFrame:
    """Deterministically select one client over 30, one medium workout and one membership for the given client."""
    filters = {
        "client": ("clients", field_matches("age", "gt", 30)),
        "workout": ("workouts", field_matches("difficulty", "eq", "medium")),
        "membership": ("memberships", field_matches("client_id", "eq", client_id)),
    }
    return search.find_one(_rows(spark, data_dir), filters).drop("filter_name")


def gym_update_one(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    client_id: int = 3,
    old_type: str = "monthly",
    new_type: str = "premium",
) -> DataFrame:
    """Update the type of the client's matching membership with the lowest ID.

    Writes the full collection to `memberships`. Returns each document's type and whether it was updated.
    """
    documents = update_one(
        search.collection(_rows(spark, data_dir), "memberships").withColumn(
            "updated", lit(False)
        ),
        {"body": with_fields("body", {"type": new_type}), "updated": lit(True)},
        field_matches("client_id", "eq", client_id)
        & field_matches("type", "eq", old_type),
        "doc_id",
    )
    documents = checkpoint(documents.drop("fields"))
    Table(spark, f"{output_dir or new_scratch_dir(spark)}/memberships").replace(
        documents.drop("updated")
    )
    return parse_json_objects(documents, "body").select(
        "doc_id",
        as_string(get_field("type")).alias("membership_type"),
        size("fields").alias("field_count"),
        "updated",
    )


def gym_delete_one(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    difficulty: str = "medium",
) -> DataFrame:
    """Delete the lowest-ID workout with the given difficulty. Writes the remaining documents to `workouts`."""
    workouts = search.collection(_rows(spark, data_dir), "workouts")
    remaining = delete_one(
        workouts, field_matches("difficulty", "eq", difficulty), "doc_id"
    ).drop("fields")
    return (
        Table(spark, f"{output_dir or new_scratch_dir(spark)}/workouts")
        .replace(remaining)
        .select("doc_id", "body")
    )


def gym_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in each collection."""
    return search.profile_fields(_rows(spark, data_dir))


def gym_dangling_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find memberships that do not reference an existing client."""
    return memberships.find_orphaned_memberships(_rows(spark, data_dir))


def gym_active_members(
    spark: SparkSession, data_dir: str, *, day: date = defaults.FIRST_OF_MONTH
) -> DataFrame:
    """List clients with an active membership on `day`, along with their coverage end date."""
    return memberships.find_active_members(_rows(spark, data_dir), day)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gym_docs")
