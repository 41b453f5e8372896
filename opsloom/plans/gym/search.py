"""Document queries and field profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from opsloom.functions.json_values import json_type
from opsloom.operators.documents import documents
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import first_per_key
from opsloom.session import checkpoint

# A (collection name, filter condition) pair.
DocumentFilter = tuple[str, Column]


def collection(rows: DataFrame, *collection_names: str) -> DataFrame:
    """Return the parsed documents of the given collections. Other rows are filtered out before parsing."""
    return documents(rows.where(col("collection_name").isin(*collection_names)), "body")


def find(rows: DataFrame, collection_name: str, condition: Column) -> DataFrame:
    """Return the documents in a collection that match `condition`, with their raw bodies."""
    return collection(rows, collection_name).where(condition).select("doc_id", "body")


def find_all_matches(
    rows: DataFrame, filters: Mapping[str, DocumentFilter]
) -> DataFrame:
    """Apply multiple filters in one pass, returning one row per `filter_name` and matching document."""
    match_exprs = [
        when((col("collection_name") == name) & condition, filter_name)
        for filter_name, (name, condition) in filters.items()
    ]
    return (
        collection(rows, *{name for name, _ in filters.values()})
        .select(
            explode(array(match_exprs)).alias("filter_name"),
            "collection_name",
            "doc_id",
            "body",
        )
        .where("filter_name IS NOT NULL")
    )


def find_one(rows: DataFrame, filters: Mapping[str, DocumentFilter]) -> DataFrame:
    """Return at most one match per filter, choosing the lowest ID so the result is deterministic."""
    return first_per_key(find_all_matches(rows, filters), ["filter_name"], ["doc_id"])


def profile_fields(rows: DataFrame) -> DataFrame:
    """Count documents by collection, top-level field and JSON type."""
    # Each document yields exactly one row at position 0 (null if empty), so this aggregation also gives the totals.
    field_counts = checkpoint(
        documents(rows, "body")
        .selectExpr(
            "collection_name", "posexplode_outer(fields) AS (place, field_name, value)"
        )
        .groupBy(
            "collection_name", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("doc_count"),
            expr("count_if(coalesce(place, 0) = 0) AS firsts"),
        )
    )
    collection_sizes = field_counts.groupBy("collection_name").agg(
        F.sum("firsts").alias("size")
    )
    return join_null_safe(
        field_counts.where("field_name IS NOT NULL"),
        collection_sizes,
        ["collection_name"],
    ).selectExpr(
        "collection_name",
        "field_name",
        "json_type",
        "doc_count",
        "doc_count / size AS doc_share",
    )
