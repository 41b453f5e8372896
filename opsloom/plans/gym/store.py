"""Storage for document collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substring

from opsloom.operators.documents import parse_json_objects
from opsloom.operators.mutation import exclude_existing_keys
from opsloom.sources.tables import Table


class DocumentStore:
    """Document table partitioned by status and collection. Bodies that are not JSON objects are quarantined.

    Bodies are stored as raw text to preserve all fields, numeric precision and JSON types.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=["status", "collection"])

    def insert(self, rows: DataFrame) -> None:
        """Append rows with `doc_id`, `collection_name` and `body`, skipping IDs that already exist."""
        if self._table.exists():
            rows = exclude_existing_keys(rows, self._table.read(), ["doc_id"])
        status = expr("if(fields IS NULL, 'rejected', 'loaded') AS status")
        partition_column = _sanitize_folder_name(col("collection_name")).alias(
            "collection"
        )
        self._table.append(
            parse_json_objects(rows, "body").select(
                "doc_id", "collection_name", "body", status, partition_column
            )
        )

    def collection(self, name: str) -> DataFrame:
        """Return the documents in the given collection."""
        in_collection = (col("collection") == _sanitize_folder_name(lit(name))) & (
            col("collection_name") == name
        )
        return (
            self._table.read()
            .where("status = 'loaded'")
            .where(in_collection)
            .drop("status", "collection")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their raw bodies."""
        return (
            self._table.read().where("status = 'rejected'").drop("status", "collection")
        )

    def contents(self) -> DataFrame:
        """Return the `status` of every stored row, with a `field_count` for valid documents."""
        return parse_json_objects(self._table.read(), "body").selectExpr(
            "doc_id",
            "collection_name",
            "status",
            "array_size(map_keys(fields)) AS field_count",
        )


def _sanitize_folder_name(collection_name: Column) -> Column:
    """Convert an arbitrary collection name to a filesystem-safe partition value."""
    return regexp_replace(
        substring(collection_name, 1, 64), r"[^A-Za-z0-9_-]|\A\z", "_"
    )
