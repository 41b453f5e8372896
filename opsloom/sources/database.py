"""A database of Parquet tables, registered in the Spark catalog so that they can also be queried with SQL."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from opsloom.sources.files import Folder
from opsloom.sources.tables import Table


class Database:
    """A catalog database whose external tables are stored under `path`.

    If `name` is omitted, it is derived from the path, so that a rerun resolves to the same database.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = Folder(spark, path).uri()
        self.name = _validate_identifier(
            name or f"opsloom_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :path",
            {"path": self.path},
        )
        location = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if Folder(self.spark, location).uri() != self.path:
            raise ValueError(
                f"the database {self.name} lies at {location}, not at {self.path}"
            )

    def create_table(self, table: str, schema_ddl: str) -> None:
        """Create a table with the given schema if it does not exist. Data already at its location is preserved."""
        Folder(self.spark, f"{self.path}/{table}").create()
        self._register(table, schema_ddl, f"{self.path}/{table}")

    def drop_table(self, table: str) -> None:
        """Drop a table from the catalog if it exists, without deleting its data files."""
        qualified_name = self._qualified(table)
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table, so dropping it would delete its files"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Write `df` alongside the table's existing files, and only then point the catalog entry at the new data."""
        backing_table = Table(self.spark, f"{self.path}/{table}")
        backing_table.replace(df)
        self.drop_table(table)
        self._register(table, df.schema.toDDL(), backing_table.folders()[0])

    def insert(self, table: str, df: DataFrame) -> None:
        """Append `df` to a table. Columns are matched by position."""
        df.write.insertInto(self._qualified(table))

    def table_names(self) -> list[str]:
        """Return the sorted table names."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self._qualified(table))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {table: self.read(table) for table in self.table_names()}

    def describe(self) -> dict[str, list[tuple[str, str]]]:
        """Return the column names and types of every table."""
        return {table: df.dtypes for table, df in self.tables().items()}

    def stored_rows(self, table: str, schema_ddl: str) -> DataFrame | None:
        """Read the rows inserted by earlier runs, bypassing the catalog. Return None if the table is new."""
        if not Folder(self.spark, self.path).exists(table):
            return None
        return self.spark.read.schema(schema_ddl).parquet(f"{self.path}/{table}")

    def _register(self, table: str, schema_ddl: str, location: str) -> None:
        statement = f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({schema_ddl}) USING parquet LOCATION :path"
        self.spark.sql(statement, {"path": location})

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{_validate_identifier(table)}"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid name for a database or table")
    return name
