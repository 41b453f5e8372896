"""Schemas, constraints and readers for the school tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from opsloom.operators.integrity import ColumnSpec, TableSpec
from opsloom.session import run_in_parallel
from opsloom.sources.inputs import read_as_stored, read_table

Tables = dict[str, DataFrame]

INSTITUTIONS = TableSpec(
    "institutions",
    [
        ColumnSpec("institution_id", "bigint"),
        ColumnSpec("institution_name", "string", max_length=100),
        ColumnSpec("institution_type", "string", allowed=["School", "Kindergarten"]),
        ColumnSpec("address", "string", max_length=255),
    ],
)
CLASSES = TableSpec(
    "classes",
    [
        ColumnSpec("class_id", "bigint"),
        ColumnSpec("class_name", "string", max_length=50),
        ColumnSpec("institution_id", "bigint", points_to="institutions"),
        ColumnSpec(
            "direction",
            "string",
            allowed=["Mathematics", "Biology and Chemistry", "Language Studies"],
        ),
    ],
)
CHILDREN = TableSpec(
    "children",
    [
        ColumnSpec("child_id", "bigint"),
        ColumnSpec("first_name", "string", max_length=50),
        ColumnSpec("last_name", "string", max_length=50),
        ColumnSpec("birth_date", "date"),
        ColumnSpec("year_of_entry", "int"),
        ColumnSpec("age", "int"),
        ColumnSpec("institution_id", "bigint", points_to="institutions"),
        ColumnSpec("class_id", "bigint", points_to="classes"),
    ],
)
PARENTS = TableSpec(
    "parents",
    [
        ColumnSpec("parent_id", "bigint"),
        ColumnSpec("first_name", "string", max_length=50),
        ColumnSpec("last_name", "string", max_length=50),
        ColumnSpec("child_id", "bigint", points_to="children"),
        ColumnSpec("tuition_fee", "decimal(10,2)"),
    ],
)

# In dependency order: each table follows the tables its foreign keys reference.
TABLE_SPECS = {spec.name: spec for spec in (INSTITUTIONS, CLASSES, CHILDREN, PARENTS)}


def read_school_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Read the named raw tables, or all four if no names are given."""
    return {name: read_table(spark, data_dir, name) for name in names or TABLE_SPECS}


def read_tables_with_all_columns(spark: SparkSession, data_dir: str) -> Tables:
    """Read all four tables with their stored schemas. Raise an error if a table is missing."""
    return dict(
        zip(
            TABLE_SPECS,
            run_in_parallel(
                spark,
                [
                    partial(read_as_stored, spark, data_dir, name)
                    for name in TABLE_SPECS
                ],
            ),
        )
    )
