"""Data quality checks and corrections for the raw school tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from opsloom.functions.clock import parse_strict_date
from opsloom.operators.integrity import (
    ColumnSpec,
    TableSpec,
    check_columns,
    check_references,
    check_unique,
)
from opsloom.operators.mutation import update_where
from opsloom.operators.rows import compute_once, union_all
from opsloom.plans.school.tables import TABLE_SPECS, Tables


def count_column_violations(tables: Tables) -> DataFrame:
    """Count `bad_rows` per table, id, column and violated rule."""
    violations = union_all(
        _with_table_name(name, check_columns(df, TABLE_SPECS[name]))
        for name, df in tables.items()
    )
    return violations.groupBy(violations.columns).agg(count("*").alias("bad_rows"))


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Return duplicate primary keys. One distinct version means exact duplicates; more means conflicting rows."""
    return union_all(
        _with_table_name(
            name,
            check_unique(df, [TABLE_SPECS[name].key]).withColumnRenamed(
                TABLE_SPECS[name].key, "id"
            ),
        )
        for name, df in tables.items()
    )


def find_orphan_references(tables: Tables) -> DataFrame:
    """Return foreign key values that match no row, valid or invalid, with the count and lowest id of the referencing rows."""

    def find_orphans(spec: TableSpec, column: ColumnSpec) -> DataFrame:
        parent_spec = TABLE_SPECS[column.points_to]
        grouped = tables[spec.name].groupBy(col(column.name).alias("missing_id"))
        reference_counts = grouped.agg(
            count("*").alias("row_count"), F.min(spec.key).alias("first_id")
        )
        orphans = check_references(
            reference_counts, "missing_id", tables[parent_spec.name], parent_spec.key
        )
        return orphans.select(
            lit(f"{spec.name}.{column.name}").alias("foreign_key"), "*"
        )

    return union_all(
        find_orphans(spec, column)
        for spec in TABLE_SPECS.values()
        for column in spec.foreign_keys
    )


def find_class_mismatches(children: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the children whose class belongs to a different institution than their own."""
    return (
        children.selectExpr(
            "child_id", "class_id", "institution_id AS child_institution_id"
        )
        .join(
            classes.selectExpr(
                "class_id", "institution_id AS class_institution_id"
            ).distinct(),
            "class_id",
        )
        .where("child_institution_id != class_institution_id")
        .select("child_id", "class_id", "child_institution_id", "class_institution_id")
        .distinct()
    )


def refresh_ages(children: DataFrame, today: date) -> DataFrame:
    """Set `age` to the completed years as of `today` where the birth date is valid and not after `today`."""
    birth_date = col("_born")
    age = expr(
        f"{today.year} - year(_born) - int(month(_born) * 100 + day(_born) > {today:%m%d})"
    )
    parsed = compute_once(
        children, _born=parse_strict_date(col("birth_date").cast("string"))
    )
    return update_where(parsed, {"age": age}, birth_date <= today).drop("_born")


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(name).alias("table_name"), "*")
