"""Load raw rows into related tables while enforcing their integrity constraints."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from opsloom.operators.integrity import TableSpec, validate_rows
from opsloom.operators.ordered import assign_ids
from opsloom.operators.rows import union_all
from opsloom.session import checkpoint, run_in_parallel
from opsloom.sources.database import Database
from opsloom.sources.tables import KeyedTable, Table

log = logging.getLogger(__name__)

# Column that holds a row's id in the source system, for tables that generate surrogate keys.
SOURCE_ID = "source_id"


class LoadError(ValueError):
    """Raised when a row violates a constraint during a strict load."""


def load_tables(
    raw_tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    database: Database,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Insert the raw rows that satisfy all constraints, and quarantine the rest with their rejection reason.

    `specs` must list each table after the tables it references. A row that references a rejected
    row is rejected as well. The load is idempotent: existing rows are not inserted again, so an
    interrupted load can be completed by rerunning it. With `strict`, any invalid row fails the load
    before the database is modified.

    Returns the `outcome` and the number of `raw_rows` for each `table_name` and `id`.
    """
    validated_tables = _validate_in_dependency_order(raw_tables, specs, database)
    outcomes_df = union_all(
        _select_load_outcomes(validated_tables[spec.name], spec) for spec in specs
    )
    rejected_df = outcomes_df.where("outcome != 'loaded'")
    if strict and (invalid_row := rejected_df.first()):
        raise LoadError(
            f"{invalid_row.table_name} {invalid_row.id}: {invalid_row.outcome} {invalid_row.detail}".rstrip()
        )

    def insert_valid_rows() -> None:
        database.create()
        for spec in specs:
            database.create_table(spec.name, spec.ddl)
            new_rows_df = validated_tables[spec.name].where(
                "outcome = 'loaded' AND NOT is_stored"
            )
            # Sort by key so that Parquet min/max statistics enable data skipping in place of an index.
            database.insert(
                spec.name,
                new_rows_df.select(spec.typed_columns()).sortWithinPartitions(spec.key),
            )

    quarantine = get_quarantine_table(database.spark, quarantine_dir)
    run_in_parallel(
        database.spark,
        [insert_valid_rows, lambda: quarantine.upsert(rejected_df.hint("rebalance"))],
    )
    for table, columns in database.describe().items():
        log.info(
            "Loaded %s.%s (%s)", database.name, table, ", ".join(map(" ".join, columns))
        )

    # Only duplicate ids have more than one outcome row, so aggregate just those and avoid shuffling the rest.
    report_df = outcomes_df.selectExpr(
        "table_name", "id", "outcome", "copies AS raw_rows"
    )
    grouped_duplicates = report_df.where("outcome = 'repeated_id'").groupBy(
        "table_name", "id", "outcome"
    )
    return report_df.where("outcome != 'repeated_id'").unionByName(
        grouped_duplicates.agg(F.sum("raw_rows").alias("raw_rows"))
    )


def load_with_generated_ids(
    batches: Mapping[str, DataFrame], specs: Sequence[TableSpec], path: str
) -> dict[str, DataFrame]:
    """Insert rows into `<path>/<table>`, generating surrogate keys that continue from the table's last id.

    The integer `source_id` orders the rows of a batch and is what incoming foreign keys reference. Constraints
    are validated as in `load_tables`, and rejected rows go to `<path>/quarantine`. Each stored row retains its
    `source_id` and its original foreign keys (as `source_<name>`), so replaying a batch inserts nothing.

    Returns the stored tables, keyed by name.
    """
    spark = batches[specs[0].name].sparkSession
    stored_tables, outcome_dfs = {}, []
    for spec in specs:
        source_columns = {
            spec.key: SOURCE_ID,
            **{column.name: f"source_{column.name}" for column in spec.foreign_keys},
        }
        table = Table(spark, f"{path}/{spec.name}")
        table.create(
            ", ".join(
                [spec.ddl, *(f"{name} bigint" for name in source_columns.values())]
            )
        )
        existing_df = table.read().withColumns(
            {name: col(source_name) for name, source_name in source_columns.items()}
        )
        # The join that validates a foreign key also looks up its generated id, which avoids a second shuffle.
        id_lookups = {
            name: df.select(SOURCE_ID, df[0].alias("generated"))
            for name, df in stored_tables.items()
        }
        raw_df = batches[spec.name].withColumnRenamed(SOURCE_ID, spec.key)
        validated_df = checkpoint(validate_rows(raw_df, spec, id_lookups, existing_df))
        outcome_dfs.append(_select_load_outcomes(validated_df, spec))

        fk_renames = {
            f"{column.name}_generated": column.name for column in spec.foreign_keys
        }
        valid_df = validated_df.where("outcome = 'loaded' AND NOT is_stored").select(
            *spec.typed_columns(), *fk_renames
        )
        valid_df = valid_df.withColumnsRenamed(source_columns).withColumnsRenamed(
            fk_renames
        )
        last_id = table.notes().get("last_id", 0)
        new_rows_df = assign_ids(valid_df, spec.key, [SOURCE_ID], last_id + 1)
        table.append(
            new_rows_df.select(existing_df.columns),
            notes={"last_id": last_id + valid_df.count()},
        )
        stored_tables[spec.name] = table.read()
    rejected_df = union_all(outcome_dfs).where("outcome != 'loaded'")
    get_quarantine_table(spark, f"{path}/quarantine").upsert(
        rejected_df.hint("rebalance")
    )
    return stored_tables


def get_quarantine_table(spark: SparkSession, quarantine_dir: str) -> KeyedTable:
    """Return the table of rejected rows from all loads, each as JSON in `raw_row` with its latest rejection reason."""
    return KeyedTable(spark, quarantine_dir, ["table_name", "raw_row"])


def _validate_in_dependency_order(
    raw_tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], database: Database
) -> dict[str, DataFrame]:
    validated_tables, loaded_keys = {}, {}
    for spec in specs:
        existing_df = database.stored_rows(spec.name, spec.ddl)
        validated_df = checkpoint(
            validate_rows(raw_tables[spec.name], spec, loaded_keys, existing_df)
        )
        new_keys_df = validated_df.where("outcome = 'loaded' AND NOT is_stored").select(
            spec.key
        )
        validated_tables[spec.name] = validated_df
        loaded_keys[spec.name] = (
            new_keys_df
            if existing_df is None
            else new_keys_df.unionByName(existing_df.select(spec.key))
        )
    return validated_tables


def _select_load_outcomes(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    raw_row = to_json(struct(spec.names), {"ignoreNullFields": "false"}).alias(
        "raw_row"
    )
    return validated_df.select(
        lit(spec.name).alias("table_name"),
        col(spec.key).alias("id"),
        "outcome",
        "detail",
        "copies",
        raw_row,
    )
