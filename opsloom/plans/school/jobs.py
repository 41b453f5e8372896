"""Jobs for the institutions, classes, children and parents tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opsloom.operators.compare import row_counts, verify_restore
from opsloom.operators.rows import union_all
from opsloom.plans import defaults
from opsloom.plans.school import masking, quality, reports
from opsloom.plans.school.backup import run_backup
from opsloom.plans.school.tables import (
    TABLE_SPECS,
    Tables,
    read_school_tables,
    read_tables_with_all_columns,
)
from opsloom.session import run_in_parallel, new_scratch_dir
from opsloom.sources.database import Database
from opsloom.sources.inputs import read_as_stored, read_table
from opsloom.sources.loading import SOURCE_ID, load_tables, load_with_generated_ids
from opsloom.sources.snapshots import SnapshotError, Snapshots
from opsloom.sources.tables import Table, replace_tables
from opsloom.sources.textlog import TextLog


def school_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw rows into four tables, and quarantine every row that violates a constraint.

    Writes `database` and `quarantine`. Returns the load outcome for each id: loaded, repeated_id,
    bad_column or orphan. With `strict`, any invalid row fails the load and nothing is written.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    target_db = Database(spark, f"{output_dir}/database", database)
    return load_tables(
        read_school_tables(spark, data_dir),
        list(TABLE_SPECS.values()),
        target_db,
        f"{output_dir}/quarantine",
        strict,
    )


def school_load_generated_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the raw rows with sequential surrogate keys, assigned in source id order, and remap the foreign keys.

    Writes the four tables and `quarantine`; later runs continue the id sequences. Returns the `id`,
    `source_id` and foreign keys of every stored row.
    """
    raw_tables = read_school_tables(spark, data_dir)
    batches = {
        name: raw_tables[name].withColumnRenamed(spec.key, SOURCE_ID)
        for name, spec in TABLE_SPECS.items()
    }
    loaded_tables = load_with_generated_ids(
        batches, list(TABLE_SPECS.values()), output_dir or new_scratch_dir(spark)
    )

    def select_keys(name: str) -> DataFrame:
        foreign_keys = {
            column.name: col(column.name) for column in TABLE_SPECS[name].foreign_keys
        }
        null_id = lit(None).cast("bigint")
        ref_columns = (
            foreign_keys.get(f"{entity}_id", null_id).alias(f"{entity}_ref")
            for entity in ("institution", "class", "child")
        )
        primary_key = col(TABLE_SPECS[name].key).alias("id")
        return loaded_tables[name].select(
            lit(name).alias("table_name"), primary_key, SOURCE_ID, *ref_columns
        )

    return union_all(map(select_keys, TABLE_SPECS))


def school_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table as a post-load sanity check."""
    return row_counts(
        {
            name.capitalize(): df
            for name, df in read_school_tables(spark, data_dir).items()
        }
    )


def school_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column constraint violations: values that are null, too long, not allowed, invalid dates or out of range."""
    return quality.count_column_violations(read_school_tables(spark, data_dir))


def school_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    return quality.find_duplicate_ids(read_school_tables(spark, data_dir))


def school_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values that have no match in the referenced table."""
    return quality.find_orphan_references(read_school_tables(spark, data_dir))


def children_class_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children whose class belongs to a different institution, which no foreign key prevents."""
    return quality.find_class_mismatches(
        **read_school_tables(spark, data_dir, "children", "classes")
    )


def children_age_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Recompute stored ages from birth dates.

    Writes the full updated table to `children`. Returns each row's age and whether it changed.
    """
    children = read_as_stored(spark, data_dir, "children")
    updated = quality.refresh_ages(children.selectExpr("*", "age AS _old_age"), today)
    Table(spark, f"{output_dir or new_scratch_dir(spark)}/children").replace(
        updated.drop("_old_age")
    )
    return updated.selectExpr(
        "child_id", "birth_date", "age", "age IS DISTINCT FROM _old_age AS changed"
    )


def children_enrollment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every child with their institution, class and direction of study."""
    return reports.build_enrollment_report(
        **read_school_tables(spark, data_dir, "children", "institutions", "classes")
    )


def parent_tuition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parent with their child and the tuition fee."""
    return reports.build_tuition_report(
        **read_school_tables(spark, data_dir, "parents", "children")
    )


def institution_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every institution with its address and child count, including those with no children."""
    return reports.child_counts(
        **read_school_tables(spark, data_dir, "institutions", "children")
    )


def enrollment_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children by institution type, direction of study and enrollment year."""
    return reports.count_enrollments(
        **read_school_tables(spark, data_dir, "children", "institutions", "classes")
    )


def tuition_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tuition per institution, counting each child once regardless of how many parents they have."""
    return reports.compute_tuition_totals(
        **read_school_tables(spark, data_dir, "institutions", "children", "parents")
    )


def school_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = defaults.NIGHTLY_BACKUP_TIME,
    keep_days: int = 7,
    label: str = "school",
) -> DataFrame:
    """Create a compressed snapshot of the four unmodified tables, named after `now`.

    Writes to `snapshots`, then expires snapshots older than `keep_days` full days. Every run, successful or
    not, appends to the text log `backup_log`, using `label` as the source name. Returns the manifest.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    snapshots = Snapshots(spark, f"{output_dir}/snapshots")
    log = TextLog(spark, f"{output_dir}/backup_log")
    return snapshots.manifest(
        run_backup(spark, data_dir, label, snapshots, log, now, keep_days)
    )


def school_restore_verify(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = defaults.NIGHTLY_BACKUP_TIME,
) -> DataFrame:
    """Test recovery: restore the snapshot for `now`, creating it if needed, and compare it with the source.

    Writes `snapshots` and the `restored` database. Returns one verification result per table.
    """
    source_tables = read_tables_with_all_columns(spark, data_dir)
    return verify_restore(
        source_tables,
        _back_up_and_restore(
            spark, source_tables, output_dir or new_scratch_dir(spark), now
        ),
    )


def school_mask_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a copy of the four tables with names, addresses and fees masked, for non-production use.

    Writes `masked`. Returns the masked values as written.
    """
    masked_tables = masking.mask_tables(read_school_tables(spark, data_dir), seed)
    written_tables = replace_tables(
        spark, f"{output_dir or new_scratch_dir(spark)}/masked", masked_tables
    )
    return masking.collect_masked_columns(
        written_tables["institutions"],
        written_tables["children"],
        written_tables["parents"],
    )


def masked_family_report(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Join the masked tables to show that masking preserves referential integrity and removes all real names."""
    tables = read_school_tables(spark, data_dir, "children", "institutions", "parents")
    return reports.build_family_report(**masking.mask_tables(tables, seed))


def masked_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many children are still uniquely identifiable from the unmasked columns."""
    return masking.compute_reidentification_risk(
        read_table(spark, data_dir, "children")
    )


def school_load_to_masked_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = defaults.NIGHTLY_BACKUP_TIME,
    seed: int = 0,
) -> DataFrame:
    """Run the full pipeline from raw rows to a masked copy: load, report, back up, restore, verify and mask.

    Writes `database`, `quarantine`, `reports`, `snapshots`, `restored` and `masked`, and fails
    before masking if the restored tables differ from the loaded ones. Every stage is idempotent,
    so the job is safe to rerun after an interruption. Returns the family report for the masked copy.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    school_load(spark, data_dir, output_dir=output_dir)
    loaded_tables = Database(spark, f"{output_dir}/database").tables()
    institutions, classes, children, parents = (
        loaded_tables[name] for name in TABLE_SPECS
    )
    standard_reports = {
        "enrollment": reports.build_enrollment_report(children, institutions, classes),
        "tuition": reports.build_tuition_report(parents, children),
        "child_counts": reports.child_counts(institutions, children),
    }
    restored_tables, _ = run_in_parallel(
        spark,
        [
            partial(_back_up_and_restore, spark, loaded_tables, output_dir, now),
            partial(replace_tables, spark, f"{output_dir}/reports", standard_reports),
        ],
    )
    if (
        mismatches := verify_restore(loaded_tables, restored_tables)
        .where("NOT verified")
        .select("table_name")
        .collect()
    ):
        raise SnapshotError(
            f"the restored copy differs in {', '.join(sorted(row.table_name for row in mismatches))}"
        )

    masked_tables = replace_tables(
        spark, f"{output_dir}/masked", masking.mask_tables(restored_tables, seed)
    )
    return reports.build_family_report(
        masked_tables["children"],
        masked_tables["institutions"],
        masked_tables["parents"],
    )


def _back_up_and_restore(
    spark: SparkSession, tables: Tables, output_dir: str, now: datetime
) -> Tables:
    snapshots = Snapshots(spark, f"{output_dir}/snapshots")
    database = Database(spark, f"{output_dir}/restored")
    snapshots.restore(snapshots.take(tables, now), database)
    return database.tables()
