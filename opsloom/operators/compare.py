"""Row counts, diffs and reconciliation checks for whole tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first, lit

from opsloom.operators.rows import compute_once, union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between `source` (`source_rows`) and `target` (`copy_rows`)."""
    return _count_occurrences(source, target).where("source_rows != copy_rows")


def verify_restore(
    sources: Mapping[str, DataFrame], restored: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per table on either side, reporting whether the restored table matches its source.

    Full rows are compared, including duplicate counts. If a table exists on only one side or the schemas
    differ, no rows match. `next_id` is the maximum restored value of the first column plus one.
    """
    return union_all(
        _verify_table(name, sources.get(name), restored.get(name))
        for name in {**sources, **restored}
    )


def diff_snapshots(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], properties_col: str
) -> DataFrame:
    """Diff two snapshots on the non-null map `properties_col`. Rows sharing a key in a snapshot must be duplicates.

    Returns a `status` per key (IN_SYNC, MODIFIED, ADDED or DELETED) and, for keys on both sides, an
    array of `changes` with `property`, `expected_value` and `current_value`.
    """
    combined = expected.select(
        *keys, col(properties_col).alias("expected")
    ).unionByName(
        actual.select(*keys, col(properties_col).alias("actual")),
        allowMissingColumns=True,
    )
    # A single aggregation both deduplicates the rows and pairs the two sides.
    paired = combined.groupBy(*keys).agg(
        *(first(side, True).alias(side) for side in ("expected", "actual"))
    )
    changes = expr("""filter(
        map_values(map_zip_with(expected, actual, (property, expected_value, current_value) ->
            struct(property, expected_value, current_value))),
        change -> NOT change.expected_value <=> change.current_value)""")
    status = expr(
        """CASE WHEN actual IS NULL THEN 'DELETED' WHEN expected IS NULL THEN 'ADDED'
                            WHEN size(changes) > 0 THEN 'MODIFIED' ELSE 'IN_SYNC' END AS status"""
    )
    return compute_once(paired, changes=changes).select(*keys, status, "changes")


def _count_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    combined = source.selectExpr("*", "true AS _original").unionByName(
        target.selectExpr("*", "false AS _original")
    )
    return combined.groupBy(source.columns).agg(
        expr("count_if(_original) AS source_rows"),
        expr("count_if(NOT _original) AS copy_rows"),
    )


def _verify_table(
    table_name: str, source: DataFrame | None, restored: DataFrame | None
) -> DataFrame:
    schemas_match = (
        source is not None and restored is not None and source.dtypes == restored.dtypes
    )
    source = restored.limit(0) if source is None else source
    restored = source.limit(0) if restored is None else restored
    if not schemas_match:
        source, restored = (
            df.selectExpr(
                f"try_cast(string(`{df.columns[0]}`) AS bigint) AS id",
                f"{side} AS side",
            )
            for side, df in enumerate([source, restored])
        )
    totals = _count_occurrences(source, restored).selectExpr(
        "coalesce(sum(source_rows), 0) AS source_rows",
        "coalesce(sum(copy_rows), 0) AS restored_rows",
        "coalesce(sum(greatest(source_rows - copy_rows, 0)), 0) AS missing_rows",
        "coalesce(sum(greatest(copy_rows - source_rows, 0)), 0) AS extra_rows",
        f"try_add(coalesce(max(try_cast(`{source.columns[0]}` AS bigint)) FILTER (WHERE copy_rows > 0), 0), 1) next_id",
    )
    verified = lit(schemas_match) & expr("missing_rows = 0 AND extra_rows = 0")
    return totals.select(
        lit(table_name).alias("table_name"), "*", verified.alias("verified")
    )
