"""Inserts, updates and deletes. Files cannot be changed in place, so each gives new rows to store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import first_per_key


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns that `df` omits. A null in a column that it has stays null."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def exclude_existing_keys(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key is not in `target`."""
    return join_null_safe(
        rows, _find_existing_keys(target, rows, keys), keys, "left_anti"
    )


def select_rows_to_insert(
    new: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The first new row of each key that `target` lacks."""
    firsts = first_per_key(new, keys, order_by)
    return firsts.join(
        _find_existing_keys(target, new, keys), list(keys), "left_anti"
    ).select(new.columns)


def insert_if_absent(
    target: DataFrame, new: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """`target` after inserting `new` such that the first write of a key wins."""
    return target.unionByName(
        select_rows_to_insert(new, target, keys, order_by).select(target.columns)
    )


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Set columns in the rows that match, or in all rows. Every new value is computed from the old row."""
    if unknown := sorted(set(assignments) - set(df.columns)):
        raise ValueError(f"there is no column {', '.join(unknown)} to update")
    if where is None:
        return df.withColumns(dict(assignments))
    return df.withColumns(
        {
            name: when(where, new).otherwise(col(name))
            for name, new in assignments.items()
        }
    )


def is_first_match(df: DataFrame, where: Column, key: str) -> Column:
    """A condition that holds for just the match with the lowest unique `key`, which is looked up now."""
    lowest = df.where(where).agg(F.min(key)).first()[0]
    return lit(False) if lowest is None else col(key).eqNullSafe(lowest)


def update_one(
    df: DataFrame, assignments: Mapping[str, Column], where: Column, key: str
) -> DataFrame:
    """Set columns in the match with the lowest key, if there is a match."""
    return update_where(df, assignments, is_first_match(df, where, key))


def delete_one(df: DataFrame, where: Column, key: str) -> DataFrame:
    """All rows but the match with the lowest key."""
    return df.where(~is_first_match(df, where, key))


def _find_existing_keys(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The keys of `rows` that `target` holds.

    An anti join can broadcast only its right side. Narrowing `target` down first lets a few new
    rows be checked against a huge table without shuffling that table.
    """
    return target.select(*keys).join(
        rows.select(*keys).distinct(), list(keys), "left_semi"
    )
