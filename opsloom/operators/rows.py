"""Row-wise operators that require no shuffle."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON or a regex match, evaluating each only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it. Spark
    does not inline through a generator, so the columns are added with a single-row generator.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows where `condition` is true and the rows where it is false or null."""
    return df.where(condition), df.where(~condition | condition.isNull())


def is_expired(timestamp_col: str, now: datetime, days: int) -> Column:
    """Check whether a row's age in whole days exceeds `days`. With `days=7`, a row expires at eight days old."""
    return col(timestamp_col) <= lit(now - timedelta(days=days + 1))


def split_by_retention(
    df: DataFrame, timestamp_col: str, now: datetime, days: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into retained rows and expired rows."""
    expired_df, retained_df = split_by(df, is_expired(timestamp_col, now, days))
    return retained_df, expired_df
