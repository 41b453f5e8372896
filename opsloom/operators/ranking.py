"""Top-k selection per group.

Spark applies a `row_number` limit both before and after the shuffle, so each input partition
shuffles at most `k` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import dense_rank, desc, row_number, spark_partition_id

# Number of salt buckets used to distribute a row's duplicates across tasks before deduplication.
_NUM_SALT_BUCKETS = 64


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position` column."""
    return _filter_by_rank(df, keys, order_by, k, row_number(), "position")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return _filter_by_rank(df, keys, order_by, 1, row_number(), "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, such as its current value in a change log."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def recent(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the latest `n` distinct rows of each group, numbered oldest first in a `position` column.

    Rows that tie on `order_by` must be exact duplicates. Only the top-ranked candidates are
    deduplicated, which avoids shuffling the entire input.
    """
    newest_first = [desc(name) for name in order_by]
    salted = df.withColumn("_spread", spark_partition_id() % _NUM_SALT_BUCKETS)
    candidates = _filter_by_rank(
        salted, [*keys, "_spread"], newest_first, n, dense_rank(), "_rank"
    )
    latest = top_k(candidates.select(df.columns).distinct(), keys, newest_first, n)
    return latest.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: Column,
    name: str,
) -> DataFrame:
    return df.withColumn(
        name, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).where(f"{name} <= {k:d}")
