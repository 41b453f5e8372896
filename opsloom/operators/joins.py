"""Joins that tolerate data skew."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, isnotnull, lit

from opsloom.session import checkpoint

# Size threshold for `broadcast_if_small`, measured on the rows serialized as JSON.
MAX_BROADCAST_BYTES = 32 * 2**20

# Maximum number of rows in the `join_sparse` Bloom filter. Each row holds two 64-bit integers, for 32 MB in total.
MAX_FILTER_WORDS = 2**21

# Target and maximum keys per word, giving false positive rates of about 1% and 50% respectively.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` and add a broadcast hint only if its measured size is within the threshold.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the other side too.
    """
    df = checkpoint(df)
    _, size_bytes = _measure_size(df)
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an `inner`, `left` or `left_anti` join on wide `rows` with few matches, avoiding a shuffle of the rest.

    `lookup_df` is materialized eagerly and broadcast if it is small. Otherwise a Bloom filter of its keys is
    broadcast and only the rows that pass it are shuffled; `left` and `left_anti` joins then scan `rows` twice.
    Falls back to a full shuffle, with the same result, if there are too many keys or the key types differ.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"unsupported kind of join: {how}")
    lookup_df = checkpoint(lookup_df)
    row_count, size_bytes = _measure_size(lookup_df)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, how)
    if (
        row_count > _MAX_KEYS_PER_WORD * MAX_FILTER_WORDS
        or rows.select(key).dtypes != lookup_df.select(key).dtypes
    ):
        return rows.join(lookup_df, key, how)
    bloom, may_match = _build_bloom_filter(
        lookup_df, key, min(math.ceil(row_count / _KEYS_PER_WORD), MAX_FILTER_WORDS)
    )
    joined = rows.join(bloom, may_match, "left_semi").join(lookup_df, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        rows.join(bloom, may_match, "left_anti"), allowMissingColumns=True
    )


def join_null_safe(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `lookup_df` to `rows` using null-safe equality on `keys` and the optional `where` condition.

    Use this when `lookup_df` is aggregated by the join keys. A plain join would reuse the
    aggregate's partitioning, but AQE only splits skewed partitions when both sides come directly
    from a shuffle. Null-safe keys force that shuffle on `lookup_df`. Spark still broadcasts it
    if its runtime size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())


def mark_existing(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `lookup_df`. Null keys never match."""
    existing_keys = (
        lookup_df.select(*keys).dropna().distinct().withColumn(flag_col, lit(True))
    )
    return join_null_safe(rows, existing_keys, keys).withColumn(
        flag_col, isnotnull(flag_col)
    )


def with_child_count(
    parents: DataFrame, children: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the number of child rows matching each parent's key, or zero if there are none.

    Children are aggregated before the join, so each key contributes one row however many children it has.
    """
    counts = children.groupBy(key).agg(count("*").alias(name))
    return parents.join(counts, key, "left").fillna(0, [name])


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Uses a join, since a window would put a whole group in one task."""
    return join_null_safe(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the size in bytes of the rows serialized as JSON."""
    return df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()


def _build_bloom_filter(
    df: DataFrame, key: str, words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of at most `words` rows and a join condition on `key` that every key in `df` satisfies.

    The low 18 bits of a key's hash select three bits within a word, and the remaining bits select the word.
    """
    key_hash = f"xxhash64(`{key}`)"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return broadcast(bloom), expr(
        f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"
    )
