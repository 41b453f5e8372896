"""Helpers for reading, keying and repartitioning corpus tables."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from opsloom.operators.joins import join_sparse

# Key used to join results back to their source documents.
DOC_KEY = "doc_key"
DOC_KEY_DDL = f"{DOC_KEY} struct<doc_id: long, text_hash: long>"

# Limits for `repartition_if_small`: the largest input it shuffles, and the target minimum size per task.
MAX_REPARTITION_BYTES = 256 * 2**20
MIN_TASK_BYTES = 2**19


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_key() -> Column:
    """Build a non-null composite key from the id and text hash, which distinguishes texts that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_key`, `doc_id`, a non-null `text` and `extra_cols` to avoid clashes with internal columns."""
    selected_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return repartition_if_small(selected_df).select(doc_key().alias(DOC_KEY), "*")


def nest_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc_key` and a `row` struct of all input columns, nested to avoid clashes with internal columns."""
    return docs.select(doc_key().alias(DOC_KEY), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_key`, preserving all columns of `docs`."""
    return join_sparse(
        nest_with_doc_key(docs), excluded_df.select(DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether a row is in holdout `fold`, by CRC-32 of its id string modulo `num_folds`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files, which would otherwise leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > MAX_REPARTITION_BYTES:
        return df
    num_partitions = min(parallelism, math.ceil(size_bytes / MIN_TASK_BYTES))
    return (
        df.repartition(num_partitions)
        if 0 < len(df.inputFiles()) < num_partitions
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
