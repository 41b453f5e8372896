"""Skew-tolerant running aggregates and other ordered window calculations.

A window partitioned by key is bottlenecked by its largest key. `Ordering` samples the data and
range-partitions each hot key into consecutive slices. Windows then run per slice, and each slice
receives the state of the preceding slices as one small carry row. Keys of normal size are never
split and add no overhead.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import IntegralType, TimestampType

from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import top_k

SLICE_COLUMN = "_slice"

# Minimum planned slice size. A key is split only if it spans several slices.
MIN_SLICE_ROWS_SETTING = "spark.opsloom.minSliceRows"
MIN_SLICE_ROWS = 25_000
MIN_SLICES_PER_KEY = 4

# Plan more slices if they would exceed this size, because a task may hold an entire slice in memory.
MAX_SLICE_ROWS = 4_000_000

# Using many slices per shuffle partition balances the tasks. MAX_SLICES bounds both the sample
# collected to the driver and the number of broadcast carry rows.
SLICES_PER_PARTITION = 16
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 8

# Approximate number of rows left in a minimum-size slice after the initial downsampling.
THINNED_SLICE_ROWS = 500

# Maps each running aggregate to its Spark function and a function that merges in the carry from preceding slices.
_AGGREGATES = {
    "sum": (F.sum, lambda current, carry: coalesce(current + carry, current, carry)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class Ordering:
    """The sort order within each key, and the split points (`cuts`) that divide hot keys into slices.

    The `order_by` columns must be non-null integers or timestamps. Each split point is a key hash
    followed by values of these columns. Split points only affect load balancing, never results, so
    an ordering can be fitted on a similar DataFrame that is cheaper to compute.

    Results retain `SLICE_COLUMN` so that chained calculations share one shuffle.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    cuts: Sequence[Sequence[int]] = ()

    def __post_init__(self) -> None:
        if len(self.cuts) > MAX_SLICES:
            raise ValueError(
                f"{len(self.cuts)} cuts are too many to broadcast; the most is {MAX_SLICES}"
            )

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordering":
        """Compute split points from a bounded sample, taken in one pass over the key and sort columns.

        A second pass takes a larger sample if the session has too few shuffle partitions for the row count.
        """
        if SLICE_COLUMN in df.columns:
            raise ValueError(
                f"the rows are sliced for another ordering; drop {SLICE_COLUMN} first"
            )
        conf = df.sparkSession.conf
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        )
        min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))

        downsample_factor = 1 + min_rows // THINNED_SLICE_ROWS
        row_count, sample = cls(keys, order_by)._sample(
            df, num_slices * SAMPLES_PER_SLICE, downsample_factor
        )
        if (
            required_slices := min(MAX_SLICES, math.ceil(row_count / MAX_SLICE_ROWS))
        ) > num_slices:
            num_slices = required_slices
            row_count, sample = cls(keys, order_by)._sample(
                df, num_slices * SAMPLES_PER_SLICE, downsample_factor
            )
        step = math.ceil(
            len(sample) * max(1 / num_slices, min_rows / max(row_count, 1))
        )
        samples_by_key = [
            list(points)
            for _, points in groupby(sorted(sample), key=lambda point: point[0])
        ]
        hot_key_samples = [
            points
            for points in samples_by_key
            if len(points) >= MIN_SLICES_PER_KEY * step
        ]
        return cls(
            keys,
            order_by,
            [cut for points in hot_key_samples for cut in points[step::step]],
        )

    def is_cut(self) -> Column:
        """Return a predicate for rows whose key is split into slices."""
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in sorted({cut[0] for cut in self.cuts})
        )
        return expr(f"{self._key_hash()} IN ({hashes})" if hashes else "false")

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, a slice ID that is non-decreasing in sort order within each key."""
        if SLICE_COLUMN in df.columns:
            return df
        # Binary search for the number of split points at or before the row.
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        slice_id = expr(f"""
            aggregate(from_json('{json.dumps(steps)}', 'array<int>'), 0, (passed, step) -> if(
                get(from_json('{json.dumps(self.cuts)}', 'array<array<bigint>>'), passed + step - 1)
                    <= array({", ".join(self._position(df))}),
                passed + step,
                passed))""")
        return df.withColumn(
            SLICE_COLUMN,
            when(self.is_cut(), slice_id).otherwise(0) if self.keys else slice_id,
        )

    def running(
        self,
        df: DataFrame,
        name: str,
        agg_name: Literal["sum", "min", "max"],
        value: Column,
        *,
        inclusive: bool = True,
        backward: bool = False,
    ) -> DataFrame:
        """Add a running aggregate of `value` within each key, in reverse order if `backward`.

        The current row is included if `inclusive`. Nulls are ignored, and an empty frame yields null.
        """
        aggregate, combine = _AGGREGATES[agg_name]
        sliced_df = self.sliced(df)
        running_window = self.within_slice(backward).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        result = sliced_df.withColumn(name, aggregate(value).over(running_window))
        if not self.cuts:
            return result

        totals = (
            sliced_df.where(self.is_cut())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(aggregate(value).alias("_total"))
        )
        carry_window = self._across_slices(backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        result = self._with_carry(
            result, totals, aggregate("_total").over(carry_window)
        )
        return result.withColumn(name, combine(col(name), col("_carry"))).drop("_carry")

    def lag(
        self, df: DataFrame, name: str, value: Column, offset: int = 1
    ) -> DataFrame:
        """Add `value` from `offset` rows earlier within the same key, or null if there is no such row."""
        sliced_df = self.sliced(df)
        result = sliced_df.withColumn(
            name, F.lag(value, offset).over(self.within_slice())
        )
        if not self.cuts or not offset:
            return result

        slice_keys = [*self.keys, SLICE_COLUMN]
        hot_df = sliced_df.where(self.is_cut()).select(
            *slice_keys, *self.order_by, value.alias("_value")
        )
        tails = (
            top_k(
                hot_df, slice_keys, [desc(column) for column in self.order_by], offset
            )
            .groupBy(*slice_keys)
            .agg(
                expr(
                    "sort_array(collect_list(struct(position, _value)))._value AS _tail"
                )
            )
        )
        newest_first = flatten(
            collect_list("_tail").over(self._across_slices(True).rowsBetween(1, offset))
        )
        result = result.withColumn("_place", row_number().over(self.within_slice()))
        return (
            self._with_carry(result, tails, newest_first)
            .withColumn(
                name,
                expr(
                    f"if(_place > {offset}, `{name}`, get(_carry, {offset} - _place))"
                ),
            )
            .drop("_carry", "_place")
        )

    def within_slice(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        direction = desc if backward else asc
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order_by)
        )

    def _sample(
        self, df: DataFrame, limit: int, downsample_factor: int
    ) -> tuple[int, list[tuple[int, ...]]]:
        """Return the estimated row count and the sort keys of up to `limit` sampled rows.

        Takes the row with the lowest hash from each hash bucket, so no row count is needed up front.
        Rows are downsampled first to avoid evaluating an expensive key for every row.
        """
        sort_exprs = self._position(df)
        buckets = (
            df.where(
                f"pmod(hash({', '.join(sort_exprs[1:])}), {downsample_factor}) = 0"
            )
            .selectExpr(*(f"{sql} AS p{index}" for index, sql in enumerate(sort_exprs)))
            .selectExpr("*", "xxhash64(*) AS draw")
            .groupBy(expr(f"pmod(draw, {limit})"))
            .agg(
                expr("count(*) AS size"),
                *(expr(f"min_by(p{index}, draw)") for index in range(len(sort_exprs))),
            )
            .collect()
        )
        return downsample_factor * sum(bucket.size for bucket in buckets), [
            bucket[2:] for bucket in buckets
        ]

    def _across_slices(self, backward: bool) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            desc(SLICE_COLUMN) if backward else SLICE_COLUMN
        )

    def _with_carry(
        self, rows: DataFrame, slice_summaries: DataFrame, carry: Column
    ) -> DataFrame:
        # Safe to broadcast: one row per slice of a hot key, so at most 2 * MAX_SLICES rows regardless of input size.
        carry_df = slice_summaries.select(
            *self.keys, SLICE_COLUMN, carry.alias("_carry")
        )
        return join_null_safe(rows, broadcast(carry_df), [*self.keys, SLICE_COLUMN])

    def _key_hash(self) -> str:
        return (
            f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
            if self.keys
            else "0L"
        )

    def _position(self, df: DataFrame) -> list[str]:
        sort_exprs = [self._key_hash()]
        for name in self.order_by:
            data_type = df.schema[name].dataType
            if not isinstance(data_type, (IntegralType, TimestampType)):
                raise TypeError(
                    f"cannot order by {name}, which is of type {data_type.simpleString()}"
                )
            sort_exprs.append(
                f"bigint(`{name}`)"
                if isinstance(data_type, IntegralType)
                else f"unix_micros(`{name}`)"
            )
        return sort_exprs


def assign_ids(
    df: DataFrame, name: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign consecutive IDs in `order_by` order, beginning at `start`."""
    numbered = Ordering.fit(df, [], order_by).running(df, name, "sum", lit(1))
    return numbered.withColumn(name, col(name) + (start - 1)).drop(SLICE_COLUMN)


def with_failure_streaks(
    df: DataFrame, ordering: Ordering, failures: Column
) -> DataFrame:
    """Add consecutive failure counts through the current row (`streak`) and the previous row (`streak_before`).

    `failures` is the row's failure count. A value of 0 marks a success and resets the streak.
    """
    result = ordering.running(df, "_failures", "sum", failures)
    total_at_success = when(failures == 0, col("_failures"))
    result = ordering.running(
        result, "_forgiven", "max", total_at_success, inclusive=False
    )
    failures_since_reset = expr("_failures - coalesce(_forgiven, 0)")
    return result.withColumns(
        {
            "streak": when(failures > 0, failures_since_reset).otherwise(0),
            "streak_before": failures_since_reset - failures,
        }
    ).drop("_failures", "_forgiven")
