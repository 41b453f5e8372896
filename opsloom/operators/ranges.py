"""Range joins implemented as equi-joins.

Spark executes `point BETWEEN lo AND hi` as a nested loop join. Here each range is decomposed into
aligned blocks of 2^level integers, at most two per level, and each point probes the one block that
contains it at each level in use. The join produces no false positives and no duplicate pairs.

Ranges are rows with inclusive integer bounds in the columns `lo` and `hi`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit

from opsloom.functions.network import cidr_size, cidr_start
from opsloom.operators.joins import join_null_safe, with_group_aggregates
from opsloom.operators.ordered import Ordering
from opsloom.operators.rows import compute_once
from opsloom.session import checkpoint

BLOCK_COLUMNS = ["level", "block"]


def with_cidr_range(df: DataFrame, cidr_col: str = "cidr") -> DataFrame:
    """Add a CIDR's `lo` and `hi` bounds (null if invalid) and `aligned`, true if it is valid with no host bits set."""
    parsed = compute_once(df, lo=cidr_start(cidr_col), _size=cidr_size(cidr_col))
    return parsed.selectExpr(
        "*", "lo + _size - 1 AS hi", "lo % _size <=> 0 AS aligned"
    ).drop("_size")


def split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range into maximal aligned blocks, returning one row per block."""
    return (
        ranges.where("lo <= hi")
        .selectExpr("*", "explode(sequence(0, length(bin(hi - lo + 1)) - 1)) AS level")
        .selectExpr(
            "*",
            "-shiftright(-lo, level) AS _first",
            "shiftright(hi + 1, level) - 1 AS _last",
        )
        .where("_first <= _last")
        # Keep only unpaired boundary blocks; the rest merge into blocks at the next level.
        .selectExpr(
            "*",
            "explode(array(if(_first % 2 != 0, _first, NULL), if(_last % 2 = 0, _last, NULL))) block",
        )
        .where("block IS NOT NULL")
        .drop("_first", "_last")
    )


def join_blocks(
    points: DataFrame,
    point_col: str,
    blocks: DataFrame,
    *,
    keys: Sequence[str] = (),
    where: Column | None = None,
    keep_points: bool = False,
) -> DataFrame:
    """Join each row of `points` to the blocks that contain its `point_col`, match on `keys` and satisfy `where`.

    With `keep_points`, every input row appears at least once. Each may produce one extra row with
    null block columns, even if it also has matches.
    """
    # There are at most 64 levels, and each point probes only those used by blocks with the same keys.
    levels = blocks.groupBy(*keys).agg(collect_set("level").alias("_levels"))
    if keys:
        points = join_null_safe(
            points, levels, keys, "left" if keep_points else "inner"
        )
    else:
        points = points.withColumn("_levels", lit(sorted(levels.first()[0]) or [0]))
    probes = points.selectExpr(
        "* EXCEPT (_levels)", "posexplode_outer(_levels) AS (_try, level)"
    ).selectExpr("*", f"shiftright(`{point_col}`, level) AS block")
    if not keep_points:
        return join_null_safe(
            probes, blocks, [*keys, *BLOCK_COLUMNS], "inner", where
        ).drop("_try")
    pairs = join_null_safe(
        probes,
        blocks.withColumn("_matched", lit(True)),
        [*keys, *BLOCK_COLUMNS],
        "left",
        where,
    )
    return pairs.where("_matched OR coalesce(_try, 0) = 0").drop("_matched", "_try")


def find_overlaps(ranges: DataFrame, key: str) -> DataFrame:
    """Return each pair of overlapping ranges (`first_id` < `second_id`) with the `lo` and `hi` of their intersection.

    Two ranges overlap if and only if one starts inside the other, so the cost scales with the output size.
    """
    starts = ranges.selectExpr(
        f"`{key}` AS inner_id", "lo AS inner_lo", "hi AS inner_hi"
    )
    blocks = split_into_aligned_blocks(
        ranges.selectExpr(f"`{key}` AS outer_id", "lo", "hi")
    )
    pairs = join_blocks(
        starts, "inner_lo", blocks, where=expr("lo < inner_lo OR outer_id < inner_id")
    )
    return pairs.selectExpr(
        "least(inner_id, outer_id) AS first_id",
        "greatest(inner_id, outer_id) AS second_id",
        "inner_lo AS lo",
        "least(inner_hi, hi) AS hi",
    )


def with_overlap_groups(ranges: DataFrame, key: str) -> DataFrame:
    """Assign each range to its group of transitively overlapping ranges.

    Adds `group_id` (the lowest key), `group_size`, `group_lo` and `group_hi`. Avoids pairwise comparison
    by scanning the ranges in start order: a range begins a new group if no earlier range overlaps it.
    """
    ordering = Ordering.fit(ranges, [], ["lo"])
    starts = ranges.groupBy("lo").agg(
        F.max("hi").alias("hi"), F.min(key).alias("id"), count("*").alias("size")
    )
    starts = ordering.running(starts, "reach", "max", col("hi"), inclusive=False)
    starts = checkpoint(
        ordering.running(starts, "group_lo", "max", expr("if(reach >= lo, NULL, lo)"))
    )
    aggregates = map(
        expr, ["min(id) AS group_id", "sum(size) AS group_size", "max(hi) AS group_hi"]
    )
    groups = with_group_aggregates(starts, ["group_lo"], *aggregates)
    return join_null_safe(
        ranges,
        groups.select("lo", "group_id", "group_size", "group_lo", "group_hi"),
        ["lo"],
        "inner",
    )
