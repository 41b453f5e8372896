"""Compute the reading order (preorder) of reply trees using joins, for threads of any size or depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from opsloom.operators.joins import with_group_aggregates
from opsloom.operators.ordered import SLICE_COLUMN, Ordering
from opsloom.operators.rows import union_all
from opsloom.session import stage_to_parquet


def compute_reading_order(messages: DataFrame) -> DataFrame:
    """Return `thread`, `number` and the zero-based preorder `position` and `depth` of each message.

    Messages in a `thread` must be numbered consecutively from 1, and all but the first must have a `parent`
    with a lower number. Siblings are ordered by number. Linear threads, where every message replies to the
    previous one, are already in order. For branching threads, the Euler tour is built as a linked list of
    enter and exit steps, and pointer jumping computes its prefix sums in a logarithmic number of passes.
    """
    with_thread_stats = with_group_aggregates(
        messages.select("thread", "number", "parent"),
        ["thread"],
        expr("2 * count(*) AS length"),
        expr("count_if(parent != number - 1) > 0 AS branches"),
    )
    with_thread_stats = stage_to_parquet(with_thread_stats)
    linear_threads = with_thread_stats.where("NOT branches")
    resolved_dfs = [
        linear_threads.selectExpr(
            "thread", "2 * number AS step", "number AS entered", "number AS depth"
        )
    ]
    steps = stage_to_parquet(_build_euler_tour(with_thread_stats.where("branches")))
    jump_distance = 1
    max_tour_length = steps.agg(F.max("length")).first()[0] or 0
    while jump_distance < max_tour_length:
        steps = stage_to_parquet(
            _pointer_jump(steps.where(col("length") > jump_distance))
        )
        jump_distance = 2 * jump_distance
        resolved_dfs.append(
            steps.where(col("length") <= jump_distance).select(resolved_dfs[0].columns)
        )
    enter_steps = union_all(resolved_dfs).where("step % 2 = 0")
    return enter_steps.selectExpr(
        "thread",
        "step div 2 AS number",
        "entered - 1 AS position",
        "depth - 1 AS depth",
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build the tour steps: 2n enters message n, 2n + 1 exits it, and `before` points to the previous step."""
    sibling_ordering = Ordering.fit(messages, ["thread", "parent"], ["number"])
    last_replies = messages.groupBy("thread", col("parent").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    return (
        sibling_ordering.lag(messages, "elder", col("number"))
        .drop(SLICE_COLUMN)
        .join(last_replies, ["thread", "number"], "left")
        .selectExpr(
            "thread",
            "length",
            """stack(2,
                2 * number, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
                2 * number + 1, coalesce(2 * last_reply + 1, 2 * number), 0L, -1L
            ) AS (step, before, entered, depth)""",
        )
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass: each step adds its predecessor's partial sums and takes over its pointer."""
    # Steps with no predecessor get unique, non-matching join keys to avoid skew on a null key.
    join_condition = expr(
        "own.thread = earlier.thread AND coalesce(own.before, -own.step) = earlier.step"
    )
    return (
        steps.alias("own")
        .join(steps.alias("earlier"), join_condition, "left")
        .selectExpr(
            "own.thread",
            "own.length",
            "own.step",
            "earlier.before",
            "own.entered + coalesce(earlier.entered, 0) AS entered",
            "own.depth + coalesce(earlier.depth, 0) AS depth",
        )
    )
