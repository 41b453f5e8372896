"""Burst detection: find many events with the same key in a short time window.

Events are rows with a timestamp `ts` and a unique integer ID that breaks timestamp ties.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    row_number,
    struct,
    unix_micros,
)

from opsloom.functions.clock import to_microseconds
from opsloom.operators.graph import traverse_chains
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ordered import SLICE_COLUMN, Ordering
from opsloom.session import checkpoint

# Pickle this module's task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trailing_counts(
    events: DataFrame,
    keys: Sequence[str],
    id_col: str,
    window: timedelta,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add a per-key count of the events matching `condition` in each event's trailing `window`, bounds inclusive.

    A sliding window frame recounts its rows for every event, which is quadratic in a dense burst.
    This uses a sweep line instead: each matching event emits +1 at its timestamp and -1 one `window`
    later, and every event reads the running sum at its own timestamp.
    """
    sweep_points = expr(
        f"""inline(array(
        named_struct('_at', unix_micros(ts), '_turn', 0, '_change', 1),
        named_struct('_at', unix_micros(ts), '_turn', 1, '_change', 0),
        named_struct('_at', unix_micros(ts) + {to_microseconds(window)}, '_turn', 2, '_change', -1)))"""
    )
    deltas = events.select("*", sweep_points).where(expr("_change = 0") | condition)
    ordering = Ordering.fit(deltas, keys, ["_at", "_turn", id_col])
    running_totals = ordering.running(deltas, output_col, "sum", col("_change"))
    return running_totals.where("_change = 0").select(*events.columns, output_col)


def detect_bursts(
    events: DataFrame,
    keys: Sequence[str],
    id_col: str,
    threshold: int,
    window: timedelta,
    cooldown: timedelta,
) -> DataFrame:
    """Return the events that trigger an alert by bringing their key to `threshold` events within `window`.

    Events during the `cooldown` after an alert are ignored, and counting then restarts from zero.

    Every event that completes a burst is a candidate, with an interval from the burst's first event
    (`_opened`) to the end of the cooldown (`_until`). It becomes an alert if that interval does not
    overlap the previous alert's. This depends on earlier alerts, so no window function can express it.
    """
    if threshold < 1 or cooldown <= timedelta(0):
        raise ValueError("threshold and cooldown must be positive")
    ordering = Ordering.fit(events, keys, ["ts", id_col])
    candidates = (
        ordering.lag(events, "_opened", unix_micros("ts"), threshold - 1)
        .where(f"unix_micros(ts) - _opened <= {to_microseconds(window)}")
        .selectExpr("*", f"unix_micros(ts) + {to_microseconds(cooldown)} AS _until")
    )
    if ordering.cuts:
        candidates = _drop_cross_slice_overlaps(checkpoint(candidates), ordering)
    sorted_df = candidates.withColumn(
        "_starts", row_number().over(ordering.within_slice()) == 1
    )
    sorted_df = sorted_df.sortWithinPartitions(*keys, SLICE_COLUMN, "ts", id_col)
    return sorted_df.mapInArrow(_select_non_overlapping, sorted_df.schema).select(
        events.columns
    )


def _select_non_overlapping(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Greedily select the sorted candidates of each slice that don't overlap the previously selected one."""
    cooldown_end = 0
    for batch in batches:
        selected_indices = []
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("_starts", "_opened", "_until")
        )
        for index, (is_slice_start, start, end) in enumerate(zip(*columns)):
            if is_slice_start or start >= cooldown_end:
                selected_indices.append(index)
                cooldown_end = end
        yield batch.take(pa.array(selected_indices, pa.int64()))


def _drop_cross_slice_overlaps(candidates: DataFrame, ordering: Ordering) -> DataFrame:
    """Drop candidates that overlap an alert from an earlier slice, making the slices of split keys independent.

    Each slice first computes its transitions, which map each possible entry time to the end of the
    slice's last alert. Transitions are then linked across slices, and traversing the links from a
    key's first transition gives those that actually occur.
    """
    keys = list(ordering.keys)
    group_cols = [*ordering.keys, SLICE_COLUMN]
    spans = candidates.where(ordering.is_cut()).select(*group_cols, "_opened", "_until")
    transitions = checkpoint(
        spans.groupBy(*group_cols).applyInArrow(
            _compute_slice_transitions, spans.schema
        )
    )
    transitions = transitions.withColumn("node", struct(*spans.columns))

    # Link each transition to the first one whose entry time is at or after its exit time.
    unpivot_expr = "stack(2, _until, 0, _opened, 1) AS (_at, _is_entry)"
    endpoints = transitions.selectExpr(
        *keys, "node", f"{SLICE_COLUMN} AS _part", unpivot_expr
    )
    endpoint_ordering = Ordering.fit(endpoints, keys, ["_at", "_is_entry", "_part"])
    with_successor = endpoint_ordering.running(
        endpoints, "dst", "min", expr("if(_is_entry = 1, node, NULL)"), backward=True
    )
    edges = with_successor.where("_is_entry = 0 AND dst IS NOT NULL").selectExpr(
        "node AS src", "dst"
    )
    start_nodes = (
        transitions.groupBy(*keys).agg(F.min("node").alias("node")).select("node")
    )
    max_slices = 1 + max(
        Counter(split_point[0] for split_point in ordering.cuts).values()
    )
    visited = traverse_chains(edges, start_nodes, max_slices).select("node.*")

    # At most one transition per slice is visited, so the result is small enough to broadcast.
    cooldown_end = lag("_until").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    entry_times = broadcast(
        visited.select(
            *group_cols, coalesce(cooldown_end, lit(-sys.maxsize)).alias("_free_at")
        )
    )
    return (
        join_null_safe(candidates, entry_times, group_cols)
        .where(~ordering.is_cut() | expr("_opened >= _free_at"))
        .drop("_free_at")
    )


def _compute_slice_transitions(spans: pa.Table) -> pa.Table:
    """Return each possible exit time of a slice (`_until`) with the latest entry time (`_opened`) that leads to it."""
    starts = np.sort(spans["_opened"].to_numpy())
    ends = np.sort(spans["_until"].to_numpy())
    successors = np.searchsorted(starts, ends)
    # Use pointer jumping to find, for each candidate, the slice's last alert if that candidate is selected.
    last_alert = np.where(successors < len(starts), successors, np.arange(len(starts)))
    while not np.array_equal(last_alert, last_alert[last_alert]):
        last_alert = last_alert[last_alert]

    # Among candidates with the same start, only the first can be the entry. No entry comes after the first
    # candidate's successor, because no alert from an earlier slice ends later than the first candidate does.
    entry_times, entry_indices = np.unique(
        starts[: successors[0] + 1], return_index=True
    )
    exit_times = ends[last_alert[entry_indices]]
    is_latest = np.append(exit_times[1:] != exit_times[:-1], True)
    group_keys = spans.drop_columns(["_opened", "_until"]).slice(0, is_latest.sum())
    return group_keys.append_column("_opened", [entry_times[is_latest]]).append_column(
        "_until", [exit_times[is_latest]]
    )
