"""Windowed aggregates that are incrementally maintained in an output table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, sequence, unix_date, window

from opsloom.functions.clock import to_interval_string, add_duration, to_utc_date
from opsloom.operators.joins import join_null_safe
from opsloom.sources.tables import MicroBatch, KeyedTable
from opsloom.streaming.history import EventHistory
from opsloom.streaming.runner import await_termination, start_stream, resolve_stream_dir


def stream_rollup(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    output_dir: str,
    *,
    length: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Aggregate a stream by key and `ts` window into `<output_dir>/windows`, and return that table.

    Events are deduplicated on all columns, so pass only the columns that identify an event and those
    the measures need. Windows are upserted whenever they change, so the table includes open windows.
    Without `lateness`, no event is dropped: events are persisted, and the windows affected by new
    events are recomputed. With `lateness`, a watermark bounds the state, and events that arrive
    behind it may be dropped.
    """
    spark = events.sparkSession
    stream_dir = resolve_stream_dir(events.sparkSession, output_dir, lateness)
    group_cols = [*keys, "window"]

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            window(
                "ts", to_interval_string(length), to_interval_string(slide or length)
            ),
        )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        aggregates = df.groupBy(group_cols).agg(*measures)
        window_bounds = ["window.start AS window_start", "window.end AS window_end"]
        return aggregates.selectExpr(
            *keys, *window_bounds, *aggregates.columns[len(group_cols) :]
        )

    table = KeyedTable(spark, f"{output_dir}/windows", [*keys, "window_start"])
    table.create(aggregate_windows(assign_windows(events)).schema)
    if lateness is not None:
        aggregates = aggregate_windows(
            assign_windows(
                events.withWatermark(
                    "ts", to_interval_string(lateness)
                ).dropDuplicates()
            )
        )
        await_termination(
            start_stream(
                aggregates,
                table.upsert,
                stream_dir,
                follow=follow,
                output_mode="update",
            )
        )
        return table.read()

    history = EventHistory(spark, f"{stream_dir}/events", events.schema)

    def recompute_affected_windows(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_events = history.unseen(batch_df)
        windowed_events = assign_windows(new_events)
        if not history.is_empty():
            stored_events = assign_windows(
                history.read(_affected_days_filter(new_events, length))
            )
            windowed_events = windowed_events.unionByName(
                join_null_safe(
                    stored_events,
                    windowed_events.select(group_cols).distinct(),
                    group_cols,
                    "left_semi",
                )
            )
        table.upsert(aggregate_windows(windowed_events), batch)
        history.add(new_events, batch)

    await_termination(
        start_stream(events, recompute_affected_windows, stream_dir, follow=follow)
    )
    return table.read()


def _affected_days_filter(events: DataFrame, window_length: timedelta) -> Column:
    """Build a `day` filter for days within `window_length` of any event. Distinct days are few enough to collect."""
    first_day, last_day = (
        unix_date(to_utc_date(add_duration("ts", offset)))
        for offset in (-window_length, window_length)
    )
    days = events.select(explode(sequence(first_day, last_day))).distinct().collect()
    return unix_date("day").isin([day for (day,) in days])
