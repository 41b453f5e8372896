"""Apply order-dependent alert rules to a stream of out-of-order events.

A per-key state function would have to buffer all of a key's pending events in one state value and
process them in one task. Here a rule is ordinary batch code, which can spread a hot key across many
tasks. The rule either runs immediately and has its alerts revised when late events arrive, or each event
is first buffered as a separate entry in Spark's state store until the watermark passes it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, unix_date

from opsloom.functions.clock import DAY, to_interval_string, period_start, to_utc_date
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import latest_per_key, top_k
from opsloom.session import checkpoint, run_in_parallel
from opsloom.sources.tables import MicroBatch, KeyedTable, Table
from opsloom.streaming.history import EventHistory
from opsloom.streaming.runner import await_termination, start_stream, resolve_stream_dir


@dataclass(frozen=True)
class OrderedAlertRule:
    """A rule that raises alerts from each key's events, ordered by `ts` and `event_id`.

    `advance` takes deduplicated events, all later than any already processed, and the stored state of
    their keys. It returns the alerts and the updated state of those keys.

    `replay` is stateless. It takes each key's events from a start time onward, preceded by a lookback of
    `memory` events, and the key's last alert before the start time. Only the returned alerts whose
    `alert_time` is at or after the start time need to be correct.
    """

    keys: Sequence[str]
    event_id: str
    memory: int
    alert_time: str
    alert_columns: str
    state_columns: str
    advance: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
    replay: Callable[[DataFrame, DataFrame], DataFrame]


def stream_alerts(
    events: DataFrame,
    rule: OrderedAlertRule,
    output_dir: str,
    *,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Apply a rule to a stream and return the `<output_dir>/alerts` table. Identical events are deduplicated.

    Without `lateness`, no event is dropped and the table always reflects all events received so far, so
    a late event can retract an alert. With `lateness`, each event is buffered until the watermark passes
    it, alerts are final, and events that arrive behind the watermark are dropped.
    """
    stream_dir = resolve_stream_dir(events.sparkSession, output_dir, lateness)
    alerts_table = Table(events.sparkSession, f"{output_dir}/alerts")
    alerts_table.create(rule.alert_columns)
    if lateness is None:
        processor = _ReplayProcessor(rule, alerts_table, stream_dir, events)
    else:
        processor = _IncrementalProcessor(rule, alerts_table, stream_dir)
        # Append mode emits each group once, after the watermark passes its event time.
        events = (
            events.withWatermark("ts", to_interval_string(lateness))
            .groupBy(events.columns)
            .count()
        )
    await_termination(start_stream(events, processor.apply, stream_dir, follow=follow))
    return alerts_table.read()


class _IncrementalProcessor:
    """Processes micro-batches that arrive in event-time order, keeping one state row per key."""

    def __init__(self, rule: OrderedAlertRule, alerts_table: Table, path: str):
        self._rule, self._alerts = rule, alerts_table
        self._state = KeyedTable(alerts_table.spark, f"{path}/state", rule.keys)
        self._state.create(rule.state_columns)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        events = checkpoint(batch_df.drop("count"))
        if events.isEmpty():
            return
        state = self._state.read_keys(events)
        # Checkpoint the state because a rule may reuse it, unless it is empty and the optimizer can exploit that.
        alerts, state = self._rule.advance(
            events, checkpoint(state) if self._state.folders() else state
        )
        # Commit the state last, so a replayed batch either starts from the same state or skips both writes.
        self._alerts.append(alerts, batch)
        self._state.upsert(state, batch)


class _ReplayProcessor:
    """Processes out-of-order events by replaying each key from the start of the day of its earliest new event.

    `day_ends` stores the last few events per key and day, so a replay does not scan earlier days.
    """

    def __init__(
        self, rule: OrderedAlertRule, alerts_table: Table, path: str, events: DataFrame
    ):
        self._rule, self._alerts = rule, alerts_table
        self._history = EventHistory(
            alerts_table.spark, f"{path}/events", events.schema
        )
        self._day_ends = KeyedTable(
            alerts_table.spark, f"{path}/day_ends", [*rule.keys, "day", "position"]
        )
        self._day_ends.create(f"{events.schema.toDDL()}, day date, position int")

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        keys = self._rule.keys
        new_events = self._history.unseen(batch_df)
        replay_starts = checkpoint(
            new_events.groupBy(*keys).agg(
                period_start(F.min("ts"), DAY).alias("_start")
            )
        )
        first_day = replay_starts.agg(unix_date(to_utc_date(F.min("_start")))).first()[
            0
        ]
        if first_day is None:
            return
        stored_events = self._history.read(unix_date("day") >= first_day)
        events = new_events.unionByName(
            join_null_safe(
                stored_events, replay_starts, keys, "left_semi", expr("ts >= _start")
            )
        )
        day_ends = self._last_events(events.withColumn("day", to_utc_date("ts")), "day")
        run_in_parallel(
            new_events.sparkSession,
            [
                lambda: self._revise(events, replay_starts),
                lambda: self._day_ends.upsert(day_ends, batch),
            ],
        )
        self._history.add(new_events, batch)

    def _revise(self, events: DataFrame, replay_starts: DataFrame) -> None:
        """Reconcile the stored alerts with the replayed ones from each key's start time onward. Idempotent."""
        rule = self._rule
        stored_alerts = self._alerts.read()

        def filter_affected_keys(df: DataFrame, condition: str) -> DataFrame:
            return join_null_safe(
                df, replay_starts, rule.keys, "left_semi", expr(condition)
            )

        prior_events = filter_affected_keys(
            self._day_ends.read_keys(replay_starts), "ts < _start"
        ).select(events.columns)
        prior_alerts = filter_affected_keys(
            stored_alerts, f"{rule.alert_time} < _start"
        )
        last_alerts = latest_per_key(
            prior_alerts, rule.keys, [rule.alert_time, rule.event_id]
        )
        replayed_alerts = rule.replay(
            events.unionByName(self._last_events(prior_events).drop("position")),
            last_alerts,
        )
        expected, existing = (
            filter_affected_keys(alerts, f"{rule.alert_time} >= _start")
            for alerts in (replayed_alerts, stored_alerts)
        )
        if not self._alerts.folders():
            self._alerts.append(expected)
            return
        expected = checkpoint(expected)
        if existing.exceptAll(expected).isEmpty():
            self._alerts.append(expected.exceptAll(existing))
        else:
            self._alerts.replace(
                stored_alerts.exceptAll(existing).unionByName(expected)
            )

    def _last_events(self, events: DataFrame, *extra_keys: str) -> DataFrame:
        rule = self._rule
        return top_k(
            events,
            [*rule.keys, *extra_keys],
            [desc("ts"), desc(rule.event_id)],
            rule.memory,
        )
