import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from opsloom.functions.clock import MINUTE
from opsloom.operators.bursts import detect_bursts, trailing_counts
from tests.support import at, create_df, rows

SCHEMA = "key string, ts timestamp, id bigint"


def generate_events(seed):
    """Generate events for a continuously active key, a bursty null key with tied timestamps, and many sparse keys."""
    rng = random.Random(seed)
    events = [("steady", at(seconds=rng.randrange(15_000))) for _ in range(500)]
    events += [
        (None, at(rng.randrange(12) * 25 + rng.randrange(15))) for _ in range(250)
    ]
    events += [(f"quiet{rng.randrange(20)}", at(rng.randrange(60))) for _ in range(150)]
    return [(key, ts, n) for n, (key, ts) in enumerate(events)]


def reference_alerts(events, threshold, within, cooldown):
    alerts = []
    window_timestamps = defaultdict(list)
    cooldown_end = {}
    for key, ts, event_id in sorted(events, key=lambda event: event[1:]):
        if ts < cooldown_end.get(key, ts):
            continue
        window_timestamps[key] = [
            prev_ts for prev_ts in window_timestamps[key] if ts - prev_ts <= within
        ] + [ts]
        if len(window_timestamps[key]) == threshold:
            alerts.append((event_id,))
            window_timestamps[key], cooldown_end[key] = [], ts + cooldown
    return sorted(alerts)


def test_count_resets_after_cooldown(spark):
    events_df = create_df(
        spark,
        SCHEMA,
        [("a", at(minute), minute) for minute in (0, 4, 10, 12, 20, 21, 22)],
    )
    assert rows(
        detect_bursts(events_df, ["key"], "id", 3, 10 * MINUTE, 10 * MINUTE), "id"
    ) == [(10,), (22,)]


def test_alerts_match_reference_for_unsliced_keys(spark):
    events = generate_events(0)
    rule = (3, 10 * MINUTE, 10 * MINUTE)
    alerts_df = detect_bursts(create_df(spark, SCHEMA, events), ["key"], "id", *rule)
    assert rows(alerts_df, "id") == reference_alerts(events, *rule)


@pytest.mark.parametrize(
    "rule",
    [
        (3, 10 * MINUTE, 10 * MINUTE),
        (1, MINUTE, timedelta(seconds=40)),
        (2, 30 * MINUTE, MINUTE),
        (10, 5 * MINUTE, 45 * MINUTE),
    ],
)
def test_alerts_match_reference_for_sliced_keys(spark, tiny_slices, rule):
    events = generate_events(rule[0])
    alerts_df = detect_bursts(create_df(spark, SCHEMA, events), ["key"], "id", *rule)
    assert rows(alerts_df, "id") == reference_alerts(events, *rule)


def test_rejects_zero_cooldown(spark):
    with pytest.raises(ValueError, match="positive"):
        detect_bursts(
            create_df(spark, SCHEMA, []), ["key"], "id", 3, MINUTE, timedelta(0)
        )


def test_trailing_counts_match_brute_force(spark, tiny_slices):
    events = generate_events(7)
    expected = [
        (
            n,
            sum(
                k == key and m % 2 == 0 and ts - 10 * MINUTE <= t <= ts
                for k, t, m in events
            ),
        )
        for key, ts, n in events
    ]
    result_df = trailing_counts(
        create_df(spark, SCHEMA, events),
        ["key"],
        "id",
        10 * MINUTE,
        expr("id % 2 = 0"),
        "count",
    )
    assert rows(result_df, "id", "count") == expected
