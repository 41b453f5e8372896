import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag

from opsloom.operators import ordered
from opsloom.operators.ordered import (
    SLICE_COLUMN,
    Ordering,
    assign_ids,
    with_failure_streaks,
)
from tests.support import at, create_df, rows

KEYS, ORDER = ["key"], ["ts", "id"]


@pytest.fixture
def events(spark):
    """Create events with two hot keys (one null), many tied timestamps and null values."""
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", None, f"cold{n % 40}"]),
            at(rng.randrange(20)),
            n * 7919 % 601,
            rng.choice([None, 0, n]),
        )
        for n in range(600)
    ]
    return create_df(
        spark, "key string, ts timestamp, id bigint, value bigint", records
    )


@pytest.fixture(params=["whole", "cut"])
def ordering(request, events, tiny_slices):
    fitted_ordering = Ordering.fit(events, KEYS, ORDER)
    assert len(fitted_ordering.cuts) > 50
    return fitted_ordering if request.param == "cut" else Ordering(KEYS, ORDER)


@pytest.mark.parametrize(
    ("how", "inclusive", "backward"),
    [
        ("sum", True, False),
        ("max", False, False),
        ("min", True, True),
        ("sum", False, True),
    ],
)
def test_running_aggregates_match_native_window(
    events, ordering, how, inclusive, backward
):
    window = Window.partitionBy(KEYS).orderBy(*map(desc if backward else asc, ORDER))
    expected_col = getattr(F, how)("value").over(
        window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    result_df = ordering.running(
        events, "result", how, col("value"), inclusive=inclusive, backward=backward
    )
    assert rows(result_df, "id", "result") == rows(events, "id", expected_col)


@pytest.mark.parametrize("offset", [0, 1, 12])
def test_lag_matches_native_window_across_slices(events, ordering, offset):
    expected_col = lag("value", offset).over(Window.partitionBy(KEYS).orderBy(ORDER))
    assert rows(
        ordering.lag(events, "result", col("value"), offset), "id", "result"
    ) == rows(events, "id", expected_col)


def test_failure_streaks_match_reference(events, ordering):
    expected, streak_by_key = [], {}
    for key, _, event_id in rows(events, "key", *ORDER):
        streak_before = streak_by_key.get(key, 0)
        streak_by_key[key] = streak_before + 1 if event_id % 11 else 0
        expected.append((event_id, streak_before, streak_by_key[key]))
    result_df = with_failure_streaks(events, ordering, expr("int(id % 11 != 0)"))
    assert rows(result_df, "id", "streak_before", "streak") == sorted(expected)


def test_assigns_consecutive_ids_in_sort_order(events, tiny_slices):
    numbered_rows = rows(
        assign_ids(events, "number", ORDER, start=2**40), *ORDER, "number"
    )
    assert [number for *_, number in numbered_rows] == list(range(2**40, 2**40 + 600))


def test_slices_only_hot_key_when_all_timestamps_tie(spark):
    events = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "timestamp_seconds(0) AS ts", "id"
    )
    slice_sizes_df = (
        Ordering.fit(events, KEYS, ORDER)
        .sliced(events)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    [(max_slice_size, sliced_keys)] = rows(
        slice_sizes_df.agg(
            F.max("count"), expr(f"collect_set(if({SLICE_COLUMN} > 0, key, NULL))")
        )
    )
    assert max_slice_size < 50_000
    assert sliced_keys == [-1]


def test_slice_size_stays_bounded_for_large_inputs(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 100)
    events = spark.range(100_000).selectExpr(
        "0 AS key", "timestamp_seconds(0) AS ts", "id"
    )
    slice_sizes_df = (
        Ordering.fit(events, KEYS, ORDER).sliced(events).groupBy(SLICE_COLUMN).count()
    )
    # Sizing by partition count alone would give 780-row slices. The bound is loose as sampled boundaries are uneven.
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 400


def test_rejects_string_order_column(events):
    with pytest.raises(TypeError, match="key"):
        Ordering.fit(events, [], ["key"])
