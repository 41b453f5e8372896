import random
from datetime import timedelta
from pathlib import Path

import pytest

from opsloom.functions.clock import MINUTE
from opsloom.plans.logs.layouts import parse_probe_lines
from opsloom.plans.probes import jobs
from opsloom.plans.registry import load_expected_sql
from opsloom.session import settings
from opsloom.sources.inputs import MAX_BATCH_BYTES_CONF_KEY
from opsloom.sources.tables import KeyedTable, Table
from opsloom.streaming.history import EventHistory
from tests.support import EPOCH, FAR_FUTURE, assert_matches_sql, at, crashing, rows

SITE_URL = "http://a.example"


def make_probe_rows(outcomes, first=0, url=SITE_URL):
    """Build one probe row per minute from `outcomes`, where `x` is a failure and `.` is a success."""
    return [
        (n, at(n), url, 0, 503 if outcome == "x" else 200)
        for n, outcome in enumerate(outcomes, first)
    ]


def test_monitor_log_round_trips_through_text(spark, inputs, out):
    probe_results = [(0, 199), (0, 200), (0, 399), (0, 400), (0, None), (6, 200)]
    probes = [
        (n, at(n, microseconds=999999), SITE_URL, *result)
        for n, result in enumerate(probe_results)
    ]
    lines = rows(
        jobs.website_monitor_log(
            spark, inputs.add("probes", probes * 2), output_dir=out
        )
    )

    assert [status for _, status, _ in lines] == [
        "WARN",
        "UP",
        "UP",
        "WARN",
        "WARN",
        "DOWN",
    ]
    assert [lines[n][2] for n in (1, 4, 5)] == [
        "[2024-03-20 00:01:00] UP   | http://a.example | HTTP 200",
        "[2024-03-20 00:04:00] WARN | http://a.example | HTTP 000",
        "[2024-03-20 00:05:00] DOWN | http://a.example | Connection failed (curl exit code: 6)",
    ]
    text_df = spark.read.text(Table(spark, f"{out}/monitor_log").folders())
    parsed_df = parse_probe_lines(
        text_df.selectExpr("0 AS line_id", "'h' AS host", "value AS line")
    )
    assert rows(parsed_df, "probed_at", "status") == [
        (at(n), status) for n, status, _ in lines
    ]


def test_only_successful_probe_ends_failure_streak_or_outage(spark, inputs):
    inputs.add(
        "probes", make_probe_rows("xx.xx") * 2 + make_probe_rows("x", first=5000)
    )
    streaks_df = jobs.probe_failure_streaks(spark, inputs.dir, retries=3)
    assert [row[1:] for row in rows(streaks_df, "ts", "streak", "unhealthy")] == [
        (n, n == 3) for n in (1, 2, 0, 1, 2, 3)
    ]
    assert rows(jobs.probe_outages(spark, inputs.dir)) == [
        (0, SITE_URL, at(0), at(2), 2, 120),
        (3, SITE_URL, at(3), None, 3, None),
    ]


def test_daily_availability_deduplicates_probes_and_groups_by_utc_day(spark, inputs):
    end_of_day = at(days=1, microseconds=-1)
    probes = [
        (1, at(0), SITE_URL, 0, 200),
        (2, at(1), SITE_URL, 0, None),
        (4, end_of_day, SITE_URL, 7, 200),
        (3, end_of_day, SITE_URL, 0, 399),
        (5, at(days=1), SITE_URL, 0, 400),
        (6, at(0), SITE_URL.upper(), 0, 301),
    ]
    assert rows(
        jobs.probe_availability(spark, inputs.add("probes", probes + probes[:1]))
    ) == [
        (SITE_URL.upper(), at(0).date(), 1, 0, 0, 1.0, "UP"),
        (SITE_URL, at(0).date(), 2, 1, 1, 0.5, "DOWN"),
        (SITE_URL, at(days=1).date(), 0, 1, 0, 0.0, "WARN"),
    ]


def test_hourly_availability_handles_out_of_order_rows_duplicates_and_extreme_timestamps(
    spark, inputs, out
):
    first, second, third = make_probe_rows("x..", first=58)
    batches = [
        [second, third, (98, FAR_FUTURE, SITE_URL, 0, 200)],
        [(99, EPOCH, SITE_URL, 6, 0), second],
        [first, first],
    ]
    for batch in batches:
        result_df = jobs.probe_availability_stream(
            spark, inputs.add("probes", batch), output_dir=out
        )
    assert rows(result_df) == [
        (SITE_URL, EPOCH, 0, 0, 1, 0.0, "DOWN"),
        (SITE_URL, at(0), 1, 1, 0, 0.5, "UP"),
        (SITE_URL, at(60), 1, 0, 0, 1.0, "UP"),
        (SITE_URL, FAR_FUTURE, 1, 0, 0, 1.0, "UP"),
    ]


def test_late_probes_are_dropped_with_lateness_set_and_recovered_without_it(
    spark, inputs, out, caplog
):
    def run_and_get_window_starts(**options):
        return rows(
            jobs.probe_availability_stream(
                spark, inputs.dir, output_dir=out, **options
            ),
            "window_start",
        )

    for minute in (600, 601, 0):
        inputs.add("probes", make_probe_rows(".", first=minute))
        assert run_and_get_window_starts(lateness=MINUTE) == [(at(600),)]
    assert "Rows dropped for coming later than allowed: 1" in caplog.messages
    assert run_and_get_window_starts() == [(at(0),), (at(600),)]
    with pytest.raises(ValueError, match="new output folder"):
        run_and_get_window_starts(lateness=MINUTE)


def test_health_state_survives_restarts_and_crash_between_writes(spark, inputs, out):
    def run_stream(**options):
        return rows(
            jobs.health_changes_stream(spark, inputs.dir, output_dir=out, **options),
            "probe_id",
            "new_state",
        )

    probes = make_probe_rows("xxxxx..xxx.")
    inputs.add("probes", probes[:2] + probes[3:4])
    assert run_stream(lateness=2 * MINUTE) == []

    inputs.add("probes", probes[2:7])
    with crashing(KeyedTable, "upsert"):
        run_stream(lateness=2 * MINUTE)
    assert run_stream(lateness=2 * MINUTE) == [(2, "unhealthy")]

    inputs.add("probes", probes[7:])
    assert run_stream() == [
        (2, "unhealthy"),
        (5, "healthy"),
        (9, "unhealthy"),
        (10, "healthy"),
    ]


def test_health_changes_are_independent_of_arrival_order(spark, inputs, out):
    rng = random.Random(5)
    probes = [
        (
            n,
            at(rng.randrange(50), microseconds=n % 2),
            rng.choice("ab"),
            rng.choice([0, 7, 7]),
            200,
        )
        for n in range(200)
    ]
    for batch in (probes[:120], probes[80:]):
        jobs.health_changes_stream(
            spark,
            inputs.add("probes", batch),
            output_dir=out,
            lateness=timedelta(days=1),
        )
    result_df = jobs.health_changes_stream(spark, inputs.dir, output_dir=out)
    assert_matches_sql(
        result_df, load_expected_sql(jobs.health_changes_stream), inputs.dir
    )


def test_late_probes_are_accepted_by_default_and_update_health_changes(
    spark, inputs, out
):
    def process_batch(probes):
        changes_df = jobs.health_changes_stream(
            spark, inputs.add("probes", probes), output_dir=out
        )
        return rows(changes_df, "probe_id", "new_state")

    assert (
        process_batch(
            [(99, FAR_FUTURE, SITE_URL, 0, 200), *make_probe_rows("xx", first=10)]
        )
        == []
    )
    assert process_batch([(0, EPOCH, SITE_URL, 6, 0)]) == [
        (11, "unhealthy"),
        (99, "healthy"),
    ]
    with crashing(EventHistory, "add"):
        process_batch(make_probe_rows(".", first=5) + make_probe_rows("xx", first=11))
    assert process_batch([]) == [(12, "unhealthy"), (99, "healthy")]


def test_no_probes_are_dropped_when_input_spans_multiple_micro_batches(
    spark, inputs, out
):
    for probe in reversed(make_probe_rows("xxx")):
        inputs.add("probes", [probe])
    with settings(spark, {MAX_BATCH_BYTES_CONF_KEY: "1"}):
        changes_df = jobs.health_changes_stream(spark, inputs.dir, output_dir=out)
    assert rows(changes_df) == [(2, SITE_URL, at(2), "unhealthy")]
    assert Path(out, "history/checkpoint/commits/2").exists()
