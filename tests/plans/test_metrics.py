import math
import random

import pytest

from opsloom.functions.clock import HOUR, MINUTE
from opsloom.plans.metrics import jobs
from opsloom.plans.metrics.rollups import IncrementalRollup
from opsloom.plans.metrics.store import MetricStore
from opsloom.plans.registry import load_expected_sql
from opsloom.sources.daily import DailyPartitionedTable
from opsloom.sources.inputs import SCHEMAS, read_table
from opsloom.sources.tables import Table
from tests.support import (
    EPOCH,
    FAR_FUTURE,
    assert_matches_sql,
    at,
    with_row_counter,
    crashing,
    create_df,
    rows,
)

INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def sample(minute, value, metric="hits_total", labels=None, job="app", delay_s=0):
    return at(minute), job, "a:1", metric, labels, value, at(minute, seconds=delay_s)


def test_counter_decrease_is_treated_as_reset(spark, inputs):
    ignored_samples = [sample(0.5, value) for value in INVALID_VALUES] + [
        sample(1, 150.0, labels={"gone": None}),
        sample(1, 1.0, "xtotal"),
    ]
    inputs.add(
        "metric_samples",
        [
            sample(0, 100.0),
            sample(1, 160.0, labels={}),
            sample(2, 30.0),
            *ignored_samples,
        ],
    )
    rates = rows(jobs.counter_rates(spark, inputs.dir), "ts", "increase", "rate_per_s")
    assert rates == [(at(0), None, None), (at(1), 60.0, 1.0), (at(2), 30.0, 0.5)]


def test_store_keeps_max_value_per_point_regardless_of_arrival_order(
    spark, inputs, out
):
    sorted_labels = [("a", "1"), ("b", "2")]
    reversed_labels = [("b", "2"), ("a", "1")]
    batches = [
        [
            sample(5, 7.0, labels=sorted_labels),
            sample(0, 1.0, labels=sorted_labels),
            *(sample(9, value) for value in INVALID_VALUES),
        ],
        [
            sample(5, 6.0, labels=reversed_labels),
            sample(0, 2.0, labels=reversed_labels),
            sample(-9000, 3.0, labels=sorted_labels),
        ],
    ]
    for batch in batches:
        summary_df = jobs.metric_store_ingest(
            spark, inputs.add("metric_samples", batch), output_dir=out
        )
    assert rows(summary_df) == [
        ("app", "a:1", "hits_total", "a=1,b=2", 3, at(-9000), at(5), 7.0)
    ]
    store = MetricStore(spark, out)
    assert rows(store.points.read(), "value") == [(2.0,), (3.0,), (7.0,)]
    assert store.quarantine.read().count() == len(INVALID_VALUES)


def test_ingest_scans_samples_once_for_quarantine_and_once_for_merge(spark, out):
    samples_df = create_df(
        spark,
        SCHEMAS["metric_samples"],
        [sample(0, 1.0), sample(-9000, 2.0), sample(9000, None)],
    )
    store = MetricStore(spark, out)
    rows_read = spark.sparkContext.accumulator(0)
    store.ingest(with_row_counter(samples_df, rows_read))
    assert rows_read.value == 2 * samples_df.count()
    assert sorted(store.points.notes()) == ["2024-03-13", "2024-03-20"]


def test_ingest_handles_empty_batches_null_values_and_null_timestamps(
    spark, inputs, out
):
    null_ts_sample = (None, *sample(0, 3.0)[1:])
    for batch in ([], [sample(0, None)] * 2, [null_ts_sample] * 2):
        jobs.metric_store_ingest(
            spark, inputs.add("metric_samples", batch), output_dir=out
        )
    store = MetricStore(spark, out)
    store.ingest(create_df(spark, SCHEMAS["metric_samples"], []))
    store.ingest(
        read_table(spark, inputs.dir, "metric_samples")
        .where("job = 'absent'")
        .repartition("ts")
    )
    assert rows(store.points.read(), "ts", "value") == [(None, 3.0)]
    assert store.quarantine.read().count() == 2


def test_ingests_exactly_once_after_crash_between_quarantine_and_merge(
    spark, inputs, out
):
    inputs.add("metric_samples", [sample(0, 1.0), sample(9000, None)])
    with crashing(DailyPartitionedTable, "replace_days"):
        jobs.metric_store_ingest(spark, inputs.dir, output_dir=out)
    assert rows(
        jobs.metric_store_ingest(spark, inputs.dir, output_dir=out),
        "points",
        "last_value",
    ) == [(1, 1.0)]
    assert MetricStore(spark, out).quarantine.read().count() == 1


def test_sliding_windows_handle_out_of_order_and_duplicate_samples(spark, inputs, out):
    samples = [sample(n // 2, float(n % 7)) for n in range(60)] + [sample(0, -0.0)]
    for batch in (samples[25:], samples[:35]):
        result_df = jobs.metric_rollup_stream(
            spark, inputs.add("metric_samples", batch), output_dir=out
        )
    assert_matches_sql(
        result_df, load_expected_sql(jobs.metric_rollup_stream), inputs.dir
    )


def test_merging_late_samples_matches_full_recompute(spark, inputs, out):
    on_time_samples = [sample(0, 1.0, delay_s=60), sample(60, 2.0), sample(61, 4.0)]
    late_samples = [
        sample(60, 8.0, delay_s=61),
        sample(61, 4.0, delay_s=999),
        sample(120, 5.0, delay_s=61),
        sample(1, None, delay_s=61),
    ]
    expected = [
        (at(0), 1, 1.0, "kept"),
        (at(60), 2, 6.0, "updated"),
        (at(120), 1, 5.0, "inserted"),
    ]
    columns = ["period_start", "points", "mean_value", "merge_action"]
    inputs.add("metric_samples", on_time_samples + late_samples)
    assert (
        rows(jobs.metric_rollup_late_merge(spark, inputs.dir, output_dir=out), *columns)
        == expected
    )

    existing_rollup = IncrementalRollup(spark, f"{out}/rollup", HOUR, MINUTE)
    samples_df = read_table(spark, inputs.dir, "metric_samples")
    existing_rollup.merge_late(samples_df)
    assert rows(existing_rollup.read(), *columns) == expected

    interrupted_rollup = IncrementalRollup(spark, f"{out}/second/rollup", HOUR, MINUTE)
    interrupted_rollup.build(samples_df)
    assert rows(interrupted_rollup.read(), *columns) == [
        expected[0],
        (at(60), 2, 3.0, "kept"),
    ]
    assert (
        rows(
            jobs.metric_rollup_late_merge(
                spark, inputs.dir, output_dir=f"{out}/second"
            ),
            *columns,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.metric_store_ingest, "points"), (jobs.metric_rollup_late_merge, "rollup")],
)
def test_new_day_and_late_sample_rewrite_only_affected_partitions(
    spark, inputs, out, job, table
):
    minutes_per_day = 24 * 60
    inputs.add(
        "metric_samples",
        [
            sample(0, 1.0),
            sample(1, 2.0, delay_s=99),
            sample(minutes_per_day, 3.0),
            sample(minutes_per_day + 60, 1.0),
        ],
    )
    job(spark, inputs.dir, output_dir=out)
    output_table = Table(spark, f"{out}/{table}")
    unaffected_dir, affected_dir = output_table.folders()

    inputs.add(
        "metric_samples",
        [
            sample(minutes_per_day, 9.0, delay_s=90_000),
            sample(2 * minutes_per_day, 4.0),
        ],
    )
    assert_matches_sql(
        job(spark, inputs.dir, output_dir=out), load_expected_sql(job), inputs.dir
    )
    assert output_table.folders()[0] == unaffected_dir
    superseded_dirs = tuple(output_table.superseded())
    assert [
        folder.startswith(superseded_dirs)
        for folder in [affected_dir, *output_table.folders()]
    ] == [True, False, False, False]


def test_rollup_deduplicates_by_timestamp_and_uses_half_open_periods(spark, inputs):
    ignored_samples = [sample(1, value) for value in INVALID_VALUES] + [
        sample(0, 1.0, labels={"gone": None})
    ]
    inputs.add(
        "metric_samples",
        [
            sample(0, 6.0),
            sample(0, 6.0),
            sample(4.999, 2.0),
            sample(5, 3.0),
            *ignored_samples,
        ],
    )
    assert rows(jobs.metric_rollup(spark, inputs.dir)) == [
        ("app", "a:1", "hits_total", "", at(0), 2, 2.0, 4.0, 6.0, 2.0),
        ("app", "a:1", "hits_total", "", at(5), 1, 3.0, 3.0, 3.0, 3.0),
    ]


def test_sliding_windows_span_midnight_and_keep_extreme_timestamps(spark, inputs, out):
    def make_sample_at(ts, value):
        return sample((ts - at()) / MINUTE, value)

    for batch in (
        [make_sample_at(FAR_FUTURE, 1.0), sample(-1, 2.0)],
        [sample(1, 4.0)],
        [make_sample_at(EPOCH, 5.0), sample(1, 4.0)],
    ):
        result_df = jobs.metric_rollup_stream(
            spark, inputs.add("metric_samples", batch), output_dir=out
        )
    assert rows(result_df, "window_start", "readings", "mean_value") == [
        (EPOCH - 5 * MINUTE, 1, 5.0),
        (EPOCH, 1, 5.0),
        (at(-10), 1, 2.0),
        (at(-5), 2, 3.0),
        (at(0), 1, 4.0),
        (FAR_FUTURE - 5 * MINUTE, 1, 1.0),
        (FAR_FUTURE, 1, 1.0),
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, inputs):
    rng = random.Random(4)
    values = [rng.expovariate(1) for _ in range(20_000)]
    for start in range(4):
        inputs.add(
            "metric_samples",
            [
                sample(0, value, "node_load1")
                for value in values[start::4] + INVALID_VALUES
            ],
        )
    [(_, _, count, *estimates)] = rows(jobs.metric_quantiles(spark, inputs.dir))
    assert count == len(values)
    ranks = [
        sum(value <= estimate for value in values) / count for estimate in estimates
    ]
    assert ranks == pytest.approx([0.5, 0.95, 0.99], abs=0.005)


def test_node_dashboard_computes_increases_across_hours_and_leaves_gaps_null(
    spark, inputs
):
    def make_node_sample(minute, value, metric, **labels):
        return sample(minute, value, f"node_{metric}", labels, job="node-exporter")

    cpu_readings = [
        (59, 10.0, "idle"),
        (60, 40.0, "idle"),
        (59, 50.0, "user"),
        (60, 10.0, "user"),
    ]
    inputs.add(
        "metric_samples",
        [
            make_node_sample(minute, value, "cpu_seconds_total", mode=mode)
            for minute, value, mode in cpu_readings
        ],
    )
    disk_readings = [
        (10.0, "avail", "/"),
        (40.0, "size", "/"),
        (999.0, "size", "/boot"),
    ]
    inputs.add(
        "metric_samples",
        [
            make_node_sample(60, value, f"filesystem_{kind}_bytes", mountpoint=mount)
            for value, kind, mount in disk_readings
        ],
    )
    inputs.add(
        "metric_samples",
        [
            make_node_sample(60, 1.0, "memory_MemAvailable_bytes"),
            make_node_sample(60, 0.0, "memory_MemTotal_bytes"),
        ],
    )
    assert rows(jobs.node_dashboard(spark, inputs.dir)) == [
        ("a:1", at(0), None, None, None, None),
        ("a:1", at(60), 25.0, None, 75.0, None),
    ]


def test_scrape_is_successful_if_any_sample_reports_up(spark, inputs):
    inputs.add(
        "metric_samples",
        [
            sample(minute, value, "up")
            for minute, value in [(0, 0.0), (0, 1.0), (1, 0.0), (2, 0.5)]
        ],
    )
    assert rows(jobs.scrape_target_status(spark, inputs.dir)) == [
        ("app", "a:1", 2, 0.5, at(1), "DOWN", at(0))
    ]


def test_nginx_dashboard_handles_gaps_and_counter_resets_and_leaves_missing_metrics_null(
    spark, inputs
):
    requests = [(59, 100.0), (60, 160.0), (60, 150.0), (61, math.nan), (62, 30.0)]
    connections = [(60, 2.0), (60, 2.0), (61, 7.0), (62, None), (120, 1.0)]
    for metric, values in {
        "nginx_http_requests_total": requests,
        "nginx_connections_active": connections,
    }.items():
        inputs.add(
            "metric_samples",
            [sample(minute, value, metric, job="nginx") for minute, value in values],
        )
    assert rows(jobs.nginx_dashboard(spark, inputs.dir)) == [
        ("a:1", at(0), None, None, None, None),
        ("a:1", at(60), 90.0, 0.5, 4.5, 7.0),
        ("a:1", at(120), None, None, 1.0, 1.0),
    ]
