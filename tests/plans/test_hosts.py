import math

import pytest

from opsloom.plans.hosts import jobs
from opsloom.sources.tables import Table
from tests.support import at, rows


def snapshot(snapshot_id, day=0, host="a", **columns):
    return {"snapshot_id": snapshot_id, "host": host, "ts": at(days=day), **columns}


def test_memory_pct_rounds_half_up_without_precision_loss(spark, inputs):
    cases = {
        (96, 1000): 9.6,
        (1, 16): 6.3,
        (10**17 - 1, 16 * 10**17): 6.2,
        (-1, 16): -6.3,
        (2**63 - 1, 2**63 - 1): 100.0,
        (0, 5): 0.0,
        (5, 0): None,
        (None, 5): None,
    }
    inputs.add(
        "host_snapshots",
        [
            snapshot(n, mem_used_kb=used, mem_total_kb=total)
            for n, (used, total) in enumerate(cases)
        ],
    )
    report_df = jobs.host_resource_report(spark, inputs.dir)
    assert rows(report_df, "snapshot_id", "memory_pct") == list(
        enumerate(cases.values())
    )


def test_report_lists_only_device_disks_and_valid_processes(spark, inputs, out):
    disks = [
        ("/dev/b", 10, 3, "/data"),
        ("tmpfs", 1, 1, "/dev/shm"),
        None,
        ("/dev/c", 1, 1, None),
        ("/dev/a", 9, 1, "/"),
    ]
    processes = [(pid, f"job\n{pid}", 1.0, None) for pid in (9, 8, 7, 6, 6)] + [
        (50, "db", 2.0, 0.5),
        (None, "x", 9.0, 9.0),
        (1, "y", math.nan, math.nan),
        None,
    ]
    full_snapshot = snapshot(1, disks=disks, processes=processes)
    report_df = jobs.host_resource_report(
        spark,
        inputs.add("host_snapshots", [full_snapshot, full_snapshot, snapshot(2)]),
        output_dir=out,
    )

    assert rows(report_df, "device_mounts", "top_cpu_pids", "top_mem_pids") == [
        ("", "", ""),
        ("/data,/", "50,6,6,7,8", "50"),
    ]
    report_lines = [line for (line,) in rows(Table(spark, f"{out}/reports").read())]
    assert report_lines.count("Host a at 2024-03-20 00:00:00 UTC (snapshot 1)") == 1
    assert {"    /dev/b on /data: 3 of 10 kB used", "    7: 1.0% job 7"} <= set(
        report_lines
    )


def test_empty_latest_snapshot_does_not_fall_back_to_older_snapshot(spark, inputs):
    old_snapshot = snapshot(
        9, day=0, disks=[("/dev/a", 10, 5, "/")], processes=[(1, "old", 99.0, 99.0)]
    )
    host_b_snapshot = snapshot(
        3,
        host="b",
        disks=[("udev", 1, 1, "/x"), ("/dev/a", 0, 5, "/")],
        processes=[(2, None, 1.0, None), (2, "z", 1.0, None)],
    )
    inputs.add(
        "host_snapshots",
        [old_snapshot, snapshot(1, day=1), host_b_snapshot, host_b_snapshot],
    )
    assert rows(
        jobs.host_device_disks(spark, inputs.dir), "host", "position", "used_pct"
    ) == [("b", 2, None)]
    assert rows(jobs.fleet_top_processes(spark, inputs.dir)) == [
        ("cpu", 1, "b", 2, "z", 1.0),
        ("cpu", 2, "b", 2, None, 1.0),
    ]
    assert rows(jobs.host_top_commands(spark, inputs.dir)) == [
        ("a", 1, "old", 99.0, 1),
        ("b", 1, "z", 1.0, 1),
    ]


def test_disk_forecast_requires_three_distinct_timestamps_and_positive_growth(
    spark, inputs
):
    def make_disks(day):
        base_disks = [
            ("/dev/a", 1000 + day, 100 * day, "/grows"),
            ("/dev/b", 9, 7, "/flat"),
            ("/dev/c", 100, 90 * day, "/full"),
        ]
        return base_disks + [("/dev/d", 9, day, "/new")] * 2 * (day > 0)

    inputs.add(
        "host_snapshots",
        [snapshot(day, day, disks=make_disks(day)) for day in (0, 1, 2, 2)],
    )
    assert rows(
        jobs.disk_fill_forecast(spark, inputs.dir, now=at(days=4)).drop("host")
    ) == [
        ("/flat", 3, 0.0, 7.0, None),
        ("/full", 3, pytest.approx(90), pytest.approx(360), 0.0),
        ("/grows", 3, pytest.approx(100), pytest.approx(400), pytest.approx(6.02)),
    ]
