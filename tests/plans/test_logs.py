from pathlib import Path

import pyarrow.parquet as pq

from opsloom.functions.clock import MINUTE
from opsloom.plans.logs import jobs
from opsloom.plans.logs.shipping import ship_logs
from opsloom.plans.web.access import ACCESS_LOG_PATH
from opsloom.sources.logfiles import read_logs
from opsloom.sources.tables import ValidatedTable, Table
from tests.support import EPOCH, FAR_FUTURE, at, make_log_rows, rows

# All log lines in these tests, including the malformed ones, are synthetic.
TIMESTAMP_PREFIX = "[2024-03-20 00:00:00] "


def test_rotation_retains_fifteen_non_empty_days_and_compresses_thirteen(
    spark, inputs, out
):
    lines = [
        (n, at(days=-2 * n), "nginx", None, ACCESS_LOG_PATH, f"line\n{n}")
        for n in range(20)
    ]
    inputs.add(
        "log_lines", lines * 2 + [(99, at(days=1), "nginx", "a", "/other.log", "newer")]
    )
    for _ in range(2):
        days = rows(
            jobs.log_rotation_daily(spark, inputs.dir, output_dir=out),
            "rotation",
            "line_count",
            "state",
        )

    assert days == [
        (n, 1, state)
        for n, state in enumerate(["plain"] * 2 + ["compressed"] * 13 + ["removed"] * 5)
    ]
    table = Table(spark, f"{out}/rotated")
    assert rows(table.read()) == lines[:15]
    files = [
        file for folder in table.folders() for file in Path(folder).glob("*.parquet")
    ]
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ]
    assert codecs == ["ZSTD"] * 13 + ["UNCOMPRESSED"] * 2


def test_rotation_rewrites_only_partitions_whose_lines_or_state_changed(
    spark, inputs, out
):
    def add_lines_and_rotate(*days):
        inputs.add(
            "log_lines",
            [
                (next(line_ids), at(days=day), "nginx", None, ACCESS_LOG_PATH, "")
                for day in days
            ],
        )
        jobs.log_rotation_daily(spark, inputs.dir, output_dir=out, keep=4)
        return Table(spark, f"{out}/rotated").folders()

    line_ids = iter(range(99))
    initial_dirs = add_lines_and_rotate(0, 1, 2, 3, 4)
    assert add_lines_and_rotate() == initial_dirs
    # Day 0 expires, day 2 gets a late-arriving line, day 3 is compressed and day 5 is new.
    assert [folder in initial_dirs for folder in add_lines_and_rotate(2, 5)] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert rows(Table(spark, f"{out}/rotated").read(), "ts") == [
        (at(days=day),) for day in (1, 2, 2, 3, 4, 5)
    ]


def test_rotation_handles_missing_log(spark, inputs, out):
    assert rows(jobs.log_rotation_daily(spark, inputs.dir, output_dir=out)) == []
    assert rows(Table(spark, f"{out}/rotated").read()) == []


def test_retention_keeps_unexpired_rows_without_deduplicating(spark, inputs, out):
    expired_row = (1, at(days=-8), "app", None, "/log", "")
    retained_row = (2, at(days=-8, seconds=1), "app", None, "/log", "")
    inputs.add("log_lines", [expired_row, retained_row, retained_row])
    assert rows(jobs.log_retention(spark, inputs.dir, output_dir=out, now=at())) == [
        ("app", None, 2, 1, retained_row[1])
    ]
    assert rows(Table(spark, f"{out}/kept").read()) == [retained_row, retained_row]


def test_error_windows_handle_out_of_order_rows_duplicates_and_extreme_timestamps(
    spark, inputs, out
):
    def make_log_row(line_id, ts, text="an ERROR"):
        return line_id, ts, "app", None, "/log", text

    duplicate_row = make_log_row(2, at(15), "error, error")
    for batch in (
        [make_log_row(9, FAR_FUTURE), duplicate_row],
        [make_log_row(8, EPOCH), make_log_row(3, at(0), "fine")],
        [make_log_row(1, at(0)), duplicate_row],
    ):
        result_df = jobs.log_error_volume_stream(
            spark, inputs.add("log_lines", batch), output_dir=out
        )
    assert rows(result_df, "window_start", "error_lines") == [
        *((EPOCH - minutes * MINUTE, 1) for minutes in (45, 30, 15, 0)),
        *zip(map(at, (-45, -30, -15, 0, 15)), (1, 2, 2, 2, 1)),
        *((FAR_FUTURE - minutes * MINUTE, 1) for minutes in (45, 30, 15, 0)),
    ]


def test_volume_deduplicates_by_id_and_sums_bytes_per_hour(spark, inputs):
    timed_texts = [(0, "é ErRoR"), (59.99, "é ErRoR"), (1, ""), (60, "fine")]
    lines = [
        (n, at(minute), "app", None, "/log", text)
        for n, (minute, text) in enumerate(timed_texts)
    ]
    assert rows(jobs.log_volume(spark, inputs.add("log_lines", lines * 2))) == [
        ("app", None, at(0), 3, 16, 2),
        ("app", None, at(60), 1, 4, 0),
    ]


def test_search_requires_both_path_and_text_to_match(spark, inputs):
    matching_text = "x upstream db timed out y"
    texts = [
        matching_text,
        matching_text,
        "upstream db Connection refused",
        matching_text.upper(),
        "upstream  timed out",
    ]
    unmatched_paths = [
        "/var/log/nginx/old/error.log",
        "/var/log/nginx/error.log.1",
        "/var/log/nginx/errorxlog",
    ]
    unmatched_rows = [
        line
        for n, path in enumerate(unmatched_paths)
        for line in make_log_rows("nginx", [matching_text], path, first_id=10 + n)
    ]
    inputs.add(
        "log_lines",
        make_log_rows("nginx", texts, "/var/log/nginx/.log", host=None) * 2
        + unmatched_rows,
    )
    assert rows(jobs.log_search(spark, inputs.dir), "line_id", "host") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_backup_lines_are_parsed_into_events_or_quarantined(spark, inputs, out):
    expected_events = {
        "Start of backup: /srv": ("started", None, None, None),
        "SUCCESS: Created a.tar.gz (size: 4.0K)": ("created", "a.tar.gz", "4.0K", None),
        "Old backups deleted: 12": ("deleted", None, None, 12),
        "Old backups deleted: 1234567890": ("other", None, None, None),
        "Backup completed successfully": ("completed", None, None, None),
        "ERROR: Directory /srv is gone": ("error", None, None, None),
        "": ("other", None, None, None),
    }
    malformed_lines = [
        "",
        "[2024-02-30 00:00:00] Backup completed successfully",
        "tar: no space",
    ]
    lines = make_log_rows(
        "backup",
        [TIMESTAMP_PREFIX + message for message in expected_events] + malformed_lines,
        host=None,
    )
    jobs.backup_log_table(spark, inputs.add("log_lines", lines * 2), output_dir=out)
    table = ValidatedTable(spark, f"{out}/backup_log")
    parsed_rows = rows(
        table.accepted(), "line_id", "event", "archive", "size_text", "deleted_archives"
    )
    assert [row[1:] for row in parsed_rows] == list(expected_events.values())
    assert rows(table.quarantined(), "raw_line") == [
        (line,) for line in malformed_lines
    ]


def test_malformed_monitor_lines_are_quarantined(spark, inputs, out):
    valid_lines = [
        TIMESTAMP_PREFIX + "UP   | a|b | HTTP 000",
        TIMESTAMP_PREFIX + "DOWN | u | Connection failed (curl exit code: 28)",
    ]
    malformed_lines = [
        "",
        TIMESTAMP_PREFIX + "UP | u | HTTP 200",
        TIMESTAMP_PREFIX + "DOWN | u | HTTP 200",
        valid_lines[0] + "\n",
        valid_lines[0].replace("03-20", "02-30"),
    ]
    jobs.probe_log_table(
        spark,
        inputs.add(
            "log_lines", make_log_rows("monitor", valid_lines + malformed_lines) * 2
        ),
        output_dir=out,
    )
    table = ValidatedTable(spark, f"{out}/probe_log")
    assert rows(table.accepted(), "status", "url", "http_code", "exit_code") == [
        ("DOWN", "u", None, 28),
        ("UP", "a|b", 0, 0),
    ]
    assert rows(table.quarantined(), "raw_line", "status", "exit_code") == sorted(
        (line, None, None) for line in malformed_lines
    )


def test_backup_run_includes_events_until_next_run_starts(spark, inputs):
    messages = [
        "Backup completed successfully",
        "Start of backup: /data",
        "SUCCESS: Created backup_1.tar.gz (size: 4.0K)",
        "SUCCESS: Created other.zip (size: 1M)",
        "Old backups deleted: 2",
        "Old backups deleted: 3",
        "Backup completed successfully",
        "ERROR: Directory /data is missing",
        "Start of backup: /data",
    ]
    lines = [TIMESTAMP_PREFIX + message for message in messages] + [
        "ERROR: from the archiver, without a time"
    ]
    inputs.add("log_lines", make_log_rows("backup", lines, host=None) * 2)
    assert rows(jobs.backup_run_history(spark, inputs.dir)) == [
        (2, None, at(1), at(6), "completed", "backup_1.tar.gz", "4.0K", 5),
        (8, None, at(7), at(7), "failed", None, None, 0),
        (9, None, at(8), at(8), "interrupted", None, None, 0),
    ]
    assert rows(jobs.backup_archive_expiry(spark, inputs.dir, now=at(2, days=8))) == [
        (None, "backup_1.tar.gz", at(2), 8, True, 0)
    ]


def test_shipping_labels_matching_files_and_ships_each_line_once(spark, tmp_path, out):
    root = tmp_path / "collected logs"
    pattern = "/var/log/nginx/*.log"

    def write_log(relative_path, text):
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(text, encoding="utf-8")

    def ship_and_collect():
        return rows(ship_logs(spark, str(root), out, pattern=pattern, job="web"))

    assert ship_and_collect() == []
    write_log("host-a/var/log/nginx/access.log/0001", "same\n\nsame\n")
    write_log("unknown/var/log/nginx/error.log", "помилка")
    for unmatched_path in (
        "nginx/access.LOG",
        "nginx/old/access.log",
        "nginx/access.log.1",
        "auth.log",
    ):
        write_log(f"host-a/var/log/{unmatched_path}/0001", "other\n")
    assert len(ship_and_collect()) == 4

    write_log("host-b+c%2F%25/var/log/nginx/my site.log/0001", "odd names\n")
    assert ship_and_collect() == [
        ("web", None, "/var/log/nginx/error.log", "помилка"),
        ("web", "a", ACCESS_LOG_PATH, ""),
        ("web", "a", ACCESS_LOG_PATH, "same"),
        ("web", "a", ACCESS_LOG_PATH, "same"),
        ("web", "b+c/%", "/var/log/nginx/my site.log", "odd names"),
    ]
    assert rows(read_logs(spark, str(root), pattern, "web")) == ship_and_collect()
