import bz2
import gzip
import zlib
from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

import pytest

from opsloom.plans.logs import shipping
from opsloom.plans.logs.shipping import ship_logs
from opsloom.session import settings
from opsloom.sources import arrivals
from opsloom.sources.inputs import MAX_BATCH_BYTES_CONF_KEY
from opsloom.sources.logfiles import read_logs, index_new_log_files
from opsloom.sources.tables import Table
from opsloom.streaming import runner
from tests.support import crashing, rows

# All hosts and log lines in these tests, including the malformed ones, are synthetic.
LOG_GLOB = "/log/*.log"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "logs 100%"


def write(root, relative_path, content):
    (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (root / relative_path).write_bytes(content)


def run_log_shipping(spark, root, output_dir, **options):
    return ship_logs(
        spark, str(root), output_dir, pattern=LOG_GLOB, job="web", **options
    )


@contextmanager
def results_limited_to(spark, size):
    conf = spark.sparkContext._conf
    conf_key = "spark.driver.maxResultSize"
    original_size = conf.get(conf_key, "1g")
    conf.set(conf_key, str(size))
    try:
        yield
    finally:
        conf.set(conf_key, original_size)


@contextmanager
def after_each_append(action):
    original_append = Table.append

    def append_with_callback(table, *args):
        original_append(table, *args)
        action(table)

    with mock.patch.object(Table, "append", append_with_callback):
        yield


def stop(_):
    raise RuntimeError("stopped by the test")


def test_file_listing_can_exceed_driver_max_result_size(spark, root, out):
    num_tasks = max(8, spark.sparkContext.defaultParallelism)
    hosts = [str(n) for n in range(100 * num_tasks)]
    for host in hosts:
        write(root, f"host-{host}/log/a.log/1", host.encode())
    with results_limited_to(spark, 20_000 * num_tasks):
        entries_df = run_log_shipping(spark, root, out)
    assert rows(entries_df, "host", "line") == sorted(zip(hosts, hosts))


@pytest.mark.parametrize(("stretch", "block"), [(1, 1), (7, 3), (2**23, 2**20)])
def test_shipped_lines_match_spark_text_reader(
    spark, root, out, monkeypatch, stretch, block
):
    monkeypatch.setattr(arrivals, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(arrivals, "BLOCK_BYTES", block)
    text = (
        "\ufeff\ufeffa\r\n\n\ufeffb\rc\x0b\x0c\x85\u2028\0\n\r\r\nї".encode()
        + b"x" * 50
        + b"\nend"
    )
    segments = {
        "1": text,
        "2.gz": gzip.compress(text) * 2,
        "3.bz2": bz2.compress(b"z\n\nz"),
        "4": b"",
        "5": b"\n",
    }
    ignored_files = dict.fromkeys(
        ["_draft", ".draft", "6._COPYING_", "deeper/1"], b"hidden\n"
    )
    for name, content in {
        **segments,
        **ignored_files,
        "7.deflate": zlib.compress(text),
        "8": "\ufeff".encode(),
    }.items():
        write(root, f"host-a/log/a.log/{name}", content)
    for relative_path in ("unknown/log/b.log", "stray.log", "host-b/log"):
        write(root, relative_path, text)
    shipped_rows = rows(run_log_shipping(spark, root, out))
    assert shipped_rows == rows(read_logs(spark, str(root), LOG_GLOB, "web"))
    assert len(shipped_rows) == 43


def test_preserves_invalid_utf8_bytes(spark, root, out):
    write(root, "unknown/log/a.log", b"a\xff\xc3\n")
    assert rows(run_log_shipping(spark, root, out).selectExpr("hex(line)")) == [
        ("61FFC3",)
    ]


def test_ships_exactly_once_after_crash_before_or_after_append(spark, root, out):
    write(root, "host-a/log/a.log/1", b"1\n")
    with crashing(Table, "append"):
        run_log_shipping(spark, root, out)
    write(root, "host-a/log/a.log/2", b"2\n")
    with after_each_append(stop), pytest.raises(Exception, match="stopped by the test"):
        run_log_shipping(spark, root, out)
    write(root, "host-a/log/a.log/0", b"0\n")
    assert rows(run_log_shipping(spark, root, out), "line") == [("0",), ("1",), ("2",)]


def test_follow_mode_discovers_new_files(spark, root, out, monkeypatch):
    def add_file_then_stop(table):
        if (root / "host-b").exists():
            stop(table)
        write(root, "host-b/log/a.log", b"later\n")

    for module in (runner, shipping):
        monkeypatch.setattr(module, "POLL_EVERY", timedelta(seconds=1))
    write(root, "host-a/log/a.log", b"first\n")
    with after_each_append(add_file_then_stop), pytest.raises(
        Exception, match="stopped by the test"
    ):
        run_log_shipping(spark, root, out, follow=True)
    assert rows(Table(spark, f"{out}/entries").read(), "host", "line") == [
        ("a", "first"),
        ("b", "later"),
    ]


def test_micro_batch_respects_max_batch_bytes(spark, root, out):
    for n in range(5):
        write(root, f"host-a/log/a.log/{n}", b"x" * 9_999 + b"\n")
    row_counts = []
    with settings(spark, {MAX_BATCH_BYTES_CONF_KEY: "25000"}), after_each_append(
        lambda table: row_counts.append(table.read().count())
    ):
        assert run_log_shipping(spark, root, out).count() == 5
    assert sorted(
        after - before for before, after in zip([0, *row_counts], row_counts)
    ) == [1, 2, 2]


@pytest.mark.parametrize("file_source", [False, True])
def test_existing_output_resumes_with_its_original_source_type(
    spark, root, out, file_source
):
    write(root, "host-a/log/a.log/1", b"1\n")
    run_log_shipping(spark, root, out, file_source=file_source)
    write(root, "host-a/log/a.log/2", b"2\n")
    assert rows(
        run_log_shipping(spark, root, out, file_source=not file_source), "line"
    ) == [("1",), ("2",)]


def test_ships_logs_from_hadoop_only_filesystem(spark, tmp_path, out):
    write(tmp_path, "mounted/host-a/log/a.log", b"line\n")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./in", tmp_path.as_uri()
    )
    assert rows(run_log_shipping(spark, "viewfs://logs/in/mounted", out)) == [
        ("web", "a", "/log/a.log", "line")
    ]


def test_missing_indexed_file_raises_unless_ignore_missing_files_is_set(
    spark, root, out
):
    write(root, "host-a/log/a.log", b"kept\n")
    write(root, "host-a/log/b.log", b"gone\n")
    index_new_log_files(spark, str(root), LOG_GLOB, out)
    (root / "host-a/log/b.log").unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        rows(read_logs(spark, str(root), LOG_GLOB, "web", record_dir=out))
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert rows(
            read_logs(spark, str(root), LOG_GLOB, "web", record_dir=out), "line"
        ) == [("kept",)]
