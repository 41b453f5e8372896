from types import SimpleNamespace

import pytest

from opsloom.session import (
    SHARED_DIR_CONF_KEY,
    run_in_parallel,
    new_scratch_dir,
    settings,
    get_shared_dir,
)


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_are_unique_and_under_shared_dir():
    session = make_stub_session("yarn", {SHARED_DIR_CONF_KEY: "hdfs:///shared/"})
    assert new_scratch_dir(session).startswith("hdfs:///shared/opsloom-")
    assert new_scratch_dir(session) != new_scratch_dir(session)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(make_stub_session(master, {}))


def test_settings_do_not_override_session_conf_and_are_reverted_on_exit(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.opsloom.example"]
    with settings(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["8", "3"]
    assert [spark.conf.get(key, None) for key in keys] == ["8", None]


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])
