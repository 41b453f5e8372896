"""Check that every job with reference SQL matches that SQL's result on the sample tables."""

import pytest

from opsloom.plans.registry import discover_jobs, load_expected_sql
from tests.support import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = {
    name: job for name, job in discover_jobs().items() if load_expected_sql(job)
}

HOT_KEY_SPLITTING_JOBS = [
    "backup_run_history",
    "health_changes_stream",
    "kv_key_versions",
    "ledger_backfill_merge",
    "nginx_dashboard",
    "probe_failure_streaks",
    "probe_outages",
    "ssh_ban_summary",
    "ssh_failure_bursts",
    "ssh_logins_after_failures",
    "subnet_conflict_groups",
]


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_result_matches_sql(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        JOBS_WITH_EXPECTED_SQL[name](spark, data_dir),
        load_expected_sql(JOBS_WITH_EXPECTED_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize("name", HOT_KEY_SPLITTING_JOBS)
def test_result_matches_sql_when_hot_keys_are_split(
    spark, sample_data, tiny_slices, name
):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(
        JOBS_WITH_EXPECTED_SQL[name](spark, data_dir),
        load_expected_sql(JOBS_WITH_EXPECTED_SQL[name]),
        data_dir,
    )
