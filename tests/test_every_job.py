"""Tests for invariants that every job must satisfy."""

import pytest

from opsloom.plans.registry import discover_jobs
from opsloom.sources.inputs import SCHEMAS
from tests.support import InputTables

TABLE_SUMMARY_JOBS = {"school_row_counts", "school_backup", "school_restore_verify"}
NON_SCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    inputs = InputTables(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        inputs.add(table, [])
    return inputs.dir


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the plan of every write and checkpoint, since these are missing from the returned DataFrame's plan."""
    df_class = type(spark.range(0))

    def with_explain(method):
        def wrapper(df):
            df.explain()
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))


def test_write_plans_are_captured(spark, explained_writes, capsys, out):
    spark.range(1).crossJoin(spark.range(1).toDF("other")).write.parquet(out)
    assert "BroadcastNestedLoopJoin" in capsys.readouterr().out


@pytest.mark.parametrize("name", discover_jobs())
def test_job_avoids_non_scalable_operators_and_handles_empty_input(
    spark, empty_tables, explained_writes, capsys, name
):
    result_df = discover_jobs()[name](spark, empty_tables)
    result_df.explain()
    plans = capsys.readouterr().out
    assert [operator for operator in NON_SCALABLE_OPERATORS if operator in plans] == []
    assert len(result_df.collect()) == (4 if name in TABLE_SUMMARY_JOBS else 0)
