from opsloom.plans.keyvalue import jobs
from tests.support import at, make_log_rows, rows


# All commands in these tests are synthetic.
def make_command_rows(*commands):
    return make_log_rows(
        "kv", [f"1.5 [0 127.0.0.1:1] {command}" for command in commands], host=None
    )


def test_values_as_of_uses_latest_change_up_to_cutoff(spark, inputs):
    changes = [
        '"SET" "a" "1"',
        '"del" "a"',
        '"Set" "a" "2"',
        '"SET" "" ""',
        '"SET" "b" "1"',
        '"DEL" "b"',
    ]
    ignored_commands = ['"GET" "a"', '"SET" "a"', '"DEL" "a" "b"', '"SET" "a" "3" "EX"']
    inputs.add(
        "log_lines",
        make_command_rows(*changes, *ignored_commands, '"SET" "a" "too late"'),
    )
    assert rows(jobs.kv_values_as_of(spark, inputs.dir, as_of=at(9))) == [
        (None, "", "", 4, at(3)),
        (None, "a", "2", 3, at(2)),
    ]


def test_late_change_does_not_overwrite_newer_value_or_restore_deleted_key(
    spark, inputs, out
):
    log_rows = make_command_rows(
        '"SET" "a" "old"',
        '"SET" "b" "old"',
        '"SET" "c" "only"',
        '"SET" "a" "new"',
        '"DEL" "b"',
    )
    for batch in (log_rows[3:], log_rows[:3]):
        values_df = jobs.kv_upsert_stream(
            spark, inputs.add("log_lines", batch), output_dir=out
        )
    assert rows(values_df, "key_name", "key_value") == [("a", "new"), ("c", "only")]


def test_key_version_ends_at_next_change(spark, inputs):
    inputs.add(
        "log_lines",
        make_command_rows(
            '"SET" "a" "1"', '"SET" "a" "2"', '"DEL" "a"', '"SET" "a" "3"'
        )
        * 2,
    )
    assert rows(
        jobs.kv_key_versions(spark, inputs.dir),
        "version",
        "key_value",
        "set_at",
        "ended_at",
    ) == [
        (1, "1", at(0), at(1)),
        (2, "2", at(1), at(2)),
        (3, "3", at(3), None),
    ]
