import inspect
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from opsloom import cli
from opsloom.plans.registry import discover_jobs
from opsloom.sources.tables import Table
from tests.support import at, rows


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_every_job_has_subcommand_matching_its_signature():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        parameters = inspect.signature(job).parameters
        date_options = [
            key.replace("_", "-")
            for key, value in parameters.items()
            if isinstance(value.default, date)
        ]
        options = vars(
            parser.parse_args(
                [
                    name,
                    "--data-dir=tables",
                    *(f"--{key}=2024-03-20" for key in date_options),
                ]
            )
        )
        assert options["run"] is job
        assert set(parameters) - set(options) <= {"spark", "model"}


def test_options_are_parsed_to_expected_types():
    args = parse(
        "ssh_bans_stream --data-dir d --threshold 5 --within 90s --lateness 2d --follow"
    )
    assert (args.threshold, args.within, args.lateness, args.follow) == (
        5,
        timedelta(seconds=90),
        timedelta(2),
        True,
    )
    assert parse(
        "inventory_role_groups --data-dir d --required-tags a=1 b=="
    ).required_tags == {"a": "1", "b": "="}
    assert (
        parse("kv_values_as_of --data-dir d --as-of 2024-03-20T02:00+02:00").as_of
        == at()
    )


def test_now_defaults_to_current_time():
    assert datetime.now(UTC) - parse("log_retention --data-dir d").now < timedelta(
        minutes=1
    )


@pytest.mark.parametrize(
    "command",
    [
        "log_volume",
        "log_volume --data-dir d --every soon",
        "kv_values_as_of --data-dir d",
        "no_such_job",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        parse(command)


def test_command_writes_outputs_and_saves_result(spark, inputs, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    inputs.add(
        "log_lines",
        [
            (1, at(days=-3), "app", "a", "/log", "old"),
            (2, at(), "app", "a", "/log", "new"),
        ],
    )
    options = [
        "--data-dir",
        inputs.dir,
        "--output-dir",
        out,
        "--now",
        "2024-03-20",
        "--days",
        "1",
    ]
    cli.main(["log_retention", *options, "--save", f"{out}/result"])
    assert rows(Table(spark, f"{out}/kept").read(), "line") == [("new",)]
    assert rows(spark.read.parquet(f"{out}/result")) == [("app", "a", 1, 1, at())]


def test_ask_model_answers_exits_without_configured_model(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(SystemExit, match="No model is configured"):
        cli.main(["ask_model_answers", "--data-dir", "unread"])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []
