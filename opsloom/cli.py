"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import re
import signal
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from opsloom.plans.logs.shipping import ship_logs
from opsloom.plans.questions.answers import MODEL_CONF_PREFIX, get_configured_model
from opsloom.plans.questions.jobs import ask_model_answers
from opsloom.plans.registry import Job, discover_jobs
from opsloom.session import build_session
from opsloom.sources.jdbc import extract_table
from opsloom.sources.snapshots import restore_snapshot
from opsloom.sources.tables import read_output
from opsloom.sources.textlog import read_text_log

# Commands that read from sources other than the input tables.
_OTHER_COMMANDS = {
    command.__name__: command
    for command in (
        ship_logs,
        extract_table,
        read_output,
        read_text_log,
        restore_snapshot,
    )
}

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    args = vars(build_parser().parse_args(argv))
    job, master, save_path, num_rows = (
        args.pop(name) for name in ("run", "master", "save", "show")
    )
    logging.basicConfig(format="[%(asctime)s] %(message)s", datefmt="%Y-%m-%d %H:%M:%S")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master)
    if job is ask_model_answers and get_configured_model(spark) is None:
        raise SystemExit(f"No model is configured under {MODEL_CONF_PREFIX}.")
    # PySpark's SIGINT handler calls into the JVM, which fails while awaiting a streaming query.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        result_df = job(spark, **args)
    except KeyboardInterrupt:
        raise SystemExit("Stopped. Run the same command again to continue.") from None
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="opsloom", description="Spark jobs for operational data."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted({**discover_jobs(), **_OTHER_COMMANDS}.items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(command, job)
        command.add_argument(
            "--save",
            metavar="DIR",
            help="write the result to this new folder as Parquet",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set one"
        )
        command.set_defaults(run=job)
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 10m, 2h or 7d."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            raise argparse.ArgumentError(self, "expected KEY=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    time_defaults = {"now": now, "today": now.date()}
    for name, param in inspect.signature(job).parameters.items():
        if (options := _get_argparse_options(param.annotation)) is None:
            continue
        # A job's date and datetime defaults are hard-coded, so scheduled runs must not fall back on them.
        default = (
            time_defaults.get(name, param.empty)
            if isinstance(param.default, date)
            else param.default
        )
        if default is param.empty:
            options["required"] = True
        else:
            options.update(
                default=default,
                help=None if default is None else "default: %(default)s",
            )
        command.add_argument(f"--{name.replace('_', '-')}", **options)


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the `add_argument` options for a type annotation, or None if the CLI does not support the type."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    return {
        str: {},
        int: {"type": int},
        float: {"type": float},
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat, "metavar": "DATE"},
        datetime: {"type": moment, "metavar": "TIME"},
        timedelta: {"type": duration, "metavar": "SPAN"},
        Sequence: {"nargs": "+", "type": next(iter(get_args(annotation)), str)},
        Mapping: {"nargs": "*", "action": _Pairs, "metavar": "KEY=VALUE"},
        Literal: {"choices": get_args(annotation)},
    }.get(get_origin(annotation) or annotation)
