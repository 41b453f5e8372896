"""Job discovery and lookup of the reference SQL for each job's expected result."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subpackage's `jobs` module, keyed by name."""
    jobs = {}
    for package in pkgutil.iter_modules(importlib.import_module(__package__).__path__):
        if package.ispkg:
            module = importlib.import_module(f"{__package__}.{package.name}.jobs")
            for name, member in vars(module).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and name[0] != "_"
                ):
                    jobs[name] = member
    return jobs


def load_expected_sql(job: Job) -> str | None:
    """Load the DuckDB SQL that computes the job's default-argument result from the input tables, if it exists.

    It is stored next to the job as `sql/<job name>.sql`, where `{{name}}` expands to the query in `name.sql`.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    def expand_include(match: re.Match) -> str:
        (include_path,) = _PLANS_DIR.glob(f"*/sql/{match[1]}.sql")
        return f"({_expand_sql_includes(include_path)})"

    return re.sub(r"\{\{(\w+)\}\}", expand_include, path.read_text(encoding="utf-8"))
