"""Registry of this package's jobs and their equivalent SQL queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from inventmap import plans, streaming

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs listed in ``JOBS`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have an equivalent SQL query."""
    return sorted(set(jobs()) & set(_sql_files()))


def sql(name: str) -> str:
    """Build a DuckDB query over the input tables that reproduces the default output of the job ``name``.

    The query is stored in ``<name>.sql`` next to the job. Dependencies listed in a ``-- uses:`` line become CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = _sql_files()[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(query):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{query})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
