"""Discovery of jobs and their SQL equivalents by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tillwork import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all public batch and streaming functions that take ``(spark, source, ...)``, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB query equivalent to running job ``name`` with its default options.

    The query is independent of the Spark code and is stored in ``<name>.sql`` next to the job.
    """
    return expand_subqueries(sql_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the package's query of that name, as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
    )


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
