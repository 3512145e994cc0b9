"""Registry of queries and jobs, and the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from types import ModuleType

PACKAGES = ("quaybook.plans", "quaybook.jobs", "quaybook.streaming", "quaybook.models")

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_commands() -> dict[str, Callable]:
    """Return all public functions in `PACKAGES` whose first parameters are `spark` and `data_dir`."""
    commands = {}
    for package in map(importlib.import_module, PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands |= get_module_commands(importlib.import_module(module_info.name))
    return commands


def get_module_commands(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every file in the packages' `sql` directories, keyed by name."""
    sql_dirs = [files(package) / "sql" for package in PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return the named SQL query and its transitive dependencies, in topological order.

    A file declares the files it selects from with a `-- uses: a, b` line.
    """
    sql = sql_files()[name]
    queries: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            queries |= resolve_sql_dependencies(dependency)
    return queries | {name: sql}


def build_duckdb_query(name: str) -> str:
    """Build a single DuckDB statement that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})"
        for alias, sql in resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
