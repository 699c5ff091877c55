"""Registry of named queries: every `query_<name>(spark, input_dir)` function on telemetry.

Queries that can be expressed in SQL have a reference `<name>.sql` next to their module, written in
DuckDB's dialect over views named after the raw tables. Tests compare each query with its SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PREFIX = "query_"

# The subpackages whose queries read match telemetry.
QUERY_PACKAGES = (
    "analytics",
    "audits",
    "models",
    "plans",
    "ratings",
    "sources",
    "streaming",
    "tables",
)

_PACKAGE_DIR = Path(__file__).parent

# A SQL statement declares its dependencies in a line such as `-- uses: game_state`.
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in alphabetical order."""
    queries = {}
    for package in QUERY_PACKAGES:
        for module_info in pkgutil.iter_modules([str(_PACKAGE_DIR / package)]):
            module = importlib.import_module(
                f"{__package__}.{package}.{module_info.name}"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(QUERY_PREFIX):
                    queries[name.removeprefix(QUERY_PREFIX)] = function
    return dict(sorted(queries.items()))


@cache
def statement_files() -> dict[str, Path]:
    """Return all SQL file paths keyed by name, including those only used as dependencies."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def statement(name: str) -> str:
    """Load the SQL statement `name` with its dependencies included."""
    return prepend_cte_dependencies(statement_files()[name].read_text(encoding="utf-8"))


def prepend_cte_dependencies(sql: str) -> str:
    """Prepend the dependencies declared in `sql` as common table expressions."""
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
