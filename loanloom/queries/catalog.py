"""Discover the named queries and their DuckDB reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from textwrap import indent

from pyspark.sql import DataFrame

from loanloom import plans, streaming
from loanloom.queries import jobs, kpis, ledger, quality, reports, risk, tape

QUERY_MODULES = (tape, quality, ledger, kpis, reports, risk, jobs)

# A statement declares its dependencies in a ``-- uses:`` comment and selects from them by name.
USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def sql_statements() -> dict[str, str]:
    """Return the contents of every query and job ``.sql`` file, keyed by file stem."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in (*QUERY_MODULES, plans, streaming)
        for file in files(package).iterdir()
        if file.name.endswith(".sql")
    }


def duckdb_sql(name: str) -> str:
    """Build a self-contained DuckDB query for ``name`` over views named after the input tables."""
    ctes = [
        f"{cte_name} AS (\n{indent(sql_statements()[cte_name], '    ')})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = " ".join(USES_PATTERN.findall(sql_statements()[name])).split()
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
