"""Registry of named queries and the DuckDB reference SQL they are tested against."""

from __future__ import annotations

import inspect
import re
import textwrap
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.climate import queries as climate
from skyledger.plans.geocoding import queries as geocoding
from skyledger.plans.ingest import queries as ingest
from skyledger.plans.models import queries as models
from skyledger.plans.quality import queries as quality
from skyledger.plans.spatial import queries as spatial
from skyledger.plans.steps import queries as steps
from skyledger.plans.store import queries as store
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    store,
    geocoding,
    spatial,
    quality,
    climate,
    models,
    streaming,
    steps,
)
_SHARED_CTE_DIR = Path(__file__).parent / "operators" / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name, in module order."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def duckdb_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement over the input tables, or None if there is none.

    The statement is read from `sql/<name>.sql` next to the query's module. It may reference shared
    CTEs in `operators/sql`, such as `station_hours`, which are prepended as a WITH clause.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text()) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    ctes = {path.stem: path.read_text() for path in _SHARED_CTE_DIR.glob("*.sql")}

    def find_referenced_ctes(sql: str) -> list[str]:
        return [
            name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in ctes
        ]

    dependencies = {}
    pending = find_referenced_ctes(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_ctes(ctes[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    if not dependencies:
        return statement
    order = TopologicalSorter(dependencies).static_order()
    clauses = ",\n".join(
        f"{name} AS (\n{textwrap.indent(ctes[name], '    ')})" for name in order
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{textwrap.indent(statement, '    ')}\n)"
