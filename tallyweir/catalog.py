"""Query registry, with reference SQL for the queries that have an exact result.

A query is a public function taking ``(spark, root)`` in a package's ``queries`` module, where
``root`` contains the four raw line tables. Its SQL is ``sql/<name>.sql`` in the same package.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "loading",
    "quality",
    "analytics",
    "forensics",
    "graph",
    "streaming",
    "sketches",
    "models",
    "sources",
    "storage",
    "operators",
    "functions",
)


def queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages (all by default), keyed by name."""
    registry = {}
    for package in packages or PACKAGES:
        module = import_module(f"tallyweir.{package}.queries")
        for name, obj in vars(module).items():
            is_module_function = (
                inspect.isfunction(obj) and obj.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = obj
    return registry


def with_record_ctes(select_sql: str) -> str:
    """Prepend the typed-record CTEs, defined over the line table views, to a DuckDB query."""
    cte_file = resources.files("tallyweir.sources") / "sql" / "records.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_reference_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return with_record_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
