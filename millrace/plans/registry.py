"""Registry of the library's named queries and their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

DOMAINS = ("retail", "bookings", "product_feed", "clinical", "quality", "profiling")


def all_queries() -> dict[str, Query]:
    return discover_queries(
        *(
            importlib.import_module(f"{__package__}.{domain}.queries")
            for domain in DOMAINS
        )
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the dataset's tables, or None if it has no SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
