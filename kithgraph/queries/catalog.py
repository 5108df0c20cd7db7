"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgraph.queries import (
    ages,
    estimates,
    friends,
    predictions,
    reports,
    services,
    steps,
    streams,
    structure,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    friends,
    ages,
    structure,
    upkeep,
    services,
    streams,
    estimates,
    predictions,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
