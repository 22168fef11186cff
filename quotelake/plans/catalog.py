"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotelake.plans import (
    currencies,
    dashboard,
    ingestion,
    learning,
    loading,
    monitoring,
    quality,
    risk,
    streams,
    trends,
)

QUERY_MODULES = (
    ingestion,
    loading,
    streams,
    dashboard,
    quality,
    monitoring,
    trends,
    currencies,
    risk,
    learning,
)


def get_module_queries(module) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
