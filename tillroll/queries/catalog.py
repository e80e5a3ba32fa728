"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    audiences,
    categories,
    dashboard,
    predictions,
    publishing,
    reports,
    retention,
    sales,
    segments,
    storage,
    streams,
)

MODULES = (
    storage,
    sales,
    segments,
    retention,
    audiences,
    categories,
    dashboard,
    publishing,
    reports,
    streams,
    predictions,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).partition("\n")[0]


def discover_queries() -> dict[str, Query]:
    """Find the public functions in the query modules that return a DataFrame, with their reference SQL if defined."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
