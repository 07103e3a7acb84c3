"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import (
    dashboard,
    history,
    learning,
    live,
    maintenance,
    monitoring,
    pollution,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        live,
        quality,
        history,
        dashboard,
        maintenance,
        monitoring,
        pollution,
        learning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def sql_of(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
