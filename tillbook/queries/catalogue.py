"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    analytics,
    audits,
    estimates,
    feed,
    files,
    loads,
    models,
    reports,
    streams,
)

_MODULES = (files, loads, reports, feed, audits, analytics, streams, estimates, models)


@dataclass(frozen=True)
class Query:
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def catalogue() -> dict[str, Query]:
    """Return a Query for each public function in the query modules, keyed by function name."""
    return {
        name: Query(value, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
