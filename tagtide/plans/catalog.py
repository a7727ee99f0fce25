"""Registry of the predefined queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide.plans import (
    estimates,
    feed,
    history,
    insights,
    intake,
    live,
    searches,
    series,
    tiers,
    trends,
)

_QUERY_MODULES = (
    intake,
    feed,
    trends,
    series,
    tiers,
    searches,
    insights,
    history,
    estimates,
    live,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
