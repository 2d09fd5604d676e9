"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltone.queries import (
    cleaning,
    evaluation,
    features,
    feed,
    profiles,
    rows,
    streams,
    training,
)

QUERY_MODULES = (
    rows,
    profiles,
    cleaning,
    features,
    training,
    evaluation,
    feed,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name. Every public function defined in a query module is a query."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
