"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if ``func`` references it repeatedly.

    Spark does not eliminate common subexpressions across array lambdas.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def is_in_list(column: Column, values: Collection[str]) -> Column:
    """Test membership like ``isin``, without creating a literal column per value (minutes for a long list)."""
    return Column(column._jc.isInCollection(sorted(values)))


def array_remove_all(items: Column, values_to_remove: Collection[str]) -> Column:
    """Remove exact matches from a string array, preserving order and duplicates."""
    if not values_to_remove:
        return items
    return F.filter(items, lambda item: ~is_in_list(item, values_to_remove))


def collect_ordered(position: Column, **values: Column) -> Column:
    """Aggregate rows into an array of structs of the named ``values``, ordered by ``position``.

    Rows with a null position are skipped. Values must be null if and only if the position is null.
    Collecting separate lists and zipping them is about twice as fast as collecting structs.
    """
    lists = (
        F.collect_list(value).alias(name)
        for name, value in {"position": position, **values}.items()
    )
    return F.sort_array(F.arrays_zip(*lists))
