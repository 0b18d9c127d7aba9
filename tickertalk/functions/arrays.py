"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, explode, size, transform


def count_occurrences(items: Column | str, item: Column | str) -> Column:
    """Count occurrences of `item`, a column or literal string, in an array."""
    return size(items) - size(array_remove(items, item))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines an ordinary expression into every downstream filter that uses it, but does not inline a
    generator. Like any generator, this must be the top-level expression of a selected column.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Unlike `evaluate_once`, this can be nested anywhere."""
    return transform(array(value), lambda x: body(x))[0]
