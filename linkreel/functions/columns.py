"""Small helpers for building projections and aggregates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expression so it cannot be inlined into downstream filters and projections.

    Spark copies a projected expression into every filter on it, so a URL or document would be
    reparsed for each predicate. The output of a single-row generator is never inlined.
    """
    return F.explode(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def zero_if_null(*names: str) -> list[Column]:
    """Replace nulls with 0 in count columns, such as after an outer join, keeping their names."""
    return [F.coalesce(F.col(name), F.lit(0)).alias(name) for name in names]


def row_count() -> Column:
    """Count the rows in a group, including nulls."""
    return F.count(F.lit(1))
