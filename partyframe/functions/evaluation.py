"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``select`` expression so it is evaluated once per row, before any downstream filter on it.

    When Spark pushes a predicate below a projection, it inlines the full expression for every column reference.
    Wrapping the expression in a generator prevents this, as predicates on its output cannot be pushed below it.
    """
    return explode(array(expr))
