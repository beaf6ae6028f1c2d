"""Linear algebra on ``array<double>`` columns."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    expr,
    get,
    lit,
    raise_error,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

# Up to this width, expressions are unrolled element by element so they benefit from codegen. Spark evaluates
# higher-order functions in interpreted mode.
UNROLLED_WIDTH = 16


def literal(values: Iterable[float]) -> Column:
    """Create a constant vector column."""
    elements = ", ".join(f"double('{float(value)!r}')" for value in values)
    return expr(f"cast(array({elements}) as array<double>)")


def filled(value: float, width: Column | int) -> Column:
    """Create a vector of ``value`` repeated ``width`` times; empty if ``width`` is below 1."""
    return array_repeat(lit(float(value)), width)


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Never returns null; true for an empty vector."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    matches = [
        array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return (matches[0] | matches[1] | matches[2]).eqNullSafe(False)


def is_usable(vector: Column, width: Column | int | None = None) -> Column:
    """Check that a vector is finite and has exactly ``width`` elements, or at least one if ``width`` is ``None``."""
    length = array_size(vector)
    return (length > 0 if width is None else length == width) & all_finite(vector)


def element_sum(vector: Column) -> Column:
    """Sum the elements. Returns 0 for an empty vector and null if any element is null."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product. Raises an error if the vector lengths differ."""
    return _require_length(
        left, array_size(right), element_sum(zip_with(left, right, lambda x, y: x * y))
    )


def dot_constant(vector: Column, weights: Sequence[float]) -> Column:
    """Compute :func:`dot` with a constant vector."""
    if not 0 < len(weights) <= UNROLLED_WIDTH:
        return dot(vector, literal(weights))
    terms = (get(vector, i) * float(weight) for i, weight in enumerate(weights))
    return _require_length(vector, len(weights), reduce(add, terms))


def scale(vector: Column, factor: Column | float) -> Column:
    """Multiply each element by ``factor``."""
    return transform(vector, lambda x: x * factor)


def divide(vector: Column, divisor: Column | float) -> Column:
    """Divide each element by ``divisor``."""
    return transform(vector, lambda x: x / divisor)


def add_scaled(vector: Column, other: Column, factor: Column | float) -> Column:
    """Compute ``vector + factor * other``. Raises an error if the vector lengths differ."""
    return _require_length(
        vector, array_size(other), zip_with(vector, other, lambda x, y: x + y * factor)
    )


def norm(vector: Column) -> Column:
    """Compute the Euclidean norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance."""
    return norm(add_scaled(left, right, -1.0))


def weighted_sum(vector: Column, weight: Column, width: int) -> Column:
    """Aggregate function: sum ``weight * vector`` over equal-width vectors, with map-side partial aggregation."""
    if width <= UNROLLED_WIDTH:
        return array(*(F.sum(get(vector, i) * weight) for i in range(width)))
    return vector_to_array(Summarizer.sum(array_to_vector(scale(vector, weight))))


def collect_vector(pos: Column, value: Column) -> Column:
    """Aggregate function: collect a group's ``(pos, value)`` rows into a vector. Inverse of ``posexplode_outer``."""
    element = when(pos.isNotNull(), struct(pos.alias("pos"), value.alias("value")))
    return sort_array(collect_list(element))["value"]


def _require_length(vector: Column, length: Column | int, result: Column) -> Column:
    """Raise an error on a length mismatch, since Spark would otherwise pad the shorter vector with nulls."""
    return when(
        array_size(vector) != length, raise_error("vectors differ in length")
    ).otherwise(result)
