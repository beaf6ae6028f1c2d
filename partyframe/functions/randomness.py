"""Deterministic random numbers derived from a row's key.

Spark's built-in ``rand`` depends on a row's position in its partition. These values depend only on the seed and key,
so they are stable across repartitioning and task retries.
"""

import math
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

_MANTISSA_BITS = 53


def seed_or_random(seed: int | None) -> int:
    """Return ``seed``, or generate a random seed if it is ``None``."""
    return secrets.randbits(63) if seed is None else seed


def uniform(seed: int, *key_cols: Column) -> Column:
    """Generate a uniform random value in ``[0, 1)``."""
    bits = xxhash64(lit(seed).cast("bigint"), *key_cols)
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) * 2.0**-_MANTISSA_BITS


def normal(seed: int, *key_cols: Column) -> Column:
    """Generate a standard normal value using the Box-Muller transform."""
    radius = sqrt(log(1.0 - uniform(seed, *key_cols, lit(1))) * -2.0)
    return radius * cos(uniform(seed, *key_cols, lit(2)) * math.tau)


def normal_vector(width: Column | int, seed: int, *key_cols: Column) -> Column:
    """Generate a vector of ``width`` independent standard normal values."""
    return transform(
        array_repeat(lit(0), width), lambda _, pos: normal(seed, *key_cols, pos)
    )
