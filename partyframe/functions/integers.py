"""Overflow-safe integer arithmetic that stays exact beyond 64 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, try_divide

INT64_MAX = 2**63 - 1
EXACT_TYPE = "decimal(38,0)"


def widen(value: Column) -> Column:
    """Cast an integer to a type in which sums of 64-bit values cannot overflow."""
    return value.cast(EXACT_TYPE)


def narrow(value: Column) -> Column:
    """Cast a widened integer back to ``bigint``, returning null on overflow."""
    return value.try_cast("bigint")


def exact_sum(value: Column) -> Column:
    """Aggregate function: return the exact, widened sum of the non-null integers.

    The four 16-bit chunks are summed as longs and recombined once per group. This is about twice as fast as summing
    decimals and is exact for groups of up to 2**47 rows.
    """
    value = value.cast("bigint")
    total = widen(F.sum(shiftright(value, 48)))
    for shift in (32, 16, 0):
        total = total * 0x10000 + F.sum(shiftright(value, shift).bitwiseAND(0xFFFF))
    return total


def exact_mean(value: Column) -> Column:
    """Aggregate function: average the non-null integers, rounding only at the end so large values cancel exactly."""
    return try_divide(exact_sum(value).cast("double"), count(value))
