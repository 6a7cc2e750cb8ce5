"""Array expressions missing from Spark, composed from its built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are less than ``limit``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) < limit, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )
