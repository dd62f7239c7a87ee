"""Array expressions that Spark does not provide, composed from its built-in functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large or nested array literal in a single JVM call, whereas `lit` makes one call per element."""
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(_strides(F.size(sorted_array)), lit(0), advance)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Return whether an ascending array contains `value`, or false if the array is null."""
    return coalesce(
        get(sorted_array, count_below(sorted_array, value)) == value, lit(False)
    )


def cumulative_sum(values: Column) -> Column:
    """Compute inclusive prefix sums. Stride doubling is O(n log n), whereas appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return bind_once(
        values, lambda arr: aggregate(_strides(F.size(arr)), arr, add_shifted)
    )


def _strides(size: Column) -> Column:
    """Return the powers of two up to `size`, in descending order."""
    max_exponent = log2(greatest(size, lit(1)) + 0.5).cast("int")
    return transform(
        sequence(max_exponent, lit(0), lit(-1)),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
