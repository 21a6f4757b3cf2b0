"""Numeric column functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, get, lit, when

from vitalstream.functions.literals import typed_literal


def floor_as_double(value: Column) -> Column:
    """Return the floor of a double as a double.

    Spark's ``floor`` returns a 64-bit integer, which invalid vitals can overflow. Doubles that
    large have no fractional part, so they are returned unchanged.
    """
    return when(F.abs(value) < 1e18, floor(value).cast("double")).otherwise(value)


def find_partition_point(
    values: Sequence[float], predicate: Callable[[Column], Column]
) -> Column:
    """Count the values that satisfy ``predicate``, which must be true only for a prefix of them.

    Uses binary search, for example to locate a value among sorted bucket boundaries.
    """
    element_type = (
        "BIGINT" if all(isinstance(value, int) for value in values) else "DOUBLE"
    )
    values_array = typed_literal(list(values), f"ARRAY<{element_type}>")
    steps = typed_literal(
        [1 << bit for bit in reversed(range(len(values).bit_length()))], "ARRAY<INT>"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(predicate(get(values_array, acc + step - 1)), acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
