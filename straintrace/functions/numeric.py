"""Numeric column expressions, including random values that are deterministic across retries."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def double_array(values: Sequence[float]) -> Column:
    """Build a constant array from one JSON literal to avoid a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 on division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Sum in fixed point so the result does not depend on task completion order.

    Use this for ranking scores, where floating-point rounding could reorder ties.
    """
    return F.sum(value.cast("decimal(38, 22)")).cast("double")


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the seed and row keys to 64 pseudorandom bits, with a separate stream per `salt`."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_index(bits: Column, size: Column | int) -> Column:
    """Map random bits to a uniform integer in [0, `size`)."""
    return pmod(bits, lit(size))


def random_fraction(bits: Column) -> Column:
    """Map random bits to a uniform double in [0, 1)."""
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(1 << _MANTISSA_BITS)
