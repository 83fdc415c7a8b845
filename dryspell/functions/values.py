"""Scalar column expressions with explicit null handling."""

import math
import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

# Floating-point sums vary slightly with row order. Round to this many decimals before ranking or
# applying thresholds so that the noise does not affect the result.
COMPARISON_DECIMALS = 6

_UNIFORM_BITS = 53
_SKETCH_GROUPS = 256


def round_for_comparison(value: Column | str) -> Column:
    """Round to the precision used for ranking and threshold checks."""
    return F.round(value, COMPARISON_DECIMALS)


def cap(value: Column, upper: float) -> Column:
    """Replace NaN and values above ``upper`` with ``upper``. Unlike ``least``, preserve nulls."""
    return when(value > upper, upper).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).otherwise(cap(value, upper))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def null_safe_isin(value: Column, options: Collection[Any]) -> Column:
    """Test membership like ``isin``, but let ``None`` in ``options`` match null."""
    is_match = value.isin([option for option in options if option is not None])
    return is_match | value.isNull() if None in options else is_match


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, do not treat NaN as missing."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, treating null as 0."""
    return reduce(operator.add, (coalesce(column, lit(0)) for column in columns))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set. Use ``bit_or`` to build a bitset."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up the key in a small mapping of literals or columns; return null if not found."""
    (first_key, first_value), *others = mapping.items()
    result = when(key == first_key, first_value)
    for other_key, value in others:
        result = result.when(key == other_key, value)
    return result


def row_hash(columns: Collection[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits, adding null flags because Spark's hashes skip nulls."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def uniform_hash(columns: Collection[str], seed: int) -> Column:
    """Hash the columns and seed to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand``, each row's value is stable across task retries and changes in row order.
    """
    top_bits = shiftrightunsigned(row_hash(columns, seed), 64 - _UNIFORM_BITS)
    return top_bits / float(1 << _UNIFORM_BITS)


def sketch_group() -> Column:
    """Return a grouping key that assigns partitions to a fixed number of buckets.

    Pre-merging sketches by this key avoids merging every partition's sketch in a single task.
    """
    return (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
