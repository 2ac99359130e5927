"""Column expressions for finite-value checks, surrogate keys and code lookups."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY_PLACEHOLDER = "<null>"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, relying on Spark ordering NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def surrogate_key(*columns: str) -> Column:
    """Build a surrogate key: the MD5 of the dash-joined string values, with a placeholder for nulls."""
    return F.md5(
        F.concat_ws(
            "-",
            *[
                F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
                for name in columns
            ],
        )
    )


def describe_code(code: Column, descriptions: Mapping[int, str]) -> Column:
    """Look up a code's description in a small static mapping. Unknown codes map to null."""
    return F.coalesce(
        *[
            F.when(code == known_code, description)
            for known_code, description in descriptions.items()
        ]
    )


def range_bucket(value: Column, start: int, end: int, width: int) -> Column:
    """Return the zero-based index of the value's fixed-width bucket, or -1 if it is outside ``[start, end)``."""
    is_out_of_range = (value < start) | (value >= end)
    return (
        F.when(is_out_of_range, -1)
        .otherwise(F.call_function("div", value - start, F.lit(width)))
        .cast("int")
    )


def approx_distinct(*columns: str) -> Column:
    """Build an aggregate that estimates the number of distinct value combinations, ignoring any containing a null.

    Each group shuffles one HyperLogLog sketch of 2**14 buckets. The standard error is below one percent, and small
    counts are exact.
    """
    all_not_null = reduce(and_, map(F.isnotnull, columns))
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), 14)
    )
