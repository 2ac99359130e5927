"""Strict parsers for numbers and timestamps in string columns. Invalid values become null.

A plain cast is too lenient for raw files: it accepts values such as ``'1f'``, ``'NaN'`` and ``'2021-3'``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farebox.functions.values import is_finite
from farebox.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP_NTZ

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)\z"
WHOLE_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?0*|\.0+)\z"
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_integer(text: Column, data_type: DataType = BIGINT) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Overflows and decimals such as ``'1.0'`` become null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type.simpleString()))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number as a bigint, allowing a zero fractional part: ``'1.0'`` becomes 1."""
    return F.when(
        text.rlike(WHOLE_DECIMAL_PATTERN),
        text.try_cast("decimal(19,0)").try_cast("bigint"),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string such as ``'-3'``, ``'.5'`` or ``'1.0'`` to the nearest double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse like ``parse_number``, but return null on overflow, which only very long strings can cause."""
    cannot_overflow = F.octet_length(text) <= sys.float_info.max_10_exp
    return F.when(
        cannot_overflow | is_finite(text.try_cast("double")), parse_number(text)
    )


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``. Invalid dates and times become null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    if data_type in (INT, BIGINT):
        return parse_integer(text, data_type)
    if data_type == DOUBLE:
        return parse_double(text)
    if data_type == TIMESTAMP_NTZ:
        return parse_time(text)
    if data_type == STRING:
        return text
    raise ValueError(f"no reader for text of type {data_type.simpleString()}")
