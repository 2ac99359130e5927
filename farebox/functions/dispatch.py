"""Business rule for converting a dispatching base number such as ``B00011`` to a short base ID such as ``e/00b``."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Any first character, then up to 18 digits with optional surrounding spaces.
BASE_NUMBER_PATTERN = r"(?s)^. *([0-9]{1,18}) *(?!.)"

# Order matters: the first key that divides the number determines the ID prefix.
PREFIX_BY_DIVISOR = {7: "s/", 3: "a/", 1: "e/"}
MIN_HEX_DIGITS = 3


def base_id(base_number: Column) -> Column:
    """Return the base ID (a prefix plus the number in hexadecimal), or null for an invalid base number."""
    number = F.when(
        base_number.rlike(BASE_NUMBER_PATTERN),
        F.substring(base_number, 2, 2**31 - 1).try_cast("bigint"),
    )
    prefix = F.coalesce(
        *[
            F.when(number % divisor == 0, candidate)
            for divisor, candidate in PREFIX_BY_DIVISOR.items()
        ]
    )
    hex_digits = F.lower(F.hex(number))
    return F.concat(
        prefix,
        F.lpad(
            hex_digits, F.greatest(F.length(hex_digits), F.lit(MIN_HEX_DIGITS)), "0"
        ),
    )


def base_id_in_python(base_number: Column) -> Column:
    """Compute ``base_id`` with a pandas UDF, as a template for rules that cannot be expressed in SQL.

    The rule is evaluated once per distinct value in each Arrow batch. Executors do not need this package installed.
    """

    def to_base_id(value: str) -> str | None:
        match = re.match(BASE_NUMBER_PATTERN, value)
        if not match:
            return None
        number = int(match[1])
        prefix = next(
            candidate
            for divisor, candidate in PREFIX_BY_DIVISOR.items()
            if number % divisor == 0
        )
        return prefix + format(number, "x").zfill(MIN_HEX_DIGITS)

    def to_base_ids(base_numbers):
        id_by_base_number = {
            value: to_base_id(value) for value in base_numbers.dropna().unique()
        }
        return base_numbers.map(pd.Series(id_by_base_number, dtype=object))

    return F.pandas_udf(to_base_ids, "string")(base_number)
