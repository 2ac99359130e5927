"""Edge-case tests for column expressions. The session time zone observes daylight saving time."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions import clock, parsing
from farebox.functions.casts import code_sql, money_sql
from farebox.functions.dispatch import base_id, base_id_in_python
from farebox.functions.values import describe_code, range_bucket, surrogate_key
from farebox.names import quote_qualified_name, snake_case, quote_string_literal
from farebox.schemas import DATE, DOUBLE, INT, TIMESTAMP_NTZ
from tests.made_up import at, create_df


def evaluate(
    spark, column_fn: Callable[[Column], Column], data_type: str, values: Iterable
) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(
    spark, column_fn: Callable[[Column], Column], data_type: str, expected: dict
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, expected))) == expected
    )


def as_money(number: float) -> Decimal | None:
    if not abs(number) < 1e14:
        return None
    return Decimal(repr(number)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


DECIMAL_AMOUNTS = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-(10**14), 10**14),
    st.integers(0, 7),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(DECIMAL_AMOUNTS | st.floats(-1e6, 1e6), min_size=100))
@example(
    [
        0.00005,
        -0.00005,
        1.00005,
        2.675,
        0.1 + 0.2,
        -0.0,
        999999999.9999,
        1e9,
        1e14,
        math.nan,
        math.inf,
    ]
)
def test_money_sql_rounds_decimal_representation_half_up(spark, numbers):
    assert evaluate(
        spark, lambda _: F.expr(money_sql("value")), "double", numbers
    ) == list(map(as_money, numbers))


def test_code_sql_accepts_only_integers_with_optional_space_padding(spark):
    valid = {"7": 7, " 7 ": 7, "007": 7, "+7": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys([None, "", " ", "1.0", "x", "\t7", "7\n", "٧", str(2**63)])
    assert_maps(spark, lambda _: F.expr(code_sql("value")), "string", valid | invalid)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {"+4": 4, "-0": 0, "2147483647": 2**31 - 1},
            ["1.0", " 7", "2147483648", "", "-"],
        ),
        (
            DOUBLE,
            {".5": 0.5, "5.": 5.0, "-3": -3.0},
            ["NaN", "1f", "1e3", "$12.50", ".", "9" * 400],
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2021-03-14 02:30:00": at("2021-03-14T02:30"),
                "2020-02-29 23:59:59": at("2020-02-29T23:59:59"),
            },
            [
                "2021-02-29 00:00:00",
                "2021-1-5 1:00:00",
                "2021-01-05T10:00:00",
                "2021-01-05 24:00:00",
                "2021-01-05",
            ],
        ),
    ],
)
def test_parse_as_parses_strings_strictly(spark, kind, readable, unreadable):
    assert_maps(
        spark,
        lambda text: parsing.parse_as(text, kind),
        "string",
        readable | dict.fromkeys(unreadable),
    )


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        parsing.parse_as(F.col("value"), DATE)


def test_parse_whole_number_accepts_zero_fractional_part(spark):
    expected = {
        "1.0": 1,
        "-2.": -2,
        ".0": 0,
        "1.5": None,
        "1.00000000000000000001": None,
        str(2**63): None,
    }
    assert_maps(spark, parsing.parse_whole_number, "string", expected)


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2024-01-01T00:00:59", "2024-01-01T00:01:01", 1, 2),
        ("2024-01-01T00:01:01", "2024-01-01T00:00:59", -1, -2),
        ("2024-01-01T00:00:00.9", "2024-01-01T00:00:59.1", 0, 59),
        ("1969-12-31T23:59:59.5", "1970-01-01T00:00:00", 1, 1),
        ("2024-03-10T01:30:00", "2024-03-10T03:30:00", 120, 7200),
    ],
)
def test_durations_count_wall_clock_boundaries(spark, start, end, minutes, seconds):
    bounds = clock.wall_clock(at(start)), clock.wall_clock(at(end))
    actual = (
        spark.range(1)
        .select(clock.minutes_between(*bounds), clock.hours_between(*bounds))
        .first()
    )
    assert tuple(actual) == (minutes, seconds / 3600)


def test_epoch_millis_rounds_down_and_ignores_time_zone(spark):
    in_dst_gap = at("2024-03-10T02:30")
    assert_maps(
        spark,
        clock.epoch_millis,
        "timestamp_ntz",
        {at("1969-12-31T23:59:59.9995"): -1, in_dst_gap: 1710037800000},
    )
    assert_maps(
        spark,
        clock.from_epoch_millis,
        "bigint",
        {1710037800000: in_dst_gap, 2**62: None, None: None},
    )


def test_truncate_to_month_uses_wall_clock_time(spark):
    expected = {
        at("2024-03-01T00:00"): date(2024, 3, 1),
        at("2024-02-29T23:59:59.999999"): date(2024, 2, 1),
    }
    assert_maps(
        spark, lambda _: clock.truncate_to_month("value"), "timestamp_ntz", expected
    )


@pytest.mark.parametrize("rule", [base_id, base_id_in_python])
def test_base_ids(spark, rule):
    standard = {"B00011": "e/00b", "B70001": "e/11171", "B00021": "s/015"}
    nonstandard = {"b00003": "a/003", "B 12 ": "a/00c", "X0": "s/000"}
    invalid = dict.fromkeys(
        [None, "", "B", " B00007", "B1 2", "B-7", "B12\n", "B" + "0" * 19]
    )
    assert_maps(spark, rule, "string", standard | nonstandard | invalid)


def test_range_bucket_separates_out_of_range_and_null_values(spark):
    expected = {1: 0, 10: 0, 11: 1, 265: 26, 266: -1, 0: -1, -(2**63): -1, None: None}
    assert_maps(
        spark, lambda value: range_bucket(value, 1, 266, 10), "bigint", expected
    )


def test_unknown_codes_have_no_description(spark):
    assert_maps(
        spark,
        lambda code: describe_code(code, {1: "one", 2: "two"}),
        "int",
        {2: "two", 3: None, None: None},
    )


def test_surrogate_key_is_md5_of_delimited_values_and_distinguishes_nulls(spark):
    timestamp = at("2024-03-10T02:30")
    df = create_df(
        spark,
        "a int, t timestamp_ntz, b int",
        [(1, timestamp, 7), (7, timestamp, None), (None, timestamp, 7)],
    )
    keys = [key for (key,) in df.select(surrogate_key("a", "t", "b")).collect()]
    assert keys[0] == hashlib.md5(b"1-2024-03-10 02:30:00-7").hexdigest()
    assert len(set(keys)) == 3


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Trip_Pickup_DateTime", "trip_pickup_date_time"),
        ("PULocationID", "pu_location_id"),
        ("tip amt", "tip_amt"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_sql_identifiers_and_string_literals_are_escaped(spark):
    assert quote_qualified_name("a.b`c") == "`a`.`b``c`"
    text = "it's a \\' trap"
    assert spark.sql(f"SELECT {quote_string_literal(text)}").first()[0] == text
