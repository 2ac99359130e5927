"""Tests for strict JSON parsing against Python's parser. Payloads are synthetic and deliberately corrupted."""

from __future__ import annotations

import json
import re
from random import Random

import pytest

from farebox.operators.documents import STRING_ARRAY, with_parsed_json
from farebox.sources import api_pages
from farebox.streaming.messages import GREEN_TRIPS
from tests.comparing import assert_rows_equal, get_explain_output
from tests.made_up import create_raw_df, create_df

TRIP_JSON = '{"lpep_pickup_datetime":"2025-10-01 08:00:00"}'
VALID_DOCUMENTS = [
    TRIP_JSON,
    '{"PULocationID": 7, "tip_amount": -1.5e2, "lpep_dropoff_datetime": "a\\"\\u00e9", "x": [1, {"y": null}, "z"]}',
    '{"PULocationID": [true], "total_amount": {"a": "b"}, "lpep_pickup_datetime": {"c": [0]}, "trip_distance": "7"}',
    '[{"Tip_Amt": 9}, "text", [], 1]',
    "[]",
]
CORRUPTION_FRAGMENTS = [
    *'{}[]",:\\ \t\n\x00x0-.e',
    "],",
    "},",
    '],"x":[1',
    "]]",
    "null",
    "NaN",
    "'",
    "/**/",
    ',{"_end_mark":"0"}]',
]


def generate_corrupted_json(rng: Random) -> str:
    text = rng.choice(VALID_DOCUMENTS)
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", *CORRUPTION_FRAGMENTS])
            + text[pos + rng.choice([0, 0, 1, 1, 5, 99]) :]
        )
    return text


def get_json_type(text: str) -> type | None:
    try:
        return type(json.loads(text, parse_constant=int))
    except ValueError:
        return None


def pages(spark, endpoint: str, *bodies: str):
    rows = [
        {"load_id": 1, "page_no": n, "endpoint": endpoint, "body": body}
        for n, body in enumerate(bodies, start=1)
    ]
    return create_raw_df(spark, "api_pages", rows)


@pytest.mark.parametrize(
    ("shape", "kind"),
    [(GREEN_TRIPS.fields, dict), (STRING_ARRAY, list)],
    ids=["objects", "arrays"],
)
def test_corrupted_json_validation_matches_python_parser(spark, shape, kind):
    rng = Random(0)
    df = create_df(
        spark, "text string", zip({generate_corrupted_json(rng) for _ in range(40_000)})
    )
    results = (
        with_parsed_json(df, "text", shape, "document")
        .selectExpr("text", "document IS NOT NULL")
        .collect()
    )
    assert [
        text for text, is_valid in results if is_valid != (get_json_type(text) is kind)
    ] == []
    assert sum(is_valid for _, is_valid in results) > 100


def test_rejects_payloads_that_break_out_of_json_wrapper(spark):
    payloads = [
        f'{TRIP_JSON}],"x":[1',
        f'{TRIP_JSON}],"intact":true}} junk',
        f"{TRIP_JSON}]",
        f'{TRIP_JSON},{{"_end_mark":"1"}}]',
    ]
    messages = create_raw_df(
        spark,
        "green_messages",
        [{"msg_offset": 1, "payload": payload} for payload in payloads],
    )
    assert GREEN_TRIPS.events(messages).isEmpty()
    assert_rows_equal(
        GREEN_TRIPS.rejected(messages).select("reason"), [("not_an_object",)] * 4
    )
    assert api_pages.parse_api_trips(
        pages(spark, "taxi_data", '[{"Tip_Amt":9}]],"x":[1')
    ).isEmpty()


def test_extracts_fields_only_from_json_objects(spark):
    record = '{"Tip_Amt":5,"title":"t"}'
    non_objects = [
        json.dumps(record),
        json.dumps(f" \n{record}"),
        json.dumps(record).replace('\\"', "\\u0022"),
    ]
    non_objects += [
        json.dumps(record).replace("{", "\\u007b"),
        f"[{record}]",
        json.dumps(f"[{record}]"),
        "7",
        "null",
    ]
    arrays = [f'[{text}, {{"Tip_Amt":1,"title":"{{\\"a\\\\"}}]' for text in non_objects]
    trips = api_pages.parse_api_trips(pages(spark, "taxi_data", *arrays))
    assert_rows_equal(
        trips.select("record_no", "tip_amt"), [(0, None), (1, 1.0)] * len(arrays)
    )
    books = api_pages.parse_api_books(
        pages(spark, "books", *(f'{{"docs":{array}}}' for array in arrays))
    )
    assert_rows_equal(
        books.select("doc_no", "title"), [(0, None), (1, '{"a\\')] * len(arrays)
    )


def test_page_bodies_are_not_shuffled_even_without_broadcast_join(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(api_pages, "broadcast_if_few", lambda df: df.hint("merge"))
    plan = get_explain_output(
        api_pages.parse_api_trips(spark.read.parquet(f"{small_dir}/api_pages.parquet"))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        "SortMergeJoin" in plan
        and shuffle_inputs
        and "body" not in "".join(shuffle_inputs)
    )
