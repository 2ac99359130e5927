"""Synthetic raw tables for tests. All values are fictitious, and malformed text is intentional."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.schemas import (
    DOUBLE,
    FHVHV_FILE_SCHEMA,
    GREEN_FILE_SCHEMA,
    RAW_TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    YELLOW_FILE_SCHEMA,
)
from farebox.sources.literals import create_literal_df

Rows = list[dict]

EPOCH = datetime(1970, 1, 1)

# Low cardinality forces key collisions. Most values are at or near a boundary used by one of the jobs.
BOUNDARY_TIMESTAMPS = """
    1969-12-31T23:59:59.9995 2009-01-01T00:00:00 2019-01-01T00:00:00 2019-02-01T00:00:00 2019-10-01T00:00:00
    2019-11-01T00:00:00 2020-01-01T00:00:00 2020-01-31T00:00:00 2020-11-01T01:30:00 2021-01-01T00:00:00
    2021-03-14T02:30:59.5 2024-03-01T00:00:00 2024-03-10T02:00:00 2024-03-15T00:00:00 2025-11-01T00:00:00
    2025-11-15T00:00:00 2025-11-16T00:00:00 2025-11-18T00:00:00 2025-11-19T00:00:00 2025-11-30T12:00:00
""".split()
TIME_OFFSETS_SECONDS = [0, 0, 0, 0, 1e-6, -1e-6, 300, 300.000001, -300]
DURATIONS = [0, 0, 0.6, 2, -61, 600, 90000]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    1.0,
    1.00001,
    1.00005,
    -1.00005,
    2.5,
    12.34,
    -12.34,
    99.99,
    100.0,
] * 6 + [nan, inf, 1e15]
INTEGERS = {
    "vendorid": [None, 1, 1, 1, 2, 4, 7],
    "pulocationid": [None, 1, 1, 1, 2, 3, 4, 5, 6, 7, 10, 11, 265, 266, 0, -3, 2**40],
    "dolocationid": [None, 1, 2, 3, 4, 5, 6, 7, 999],
    "payment_type": [None, 0, 1, 2, 5, 6, 9],
}
RAW_CODE_VALUES = [
    None,
    "7",
    " 7 ",
    "007",
    "+7",
    "-1",
    "1.0",
    "x",
    "",
    " ",
    "\t7",
    "7\n",
    "٧",
    "9" * 19,
    str(-(2**63)),
]
BASE_NUMBERS = [
    None,
    "",
    "B",
    "B00011",
    "b00021",
    "B00003",
    "B70001",
    " B00007",
    "B 12 ",
    "B1 2",
    "B-7",
    "B12\n",
]
BASE_NUMBERS += ["\U0001f6950", "\n9", "B" + "9" * 18, "B" + "0" * 19, "B٧"]
TEXTS = {
    "store_and_fwd_flag": [None, "N", "Y", "n", "Y ", ""],
    "hvfhs_license_num": [None, "HV0003", "HV0003", "hv0003", "HV0003 ", "HV0005"],
    "dispatching_base_num": BASE_NUMBERS,
    "affiliated_base_number": BASE_NUMBERS,
}
ZONES = [
    "Tarnwick Cross",
    "Tarnwick Cross",
    "tarnwick cross",
    None,
    "NA",
    "",
    'Côte "Nord", Lower\\ \n',
]

CSV_FIELDS = {
    "int": ["1", "2", "33", "+4", "-0", "007", ""],
    "double": ["1.5", ".5", "5.", "-3", "+0.25", "12.00", ""],
    "timestamp_ntz": [
        "2021-01-05 10:00:00",
        "2021-03-14 02:30:00",
        "2020-02-29 23:59:59",
        "",
    ],
    "string": ["N", " y ", "", '"', '"open', "#", "\\", "\0", "é"],
}
MALFORMED_FIELDS = [
    "x",
    "1.0",
    " 7",
    "$12.50",
    "NaN",
    "1f",
    "1e3",
    ".",
    "-",
    "2147483648",
    "9" * 400,
    "٧",
]
MALFORMED_FIELDS += [
    "2021-02-29 00:00:00",
    "2021-1-5 1:00:00",
    "2021-01-05T10:00:00",
    "2021-01-05 24:00:00",
]
NOT_JSON_OBJECTS = [
    None,
    "",
    " ",
    "ping",
    "7",
    '"text"',
    "null",
    "[]",
    '[{"PULocationID": 1}]',
    "{'a': 1}",
]
INVALID_VALUES = [None, "unknown", "12", "", True, [1], {"a": 1}, 2**40]


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def millis(moment: datetime) -> int:
    return (moment - EPOCH) // timedelta(milliseconds=1)


def create_raw_df(
    spark: SparkSession, table: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given raw table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLE_SCHEMAS[table])),
        RAW_TABLE_SCHEMAS[table],
    )


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def yellow_trip(pickup: str | None = "2024-02-01T08:00", **values) -> dict:
    """Build a typical yellow trip record whose ``file_month`` defaults to the pickup month."""
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "total_amount": 10.0,
        "file_month": (pickup or "2024-02")[:7],
    }
    return defaults | {"tpep_pickup_datetime": pickup and at(pickup)} | values


def make_yellow_csv_line(pickup: str) -> str:
    """Return a yellow trip CSV line with the given raw pickup value."""
    return f"1,{pickup},,1,2.5,1,N,7,8,1,9.5,0,.5,2,0,.3,12.3,"


def write_gzip(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def inject_failure_where(df: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame that fails any task that reads ``total_amount`` from a row matching the condition."""
    return df.withColumn(
        "total_amount",
        F.expr(f"if({condition}, raise_error('made-up failure'), total_amount)"),
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all raw tables as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        parquet.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    rng = Random(seed)
    months = [
        "2018-12",
        "2019-01",
        "2020-04",
        "2021-03",
        "2024-02",
        "2024-03",
        "2024-07",
        "2025-11",
    ]
    return {
        "yellow_tripdata": _generate_trips(rng, "yellow_tripdata", 900, months),
        "green_tripdata": _generate_trips(rng, "green_tripdata", 900, months),
        "yellow_updates": _generate_trips(
            rng,
            "yellow_updates",
            300,
            ["2024-02", "2025-12"],
            ["2025-12-05", "2041-01-01"],
        ),
        "fhv_tripdata": _generate_trips(rng, "fhv_tripdata", 200),
        "fhvhv_tripdata": _generate_trips(rng, "fhvhv_tripdata", 200),
        "zip_trips": _generate_trips(rng, "zip_trips", 100),
        "trip_csv_lines": _generate_csv_lines(rng),
        "ride_messages": _generate_messages(rng, "tpep_pickup_datetime", millis),
        "green_messages": _generate_messages(
            rng, "lpep_pickup_datetime", lambda moment: f"{moment:%Y-%m-%d %H:%M:%S}"
        ),
        "api_pages": _generate_api_pages(rng),
        "taxi_zone_lookup": [
            {
                "locationid": location_id,
                "borough": rng.choice([None, "N/A", " Isle "]),
                "zone": zone,
                "service_zone": "",
            }
            for location_id, zone in enumerate(ZONES, start=1)
        ],
        "payment_type_lookup": [
            {"payment_type": code, "description": text}
            for code, text in enumerate(["Not recorded", "Card", None])
        ],
    }


def _generate_trips(
    rng: Random,
    table: str,
    count: int,
    months: Sequence[str] = (),
    extra_timestamps: Sequence[str] = (),
) -> Rows:
    def generate_trip() -> dict:
        pickup = at(rng.choice([*BOUNDARY_TIMESTAMPS, *extra_timestamps])) + timedelta(
            seconds=rng.choice(TIME_OFFSETS_SECONDS)
        )
        row = {}
        for field in RAW_TABLE_SCHEMAS[table]:
            if field.dataType == TIMESTAMP_NTZ:
                duration = timedelta(
                    seconds=rng.choice(DURATIONS) if "dropoff" in field.name else 0
                )
                choices = [pickup + duration] * 15 + [None]
            elif field.dataType == STRING:
                choices = (
                    months
                    if field.name == "file_month"
                    else TEXTS.get(field.name, RAW_CODE_VALUES)
                )
            else:
                choices = (
                    AMOUNTS
                    if field.dataType == DOUBLE
                    else INTEGERS.get(field.name, [None, 1, 1, 2])
                )
            row[field.name] = rng.choice(choices)
        if row.get("file_month") == "2024-03":
            row |= {name: pickup for name in row if name.endswith("pickup_datetime")}
        return row

    rows = [generate_trip() for _ in range(count)]
    for original in rng.sample(rows, count // 2):
        other = generate_trip()
        rows.append(
            original
            | {
                name: other[name]
                for name in rng.sample(sorted(other), rng.choice([0, 2, 4]))
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: Random) -> Rows:
    def generate_line(schema: StructType, header: str, corruption_rate: float) -> str:
        fields = [
            rng.choice(CSV_FIELDS[field.dataType.simpleString()]) for field in schema
        ]
        if rng.random() < corruption_rate:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        text = ",".join(fields)
        if rng.random() < corruption_rate:
            return rng.choice(
                [
                    "",
                    " ",
                    ",",
                    header,
                    text + ",",
                    text + ",more" * 900,
                    text[:30],
                    text,
                ]
            )
        return text

    rows = []
    for service, schema in {
        "yellow": YELLOW_FILE_SCHEMA,
        "green": GREEN_FILE_SCHEMA,
        "fhvhv": FHVHV_FILE_SCHEMA,
    }.items():
        header = ",".join(schema.names).title()
        for file_index, (month, count, corruption_rate) in enumerate(
            [("2020-12", 40, 0), ("2021-01", 250, 0.4), ("2021-01", 0, 0)]
        ):
            file_metadata = {
                "file_name": f"{service} {month}#{file_index}.csv.gz",
                "service": service,
                "file_month": month,
            }
            lines = [
                header,
                *(generate_line(schema, header, corruption_rate) for _ in range(count)),
            ]
            rows += [
                file_metadata | {"line_no": line_no, "line": text}
                for line_no, text in enumerate(lines, start=1)
            ]
    rng.shuffle(rows)
    return rows


def _corrupt_record(rng: Random, record: dict) -> dict:
    """Randomly drop a key, assign it an invalid value, or return the record unchanged."""
    key = rng.choice(sorted(record))
    draw = rng.random()
    if draw < 0.1:
        return {name: value for name, value in record.items() if name != key}
    return record | {key: rng.choice(INVALID_VALUES)} if draw < 0.4 else record


def _generate_messages(rng: Random, time_field: str, serialize_time) -> Rows:
    rows = []
    offset = -50
    received_at = at("2025-11-15T14:00:00")
    for _ in range(700):
        offset += rng.choice([1, 1, 2, 1000, 2**45])
        received_at += timedelta(
            seconds=rng.choice([0, 1, 4, 5, 5, 60, 295, 300, 300, 301, 3600])
        )
        delay = timedelta(
            seconds=rng.choice([0] * 9 + [3, 5, 5.001, 9, 600, 3600, 90000, 5e8])
        )
        record = {
            time_field: serialize_time(received_at - delay),
            "lpep_dropoff_datetime": rng.choice(["2025-11-15 10:00:00", "soon", 17]),
            "PULocationID": rng.choice([1, 1, 1, 2, None]),
            "DOLocationID": 3,
            **{
                name: rng.choice([5, 5.0, 5.01, -2.5, 0.1])
                for name in ("trip_distance", "total_amount")
            },
            **{
                name: rng.choice([None, 1, 2.25])
                for name in ("passenger_count", "tip_amount")
            },
            "meter": {"PULocationID": 99, "log": ["}"]},
        }
        text = json.dumps(
            _corrupt_record(rng, record), indent=rng.choice([None, None, 1])
        )
        payload = rng.choice(
            [text] * 40 + [f" {text}\n", text[:-1], text[:25], f"{text}x", text * 2]
        )
        if rng.random() < 0.05:
            payload = rng.choice(NOT_JSON_OBJECTS)
        rows.append(
            {"msg_offset": offset, "received_at": received_at, "payload": payload}
        )
    rng.shuffle(rows)
    return rows


def _generate_api_pages(rng: Random) -> Rows:
    def generate_trip() -> dict:
        timestamps = [
            "2009-06-01 00:00:00",
            "2009-06-30 23:59:59",
            "2009-06-31 00:00:00",
            "2009-03-08 02:30:00",
        ]
        numeric_fields = ("Trip_Distance", "Fare_Amt", "Tip_Amt", "Total_Amt")
        return {
            "Trip_Pickup_DateTime": rng.choice(timestamps),
            "Trip_Dropoff_DateTime": rng.choice(timestamps),
            "Passenger_Count": rng.choice([1, 2, 1.5]),
            "Payment_Type": rng.choice(
                ["Credit", "CREDIT", " credit\r\n", "Cash\t", "Crédit", " ", " "]
            ),
            **{name: rng.choice([0, 2, -1.5, 3.25]) for name in numeric_fields},
        }

    def generate_book() -> dict:
        return {
            "key": rng.choice(["/works/1", "/works/2"]),
            "title": rng.choice(['A "quoted" title', "书\U0001f4d8", "]},{"]),
            "author_name": rng.choices(
                ["Ann", " ann ", None, "Zoë"], k=rng.randrange(4)
            ),
            **{
                name: rng.choice([7, 1999])
                for name in ("first_publish_year", "number_of_pages_median")
            },
            **{
                name: rng.choice([4, 3.5])
                for name in ("ratings_average", "ratings_count")
            },
        }

    def generate_elements(record_factory) -> list:
        return [
            rng.choice([_corrupt_record(rng, record_factory())] * 9 + [None, 7, [1]])
            for _ in range(rng.randrange(1, 6))
        ]

    def generate_body(document, *extra_bodies: str) -> str | None:
        text = json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        return rng.choice(
            [text] * 20
            + [None, "timed out", '{"error": 1}', text[:-1], f"{text}]", *extra_bodies]
        )

    rows = []
    for load_id in range(12):
        for page_no in range(1, 9):
            trips_body = generate_body(
                generate_elements(generate_trip), "[]", " [\n] ", "[] x"
            )
            books_body = generate_body(
                {"docs": generate_elements(generate_book)}, '{"docs": 1}', "[]"
            )
            rows.append(
                {
                    "load_id": load_id,
                    "page_no": page_no,
                    "endpoint": "taxi_data",
                    "body": trips_body,
                }
            )
            rows.append(
                {
                    "load_id": 100 + load_id,
                    "page_no": page_no,
                    "endpoint": "books",
                    "body": books_body,
                }
            )
    return rows
