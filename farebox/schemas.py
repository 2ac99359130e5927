"""Schemas for the trip files and raw tables. All timestamps are local times without a time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 4)


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map each field name to its data type; the inverse of ``make_schema``."""
    return {field.name: field.dataType for field in schema}


def widen_integers(schema: StructType, but: Collection[str] = ()) -> StructType:
    """Return the schema with 32-bit integer fields widened to 64 bits, except those listed in ``but``."""
    types = get_field_types(schema)
    return make_schema(
        **types
        | {name: BIGINT for name in types if types[name] == INT and name not in but}
    )


# The columns of the published monthly trip files, in file order.
YELLOW_FILE_SCHEMA = make_schema(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
GREEN_FILE_SCHEMA = make_schema(
    vendorid=INT,
    lpep_pickup_datetime=TIMESTAMP_NTZ,
    lpep_dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=STRING,
    ratecodeid=INT,
    pulocationid=INT,
    dolocationid=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    trip_type=INT,
    congestion_surcharge=DOUBLE,
)
FHVHV_FILE_SCHEMA = make_schema(
    hvfhs_license_num=STRING,
    dispatching_base_num=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=INT,
    dolocationid=INT,
    sr_flag=STRING,
)

# Partition columns for datasets partitioned by delivery year and month.
MONTH_PARTITION_COLUMNS = ("folder_year", "folder_month")

MESSAGE_SCHEMA = make_schema(
    msg_offset=BIGINT, received_at=TIMESTAMP_NTZ, payload=STRING
)


def _make_trip_table_schema(
    file_schema: StructType, **extra_fields: DataType
) -> StructType:
    return make_schema(
        **get_field_types(
            widen_integers(file_schema, but=("passenger_count", "trip_type"))
        ),
        file_month=STRING,
        **extra_fields,
    )


RAW_TABLE_SCHEMAS = {
    "yellow_tripdata": _make_trip_table_schema(YELLOW_FILE_SCHEMA),
    "yellow_updates": _make_trip_table_schema(YELLOW_FILE_SCHEMA, airport_fee=DOUBLE),
    "green_tripdata": _make_trip_table_schema(GREEN_FILE_SCHEMA),
    "fhv_tripdata": make_schema(
        dispatching_base_num=STRING,
        pickup_datetime=TIMESTAMP_NTZ,
        dropoff_datetime=TIMESTAMP_NTZ,
        pulocationid=STRING,
        dolocationid=STRING,
        sr_flag=STRING,
        affiliated_base_number=STRING,
    ),
    "fhvhv_tripdata": widen_integers(FHVHV_FILE_SCHEMA),
    "zip_trips": make_schema(
        pickup_datetime=TIMESTAMP_NTZ,
        dropoff_datetime=TIMESTAMP_NTZ,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        pickup_zip=BIGINT,
        dropoff_zip=BIGINT,
    ),
    "trip_csv_lines": make_schema(
        file_name=STRING, line_no=BIGINT, service=STRING, file_month=STRING, line=STRING
    ),
    "ride_messages": MESSAGE_SCHEMA,
    "green_messages": MESSAGE_SCHEMA,
    "api_pages": make_schema(
        load_id=BIGINT, page_no=BIGINT, endpoint=STRING, body=STRING
    ),
    "taxi_zone_lookup": make_schema(
        locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
    ),
    "payment_type_lookup": make_schema(payment_type=BIGINT, description=STRING),
}


@dataclass(frozen=True, eq=False)
class Service:
    """A metered taxi service and its raw table, timestamp columns and file schema."""

    name: str
    label: str
    table: str
    pickup: str
    dropoff: str
    file_schema: StructType


GREEN = Service(
    "green",
    "Green",
    "green_tripdata",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    GREEN_FILE_SCHEMA,
)
YELLOW = Service(
    "yellow",
    "Yellow",
    "yellow_tripdata",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    YELLOW_FILE_SCHEMA,
)
SERVICES = {service.name: service for service in (GREEN, YELLOW)}

ServiceName = Literal["green", "yellow"]
