"""Serialization, deserialization and validation of the two topics' JSON messages."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.clock import epoch_millis, from_epoch_millis
from farebox.functions.parsing import parse_time
from farebox.functions.values import finite_or_null
from farebox.operators.documents import with_parsed_json
from farebox.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
    get_field_types,
)

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class MessageFormat:
    """The schema of a topic's JSON messages. Column names are the lowercased JSON keys.

    Timestamps are serialized as epoch milliseconds in ``bigint`` fields, otherwise as ``yyyy-MM-dd HH:mm:ss``.
    """

    topic: str
    fields: StructType
    time_field: str

    def encode(self, trips_df: DataFrame) -> DataFrame:
        """Serialize each trip to a JSON ``payload``. Null and non-finite values are written as JSON null."""
        input_types = {
            name.lower(): dtype
            for name, dtype in get_field_types(trips_df.schema).items()
        }
        values = []
        for field in self.fields:
            value, dtype = F.col(field.name), input_types[field.name.lower()]
            if dtype == TIMESTAMP_NTZ and field.dataType == BIGINT:
                value = epoch_millis(value)
            elif dtype == DOUBLE:
                value = finite_or_null(value)
            values.append(value.alias(field.name))
        return trips_df.select(
            F.to_json(F.struct(*values), JSON_WRITE_OPTIONS).alias("payload")
        )

    def decode(
        self, messages: DataFrame, columns: Collection[str] | None = None
    ) -> DataFrame:
        """Parse payloads and append their fields (or only ``columns``), dropping any that are not JSON objects.

        Missing fields and type mismatches become null, and unknown keys are ignored.
        """
        schema = StructType(
            [
                field
                for field in self.fields
                if columns is None or field.name.lower() in columns
            ]
        )
        parsed_df = with_parsed_json(messages, "payload", schema, "_object").filter(
            "_object IS NOT NULL"
        )
        return parsed_df.selectExpr(
            *messages.columns,
            *[f"_object.{key} AS {key.lower()}" for key in schema.names],
        )

    def events(self, messages: DataFrame, columns: Collection[str] = ()) -> DataFrame:
        """Return ``event_time`` and ``columns`` for the messages with a valid event time."""
        decoded_df = self.decode(messages, {self.time_field.lower(), *columns})
        events_df = decoded_df.select(
            self.read_time(F.col(self.time_field)).alias("event_time"), *columns
        )
        return events_df.filter("event_time IS NOT NULL")

    def rejected(self, messages: DataFrame) -> DataFrame:
        """Return exactly the messages that ``events`` filters out, each with a rejection reason."""
        parsed_df = with_parsed_json(
            messages, "payload", StructType([self.fields[self.time_field]]), "_typed"
        )
        invalid_df = parsed_df.filter(
            self.read_time(F.col("_typed")[self.time_field]).isNull()
        )
        # Parsed as a string, a field is null only if missing or JSON null. Only rejected messages are reparsed.
        raw_event_time = F.from_json(
            "payload", make_schema(**{self.time_field: STRING})
        )[self.time_field]
        reason = (
            F.when(F.isnull("_typed"), "not_an_object")
            .when(F.isnull(raw_event_time), "no_event_time")
            .otherwise("bad_event_time")
        )
        return invalid_df.select(
            F.lit(self.topic).alias("topic"),
            "msg_offset",
            reason.alias("reason"),
            "payload",
        )

    def read_time(self, value: Column) -> Column:
        return (
            from_epoch_millis(value)
            if self.fields[self.time_field].dataType == BIGINT
            else parse_time(value)
        )


# Message schemas for each topic, using the producers' original field names.
RIDES = MessageFormat(
    "rides",
    make_schema(
        PULocationID=INT,
        DOLocationID=INT,
        trip_distance=DOUBLE,
        total_amount=DOUBLE,
        tpep_pickup_datetime=BIGINT,
    ),
    time_field="tpep_pickup_datetime",
)
GREEN_TRIPS = MessageFormat(
    "green-trips",
    make_schema(
        lpep_pickup_datetime=STRING,
        lpep_dropoff_datetime=STRING,
        PULocationID=INT,
        DOLocationID=INT,
        passenger_count=DOUBLE,
        trip_distance=DOUBLE,
        tip_amount=DOUBLE,
        total_amount=DOUBLE,
    ),
    time_field="lpep_pickup_datetime",
)


def ride_rows(messages: DataFrame) -> DataFrame:
    """Decode ride messages into table rows, converting the pickup time to a timestamp."""
    pickup_time = RIDES.read_time(F.col(RIDES.time_field)).alias("pickup_datetime")
    return RIDES.decode(messages).select(
        "pulocationid", "dolocationid", "trip_distance", "total_amount", pickup_time
    )


def green_rows(messages: DataFrame) -> DataFrame:
    """Decode green trip messages into table rows, leaving pickup and dropoff times as unvalidated strings."""
    numeric_columns = [
        field.name.lower() for field in GREEN_TRIPS.fields if field.dataType != STRING
    ]
    time_exprs = [
        f"lpep_{name} AS {name}" for name in ("pickup_datetime", "dropoff_datetime")
    ]
    return GREEN_TRIPS.decode(messages).selectExpr(*numeric_columns, *time_exprs)
