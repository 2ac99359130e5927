"""Window, session and counting jobs that never drop late messages."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.clock import truncate_to_day, truncate_to_month
from farebox.operators.merge import add_up
from farebox.operators.windows import merge_sessions, sessions, aggregate_by_window
from farebox.schemas import BIGINT, DATE, DOUBLE, INT, TIMESTAMP_NTZ, make_schema
from farebox.sinks.versioned import VersionedTable
from farebox.streaming.messages import GREEN_TRIPS, RIDES, MessageFormat
from farebox.streaming.runs import TableJob

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
PER_LOCATION = ("pulocationid",)
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2100, 1, 1)


def get_partition_date(timestamp_col: str) -> Column:
    """Return a timestamp's partition date, clamped so that bad timestamps can't create unlimited partitions."""
    return F.least(
        F.greatest(truncate_to_day(timestamp_col), F.lit(FIRST_DAY)), F.lit(LAST_DAY)
    )


@dataclass(frozen=True)
class WindowJob(TableJob):
    """Maintains ``num_trips`` and ``sums`` per key and event-time window. Set ``slide`` for sliding windows."""

    messages: MessageFormat
    size: timedelta
    keys: Sequence[str] = ()
    sums: Mapping[str, str] = field(default_factory=dict)
    slide: timedelta | None = None

    partition_by = "period"

    def decode(self, messages: DataFrame) -> DataFrame:
        return self.messages.events(messages, [*self.keys, *self.sums.values()])

    def schema(self) -> StructType:
        key_types = dict.fromkeys(self.keys, INT)
        sum_types = dict.fromkeys(self.sums, DOUBLE)
        return make_schema(
            window_start=TIMESTAMP_NTZ,
            window_end=TIMESTAMP_NTZ,
            **key_types,
            num_trips=BIGINT,
            **sum_types,
            period=DATE,
        )

    def totals(self, events: DataFrame) -> DataFrame:
        return aggregate_by_window(
            events, "event_time", self.size, self.keys, self.sums, self.slide
        )

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        # A batch rewrites whole partitions, so size them to hold several hundred windows per key.
        partition_date = get_partition_date("window_start")
        period = (
            F.trunc(partition_date, "week")
            if (self.slide or self.size) >= HOUR
            else partition_date
        )
        totals = self.totals(batch_df).withColumn("period", period)
        table.merge(
            totals,
            partial(add_up, keys=["window_start", "window_end", *self.keys, "period"]),
            notes=notes,
        )


@dataclass(frozen=True)
class SessionJob(TableJob):
    """Maintains session windows per key. A late message can extend an existing session or merge two sessions."""

    messages: MessageFormat
    gap: timedelta
    keys: Sequence[str]

    partition_by = "end_date"

    def decode(self, messages: DataFrame) -> DataFrame:
        return self.messages.events(messages, self.keys)

    def schema(self) -> StructType:
        key_types = dict.fromkeys(self.keys, INT)
        return make_schema(
            session_start=TIMESTAMP_NTZ,
            session_end=TIMESTAMP_NTZ,
            **key_types,
            num_trips=BIGINT,
            end_date=DATE,
        )

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        incoming = sessions(batch_df, "event_time", self.gap, self.keys).withColumn(
            "end_date", get_partition_date("session_end")
        )
        table.merge(
            incoming,
            self._fuse,
            conflicts=partial(_find_overlapping_dates, table),
            notes=notes,
        )

    def _fuse(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = merge_sessions(existing.unionByName(incoming), self.keys)
        return merged.withColumn("end_date", get_partition_date("session_end"))


def _find_overlapping_dates(table: VersionedTable, incoming: DataFrame) -> set[str]:
    """Return the ``end_date`` partitions whose sessions may overlap incoming ones. Sessions can span midnight.

    Only partitions from the batch's earliest date onwards are read, and each is aggregated to a single row.
    """
    end_date = F.col("end_date")

    def collect_date_ranges(df: DataFrame) -> list[Row]:
        first_day = F.unix_date(F.min(get_partition_date("session_start")))
        last_day = F.unix_date(F.max(end_date))
        by_end_date = df.groupBy(end_date.cast("string").alias("name"))
        return by_end_date.agg(
            first_day.alias("first"), last_day.alias("last")
        ).collect()

    starts, ends = zip(
        *sorted((row.first, row.last) for row in collect_date_ranges(incoming)),
        (math.inf, math.inf),
    )
    running_max_end = [-math.inf, *accumulate(ends, max)]
    existing_ranges = collect_date_ranges(
        table.read(
            partitions=table.partitions_where(F.unix_date(end_date) >= starts[0])
        )
    )
    return {
        row.name
        for row in existing_ranges
        if running_max_end[bisect_right(starts, row.last)] >= row.first
    }


@dataclass(frozen=True)
class LongTripJob(TableJob):
    """Counts all trips and trips longer than ``miles``, regardless of their timestamps."""

    messages: MessageFormat
    miles: float

    partition_by = "arrival_month"

    def decode(self, messages: DataFrame) -> DataFrame:
        return self.messages.decode(messages, ["trip_distance"]).select(
            "received_at", "trip_distance"
        )

    def schema(self) -> StructType:
        return make_schema(arrival_month=DATE, trips=BIGINT, long_trips=BIGINT)

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        counts = batch_df.groupBy(
            truncate_to_month("received_at").alias("arrival_month")
        ).agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("trip_distance") > self.miles).alias("long_trips"),
        )
        table.merge(counts, partial(add_up, keys=["arrival_month"]), notes=notes)

    def results(self, table: VersionedTable) -> DataFrame:
        return table.read().agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ("trips", "long_trips")]
        )


REVENUE_SUMS = {"total_revenue": "total_amount"}

PICKUPS_5MIN = WindowJob(GREEN_TRIPS, 5 * MINUTE, PER_LOCATION)
REVENUE_5MIN = WindowJob(GREEN_TRIPS, 5 * MINUTE, PER_LOCATION, REVENUE_SUMS)
HOPPING_PICKUPS = WindowJob(GREEN_TRIPS, 5 * MINUTE, PER_LOCATION, slide=MINUTE)
HOURLY_TIPS = WindowJob(
    GREEN_TRIPS, HOUR, sums={"total_tips": "tip_amount", **REVENUE_SUMS}
)
HOURLY_RIDES = WindowJob(RIDES, HOUR, PER_LOCATION, REVENUE_SUMS)
PICKUP_SESSIONS = SessionJob(GREEN_TRIPS, 5 * MINUTE, PER_LOCATION)
LONG_TRIPS = LongTripJob(GREEN_TRIPS, miles=5)
