"""Streaming jobs with a per-message watermark.

Spark's built-in watermark advances only between micro-batches, so which late events it drops depends on batch
boundaries. These jobs compare each message with the maximum event time at all earlier offsets, so their results
depend only on the topic's contents.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import DataError
from farebox.functions.clock import truncate_to_day, epoch_millis, truncate_to_month
from farebox.operators.merge import add_up
from farebox.operators.partitioning import rebalance
from farebox.operators.running import with_preceding_max
from farebox.operators.windows import aggregate_by_window
from farebox.schemas import BIGINT, DATE, STRING, make_schema, get_field_types
from farebox.session import persisted
from farebox.sinks.versioned import VersionedTable
from farebox.streaming.runs import TableJob
from farebox.streaming.windows import HOURLY_RIDES, WindowJob, get_partition_date

MILLISECOND = timedelta(milliseconds=1)
WATERMARK_DELAY = timedelta(seconds=5)

OPEN_SECTION = "open"


@dataclass(frozen=True)
class OffsetOrderedJob(TableJob):
    """Base class for jobs that track tumbling ``windows`` in offset order, with a watermark delay of ``tolerance``."""

    windows: WindowJob
    tolerance: timedelta = WATERMARK_DELAY

    ordered = True

    @abstractmethod
    def apply_marked(
        self, annotated_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        """Like ``apply``, for events annotated with ``event_ms`` and the preceding maximum of it, ``latest_ms``."""

    def apply(
        self, batch_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        prev_state = table.version().notes
        with persisted(
            batch_df.withColumn("event_ms", epoch_millis(F.col("event_time")))
        ) as events_df:
            min_offset, max_offset = events_df.agg(
                F.min("msg_offset"), F.max("msg_offset")
            ).first()
            if min_offset is None:
                return
            if min_offset <= prev_state.get("last_offset", min_offset - 1):
                raise DataError(
                    f"offset {min_offset} arrived after {prev_state['last_offset']}; this job needs them in order"
                )
            annotated_df, latest_ms = with_preceding_max(
                events_df,
                "msg_offset",
                "event_ms",
                "latest_ms",
                prev_state.get("latest_ms"),
            )
            self.apply_marked(
                annotated_df,
                table,
                {**notes, "last_offset": max_offset, "latest_ms": latest_ms},
            )

    def missed_its_window(self) -> Column:
        """Return a predicate for annotated events whose window ended at or before the watermark on arrival."""
        window_ms = F.lit(self.windows.size // MILLISECOND)
        event_ms = F.col("event_ms")
        return (
            event_ms - F.pmod(event_ms, window_ms) + window_ms
            <= F.col("latest_ms") - self.tolerance // MILLISECOND
        ).eqNullSafe(True)


@dataclass(frozen=True)
class LatenessJob(OffsetOrderedJob):
    """Counts messages by arrival day and lateness category, based on their lag behind the latest event time."""

    partition_by = "arrival_month"

    def decode(self, messages: DataFrame) -> DataFrame:
        return self.windows.messages.events(messages, ["msg_offset", "received_at"])

    def schema(self) -> StructType:
        return make_schema(
            arrival_date=DATE,
            lateness=STRING,
            messages=BIGINT,
            max_lag_ms=BIGINT,
            arrival_month=DATE,
        )

    def apply_marked(
        self, annotated_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        lag_ms = F.greatest(F.col("latest_ms") - F.col("event_ms"), F.lit(0))
        lateness = (
            F.when(lag_ms == 0, "in_order")
            .when(lag_ms <= self.tolerance // MILLISECOND, "tolerated")
            .when(self.missed_its_window(), "window_closed")
            .otherwise("window_open")
        )
        counts_df = annotated_df.groupBy(
            truncate_to_day("received_at").alias("arrival_date"),
            lateness.alias("lateness"),
        ).agg(F.count("*").alias("messages"), F.max(lag_ms).alias("max_lag_ms"))
        combine = partial(
            add_up,
            keys=["arrival_date", "lateness", "arrival_month"],
            maxima=["max_lag_ms"],
        )
        table.merge(
            counts_df.withColumn("arrival_month", truncate_to_month("arrival_date")),
            combine,
            notes=notes,
        )


@dataclass(frozen=True)
class ClosedWindowJob(OffsetOrderedJob):
    """Emits each window once, when the watermark passes its end, and counts the late events dropped from it.

    The ``section`` partition is either ``open``, which every batch overwrites, or ``closed-<month>`` or
    ``dropped-<month>``, which are append-only. A window moves from open to closed in a single commit.
    """

    partition_by = "section"

    def decode(self, messages: DataFrame) -> DataFrame:
        job = self.windows
        return job.messages.events(
            messages, ["msg_offset", *job.keys, *job.sums.values()]
        )

    def schema(self) -> StructType:
        columns = {
            name: dtype
            for name, dtype in get_field_types(self.windows.schema()).items()
            if name != "period"
        }
        return make_schema(**columns, section=STRING)

    def apply_marked(
        self, annotated_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        job = self.windows
        keys = [*job.keys, "dropped"]
        flagged_df = annotated_df.withColumn("dropped", self.missed_its_window())
        batch_totals_df = aggregate_by_window(
            flagged_df, "event_time", job.size, keys, job.sums
        )
        open_windows_df = (
            table.read(partitions=[OPEN_SECTION])
            .withColumn("dropped", F.lit(False))
            .drop("section")
        )
        totals_df = add_up(
            open_windows_df, batch_totals_df, ["window_start", "window_end", *keys]
        )

        is_closed = (
            epoch_millis(F.col("window_end"))
            <= notes["latest_ms"] - self.tolerance // MILLISECOND
        )
        prefix = F.when(F.col("dropped"), "dropped-").when(is_closed, "closed-")
        month = F.trunc(get_partition_date("window_start"), "month").cast("string")
        section = F.coalesce(F.concat(prefix, month), F.lit(OPEN_SECTION))
        output_df = rebalance(
            totals_df.withColumn("section", section).drop("dropped"), ["section"]
        )
        table.append(output_df, replacing=[OPEN_SECTION], notes=notes)

    def results(self, table: VersionedTable) -> DataFrame:
        """Return the closed windows."""
        return self._sections(table, "closed-")

    def dropped(self, table: VersionedTable) -> DataFrame:
        """Return per-window totals of the late events that arrived after the window closed."""
        dropped_df = self._sections(table, "dropped-")
        return add_up(
            dropped_df,
            dropped_df.limit(0),
            ["window_start", "window_end", *self.windows.keys],
        )

    @staticmethod
    def _sections(table: VersionedTable, prefix: str) -> DataFrame:
        partitions = [
            name for name in table.version().partitions if name.startswith(prefix)
        ]
        return table.read(partitions=partitions).drop("section")


RIDE_LATENESS = LatenessJob(HOURLY_RIDES)
CLOSED_HOURLY_RIDES = ClosedWindowJob(HOURLY_RIDES)
