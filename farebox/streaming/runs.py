"""Run streaming jobs with exactly-once semantics across restarts, crashes and replayed batches."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Any, ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farebox.errors import UsageError
from farebox.names import quote_qualified_name
from farebox.operators.union import union_by_name
from farebox.operators.windows import format_duration
from farebox.sinks.versioned import VersionedTable
from farebox.storage import HadoopPath
from farebox.streaming.topics import StartingOffsets, Topic

log = logging.getLogger(__name__)

# Spark retains progress for only the last 100 batches, so poll it at least this often.
PROGRESS_INTERVAL_SECONDS = 5

# A source topic and the function that transforms its messages into rows.
Feed = tuple[Topic, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class RunOptions:
    """Starting offsets, trigger interval and version retention for a streaming query.

    ``start`` applies only to a new reader. Without ``every``, the query processes all available messages and stops.
    A job that maintains a table expires all but the last ``keep_versions`` versions of its run, so queries reading
    that table must finish within that many batches.
    """

    start: StartingOffsets = "earliest"
    every: timedelta | None = None
    keep_versions: int = 10

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger configured."""
        trigger = (
            {"processingTime": format_duration(self.every)}
            if self.every
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


DRAIN_OPTIONS = RunOptions()


def append_to_table(
    feeds: Sequence[Feed],
    table: str,
    checkpoint: str,
    options: RunOptions = DRAIN_OPTIONS,
) -> StreamingQuery:
    """Transform each feed's messages and append the rows to a Parquet table exactly once."""
    stream_df = union_by_name(
        transform(topic.stream(f"{checkpoint}/readers/{index}", options.start))
        for index, (topic, transform) in enumerate(feeds)
    )
    return options.writer(stream_df, checkpoint).toTable(
        quote_qualified_name(table), "parquet"
    )


def await_completion(query: StreamingQuery) -> int:
    """Wait for the query to terminate, logging and returning the number of rows dropped by the watermark.

    A dropped row can represent several messages.
    """
    total_dropped = 0
    last_logged_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(PROGRESS_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            batch_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if batch_dropped and progress.batchId > last_logged_batch_id:
                log.warning(
                    "the watermark dropped %d late rows of batch %d",
                    batch_dropped,
                    progress.batchId,
                )
                total_dropped = total_dropped + batch_dropped
                last_logged_batch_id = progress.batchId
    return total_dropped


class TableJob(ABC):
    """A streaming job that stores all of its state in its result table.

    Spark's state store can bound its size only by dropping late messages. This job instead aggregates each batch
    independently and merges it into the affected table partitions. Arbitrarily late messages update their windows,
    executors hold no state, and the cost of a batch doesn't grow with the table's history.

    The batch ID is committed atomically with the rows, so replayed batches are detected and skipped.
    """

    partition_by: ClassVar[str]
    ordered: ClassVar[bool] = False

    @abstractmethod
    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages into the columns the job needs."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the schema of the result table."""

    @abstractmethod
    def apply(
        self, batch_df: DataFrame, table: VersionedTable, notes: Mapping[str, Any]
    ) -> None:
        """Apply a decoded batch to the table in a single commit, with ``notes`` as the commit metadata."""

    def on_batch(
        self,
        batch_df: DataFrame,
        batch_id: int,
        table: VersionedTable,
        keep_versions: int,
    ) -> None:
        """Apply a batch and expire old versions, unless the batch is already committed."""
        if batch_id > table.version().notes["batch"]:
            self.apply(batch_df, table, {"batch": batch_id})
            table.expire(keep_versions)

    def start(
        self,
        topic: Topic,
        table: VersionedTable,
        options: RunOptions = DRAIN_OPTIONS,
        full_refresh: bool = False,
    ) -> StreamingQuery:
        """Resume the job, or start with an empty table and a new checkpoint on a first run or full refresh.

        The checkpoint ID is stored in the table's metadata, so the table is never paired with an unrelated checkpoint.
        """
        if full_refresh or not table.exists():
            table.reset(
                self.schema(),
                self.partition_by,
                {"checkpoint": uuid4().hex, "batch": -1},
            )
        notes = table.version().notes
        checkpoint = f"{table.root}/checkpoints/{notes.get('checkpoint')}"
        # A new checkpoint would restart batch IDs at 0, so new batches would be skipped as replays.
        if (
            notes.get("batch") != -1
            and not HadoopPath(table.spark, checkpoint).exists()
        ):
            raise UsageError(
                f"{table.root} has no checkpoint to resume from; it needs a full refresh"
            )
        table.show_newest()
        writer = options.writer(
            self.decode(topic.stream(checkpoint, options.start, self.ordered)),
            checkpoint,
        )
        return writer.foreachBatch(
            partial(self.on_batch, table=table, keep_versions=options.keep_versions)
        ).start()

    def drain(
        self, topic: Topic, table: VersionedTable, full_refresh: bool = False
    ) -> DataFrame:
        """Process all available messages, stop, and return the current results."""
        self.start(topic, table, full_refresh=full_refresh).awaitTermination()
        return self.results(table)

    def results(self, table: VersionedTable) -> DataFrame:
        return table.read().drop(self.partition_by)
