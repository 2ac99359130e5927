"""Message topics. Every implementation yields ``msg_offset``, ``received_at`` and ``payload`` columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import INT, MESSAGE_SCHEMA, make_schema, get_field_types
from farebox.storage import ScratchFolder, HadoopPath

StartingOffsets = Literal["earliest", "latest"]

SEGMENTED_MESSAGE_SCHEMA = make_schema(**get_field_types(MESSAGE_SCHEMA), segment=INT)

# Cap the batch size when reading a backlog of files, so a crash loses only the work of the current batch.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}
# Kafka offsets are per partition. Adding the partition ID, shifted left by this many bits, makes them unique.
OFFSET_BITS = 48


class Topic(Protocol):
    """The source interface for streaming jobs."""

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        ordered: bool = False,
    ) -> DataFrame:
        """Return a message stream for the reader with this checkpoint; ``start`` applies only to its first run.

        Set ``ordered`` if each batch must have higher offsets than the previous one.
        """


@dataclass(frozen=True)
class ArchivedTopic:
    """A static Parquet file or directory of messages, streamed in place. ``settings`` are as for ``FolderTopic``."""

    spark: SparkSession
    path: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        ordered: bool = False,
    ) -> DataFrame:
        if start != "earliest":
            raise ValueError(
                "an archive gets no new messages, so it can only be read from the earliest"
            )
        options = _get_file_source_options(
            self.settings, divisible=not ordered or self._in_offset_order()
        )
        parent, _, name = self.path.rpartition("/")
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(f"{parent or '.'}/{{{name}}}")
        )

    def _in_offset_order(self) -> bool:
        """Return whether every file has a later modification time than all files with lower offsets."""
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        by_file = messages.groupBy(
            "_metadata.file_path",
            F.unix_micros("_metadata.file_modification_time").alias("at"),
        )
        offset_ranges = by_file.agg(
            F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        ).collect()
        adjacent_files = pairwise(sorted(offset_ranges, key=lambda row: row.at))
        return all(
            older.at < newer.at and older.last < newer.first
            for older, newer in adjacent_files
        )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic made of numbered segment directories of Parquet files, each published atomically.

    ``settings`` are additional options for Spark's file source, such as ``maxBytesPerTrigger``.
    """

    spark: SparkSession
    folder: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have offsets as a new segment."""
        staging_dir = ScratchFolder(self.spark, self.folder, "_incoming_")
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(str(staging_dir), "append")
        staging_dir.move_to(
            HadoopPath(self.spark, f"{self.folder}/segment={self._segments()}")
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish the ``payload`` column as new messages. Offsets are assigned per task, so they have gaps."""
        offset = F.monotonically_increasing_id() + self._next_offset()
        self.append(
            payloads.select(
                offset.alias("msg_offset"),
                F.localtimestamp().alias("received_at"),
                "payload",
            )
        )

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return (
            self.spark.read.schema(SEGMENTED_MESSAGE_SCHEMA)
            .parquet(self.folder)
            .drop("segment")
        )

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        ordered: bool = False,
    ) -> DataFrame:
        HadoopPath(self.spark, self.folder).make_folder()
        start_marker = HadoopPath(self.spark, f"{checkpoint}/first_segment")
        if not start_marker.exists():
            start_marker.create_text(str(self._segments() if start == "latest" else 0))
        reader = self.spark.readStream.schema(SEGMENTED_MESSAGE_SCHEMA).options(
            **_get_file_source_options(self.settings, not ordered)
        )
        return (
            reader.parquet(self.folder)
            .filter(F.col("segment") >= int(start_marker.read_text()))
            .drop("segment")
        )

    def _next_offset(self) -> int:
        """Return the highest offset in the last non-empty segment plus one, or 0 if the topic is empty."""
        for segment_id in reversed(range(self._segments())):
            segment_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
                f"{self.folder}/segment={segment_id}"
            )
            if (
                max_offset := segment_df.agg(F.max("msg_offset")).first()[0]
            ) is not None:
                return max_offset + 1
        return 0

    def _segments(self) -> int:
        """Return the next segment ID."""
        return (
            max(
                map(int, HadoopPath(self.spark, self.folder).partition_folders()),
                default=-1,
            )
            + 1
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker; requires Spark's ``spark-sql-kafka-0-10`` package.

    Offsets are per partition, so jobs that depend on arrival order reject multi-partition topics.
    ``settings`` are additional options for Spark's Kafka connector, such as ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame) -> None:
        """Publish the ``payload`` column. Delivery is at-least-once: a retried task resends its messages."""
        writer = payloads.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(**self.options(topic=self.name)).save()

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.options(subscribe=self.name))
        )

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        ordered: bool = False,
    ) -> DataFrame:
        options = self.options(subscribe=self.name, startingOffsets=start)
        return self.as_messages(
            self.spark.readStream.load(format="kafka", **options), ordered
        )

    def options(self, **overrides: str) -> dict[str, str]:
        """Return the options for Spark's Kafka connector."""
        return {"kafka.bootstrap.servers": self.servers, **self.settings, **overrides}

    @staticmethod
    def as_messages(records: DataFrame, ordered: bool = False) -> DataFrame:
        """Convert Kafka records to the common message schema."""
        offset = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col(
            "offset"
        )
        if ordered:
            partition_error = F.raise_error(
                "this job goes by arrival order, so its topic must have one partition"
            )
            offset = F.when(F.col("partition") == 0, offset).otherwise(partition_error)
        return records.select(
            offset.alias("msg_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )


def split_by_offset(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split stored messages into at most ``num_batches`` batches of similar size, in ascending offset order."""
    quantiles = messages.approxQuantile(
        "msg_offset", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    split_points = sorted(
        {int(quantile) for quantile in quantiles if -(2**63) < quantile < 2**63}
    )
    bounds = pairwise([-(2**63), *split_points, 2**63])
    return [
        messages.filter(F.col("msg_offset").between(low, high - 1))
        for low, high in bounds
    ]


def _get_file_source_options(
    settings: Mapping[str, str], divisible: bool
) -> Mapping[str, str]:
    """Add the default batch size limit if the input is ``divisible`` into batches and ``settings`` has no limit.

    Spark reads files in modification time order. Where that could put an ordered reader's batches out of offset
    order, only a limit set by the caller applies.
    """
    has_limit = any(
        name.lower() in ("maxbytespertrigger", "maxfilespertrigger")
        for name in settings
    )
    return (
        {**BATCH_LIMIT_OPTIONS, **settings} if divisible and not has_limit else settings
    )
