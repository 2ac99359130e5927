"""Spark session setup for the CLI.

Library functions accept any session and return the same results in any session time zone; the settings here only
affect performance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Merge session windows within each partition before the shuffle, so high-volume locations do not cause task skew.
STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

SETTINGS = {
    **STREAM_SETTINGS,
    "spark.ui.enabled": "false",
    # A build or a few streaming micro-batches exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On one machine, listing files on the driver is cheaper than a distributed listing job. Small writes to many
# partitions are dominated by the cost of opening files, so keep enough tasks to use all cores.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


def build_session(
    app_name: str = "farebox",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is set and otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=SINGLE_MACHINE_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a block. Lineage is kept, so partitions can be recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
