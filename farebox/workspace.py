"""Isolated per-run workspace inside the folder shared by all executors."""

from __future__ import annotations

import tempfile
from functools import cached_property

from pyspark.sql import SparkSession

from farebox.session import is_local_mode
from farebox.sinks.catalog import create_schema
from farebox.storage import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Falls back to the temp folder in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class Workspace:
    """A new scratch folder with a lazily created catalog schema stored in it.

    Runs never share a workspace, so results stay readable while other runs execute. The folder is removed
    when the Spark application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = ScratchFolder(
            spark, get_shared_folder(spark), f"farebox_{purpose}_"
        )
        self._folder.remove_at_exit()

    @property
    def name(self) -> str:
        """The unique workspace name, which is also a valid schema name."""
        return self._folder.name

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    @cached_property
    def schema(self) -> str:
        return create_schema(self._spark, self.name, self.path("tables"))

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"
