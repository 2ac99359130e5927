"""Resolve database URLs and topic addresses passed on the command line."""

from __future__ import annotations

import os
from urllib.parse import parse_qsl, urlparse

from pyspark.sql import SparkSession

from farebox.sinks.database import Database
from farebox.streaming.topics import ArchivedTopic, FolderTopic, KafkaTopic

PASSWORD_ENV_VAR = "FAREBOX_DATABASE_PASSWORD"


def resolve_database(url: str, user: str | None) -> Database:
    """Build a ``Database`` for a JDBC URL.

    The password is read from the environment to keep it out of process lists and shell history.
    """
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(url, {name: value for name, value in credentials.items() if value})


def resolve_topic(
    spark: SparkSession, address: str
) -> ArchivedTopic | FolderTopic | KafkaTopic:
    """Resolve an address to a Kafka topic (``kafka://<servers>/<topic>``), a ``.parquet`` archive or a topic directory.

    Append ``?<option>=<value>&...`` to pass options to the Spark source.
    """
    location, _, query = address.partition("?")
    location, source_options, parsed_url = (
        location.rstrip("/"),
        dict(parse_qsl(query)),
        urlparse(location),
    )
    if parsed_url.scheme == "kafka":
        return KafkaTopic(
            spark, parsed_url.netloc, parsed_url.path.strip("/"), source_options
        )
    return (ArchivedTopic if location.endswith(".parquet") else FolderTopic)(
        spark, location, source_options
    )
