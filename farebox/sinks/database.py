"""JDBC access to relational databases. Executors transfer the data; the driver only issues SQL statements."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.schemas import BIGINT, DOUBLE, INT, TIMESTAMP_NTZ
from farebox.session import is_local_mode

log = logging.getLogger(__name__)

CHUNK_ROWS = 100_000
LOAD_ATTEMPTS = 3
JDBC_URL_CONFIG_KEY = "spark.farebox.jdbc.url"
SQL_TYPES = {
    INT: "INTEGER",
    BIGINT: "BIGINT",
    DOUBLE: "DOUBLE PRECISION",
    TIMESTAMP_NTZ: "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, extra Spark JDBC options such as ``user``, and a connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> Database:
        """Return an embedded Derby database in a local directory, for running without a server.

        The database is only accessible to the process that opens it, so Spark must run in local mode.
        """
        location = urlparse(directory)
        if not is_local_mode(spark) or location.scheme not in ("", "file"):
            raise RuntimeError(
                "executors cannot reach an embedded database; name the JDBC URL of a shared one"
            )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{location.path}.log")
        return cls(f"jdbc:derby:{location.path};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession, directory: str) -> Database:
        """Return the database set in ``JDBC_URL_CONFIG_KEY``, falling back to an embedded one in ``directory``."""
        url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
        return cls(url) if url else cls.embedded(spark, directory)

    def replace_table(
        self, df: DataFrame, table: str, batch_size: int = CHUNK_ROWS
    ) -> int:
        """Create or replace the table from the DataFrame using batched inserts, and return the row count.

        Each task is one transaction. If an executor is lost just after committing, its task is retried and
        inserts duplicates, so the row count is validated and the load is retried on a mismatch.
        """
        expected_count = df.count()
        for attempt in range(1, LOAD_ATTEMPTS + 1):
            self._writer(df, table).option("batchsize", batch_size).save(
                mode="overwrite"
            )
            loaded_count = self.ask(df.sparkSession, f"SELECT count(*) FROM {table}")
            if loaded_count == expected_count:
                return loaded_count
            log.warning(
                "attempt %d left %d rows in %s instead of %d",
                attempt,
                loaded_count,
                table,
                expected_count,
            )
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows loaded into it"
        )

    def create_table(self, df: DataFrame, table: str) -> None:
        """Create an empty table with the DataFrame's schema if it does not exist."""
        self._writer(df.limit(0), table).save(mode="ignore")

    def create_keyed_table(
        self, spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        """Create an empty table with a primary key if it does not exist. Column types must be in ``SQL_TYPES``."""
        try:
            self.ask(spark, f"SELECT count(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            columns = [
                f'"{f.name}" {SQL_TYPES[f.dataType]}'
                + (" NOT NULL" if f.name in keys else "")
                for f in schema
            ]
            primary_key = ", ".join(f'"{name}"' for name in keys)
            self.transact(
                spark,
                [
                    f"CREATE TABLE {table} ({', '.join(columns)}, PRIMARY KEY ({primary_key}))"
                ],
            )

    def read(
        self,
        spark: SparkSession,
        table: str,
        timestamp_column: str | None = None,
        bounds: Sequence[datetime] = (),
    ) -> DataFrame:
        """Read the whole table. With ``timestamp_column``, parallelize by splitting ``bounds`` into equal ranges."""
        options = {**self.options, "preferTimestampNTZ": "true"}
        if timestamp_column is None or self.connections == 1:
            return spark.read.jdbc(self.url, table, properties=options)
        start, end = bounds
        split_points = [
            start + (end - start) * step / self.connections
            for step in range(1, self.connections)
        ]
        upper_bound_filters = [
            f"\"{timestamp_column}\" < {{ts '{split_point}'}}"
            for split_point in split_points
        ]
        range_filters = [
            f"NOT {lower} AND {upper}" for lower, upper in pairwise(upper_bound_filters)
        ]
        predicates = [
            f'"{timestamp_column}" IS NULL OR {upper_bound_filters[0]}',
            *range_filters,
            f"NOT {upper_bound_filters[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def ask(self, spark: SparkSession, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        connection = self._connect(spark)
        try:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)
        finally:
            connection.close()

    def transact(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute the statements in a single database transaction."""
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _writer(self, df: DataFrame, table: str):
        options = {
            **self.options,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return df.write.format("jdbc").options(**options)

    def _connect(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
