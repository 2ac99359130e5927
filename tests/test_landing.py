"""Tests for ingesting CSV files into Parquet and a database. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from farebox.schemas import DOUBLE, INT, STRING, make_schema
from farebox.sinks.database import Database
from tests.comparing import assert_rows_equal
from tests.made_up import at

FILE_SCHEMA = make_schema(id=INT, fare=DOUBLE, flag=STRING)
HEADER = "Id,Fare,Flag"
LINES = ["1,.5, y ", "", "2", "3,1,N,more", "1.0,$2,", HEADER, '4,1,"open', " "]


def test_replace_table_reloads_when_task_retry_duplicates_rows(spark, database):
    class DuplicateOnceDatabase(Database):
        repeats = ["INSERT INTO doubled SELECT * FROM doubled"]

        def ask(self, spark, query):
            if self.repeats:
                self.transact(spark, [self.repeats.pop()])
            return super().ask(spark, query)

    assert (
        DuplicateOnceDatabase(database.url).replace_table(spark.range(3), "doubled")
        == 3
    )
    assert_rows_equal(database.read(spark, "doubled"), [(0,), (1,), (2,)])


def test_embedded_database_rejects_non_local_path(spark):
    with pytest.raises(RuntimeError, match="JDBC URL"):
        Database.embedded(spark, "hdfs://cluster/database")
