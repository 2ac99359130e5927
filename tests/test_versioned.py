"""Tests for versioned tables and the jobs that apply incremental loads and corrections to them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox.errors import PartitionMismatchError, SchemaMismatchError
from farebox.jobs import corrections
from farebox.schemas import YELLOW
from farebox.sinks.versioned import VersionedTable
from tests.comparing import assert_rows_equal, count_rows_per_file
from tests.made_up import inject_failure_where, create_raw_df, create_df, yellow_trip

INITIAL_ROWS = [("2024-01", 1.0), ("2024-02", 2.0), ("2024-02", None)]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, tmp_path / "trips")
    corrections.write_by_month(versioned_table, create_monthly_df(spark, INITIAL_ROWS))
    return versioned_table


def create_monthly_df(spark, rows):
    return create_df(spark, "file_month string, total_amount double", rows)


def test_reprocess_month_is_idempotent_and_rewrites_only_target_partition(spark, table):
    before = table.version()
    snapshot_df = table.read()
    incoming_df = create_monthly_df(
        spark, [("2024-02", 7.0), ("2024-03", 8.0)]
    ).withColumn("airport_fee", F.lit(1.0))
    for _ in range(2):
        after = corrections.reprocess_month(table, incoming_df, "2024-02")
        assert_rows_equal(table.read(), [("2024-01", 1.0), ("2024-02", 7.0)])
    assert after.folders["2024-01"] == before.folders["2024-01"]
    assert_rows_equal(snapshot_df, INITIAL_ROWS)


def test_reprocess_month_clears_partition_missing_from_input(spark, table):
    corrections.reprocess_month(
        table, create_monthly_df(spark, [("2024-03", 8.0)]), "2024-02"
    )
    assert_rows_equal(table.read(), [("2024-01", 1.0)])


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(PartitionMismatchError, match="2024-03"):
        table.replace_partitions(
            create_monthly_df(spark, [("2024-02", 7.0), ("2024-03", 8.0)]), ["2024-02"]
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_failed_write_is_not_visible_to_readers(spark, table):
    incoming_df = create_monthly_df(
        spark, [("2024-02", 7.0), ("2024-03", 8.0)]
    ).repartition(2)
    with pytest.raises(Exception, match="made-up failure"):
        table.append(inject_failure_where(incoming_df, "total_amount = 8"))
    assert_rows_equal(VersionedTable(spark, table.root).read(), INITIAL_ROWS)
    assert len(table.unused_folders(keep_versions=1)) == 1


def test_new_column_is_rejected_unless_schema_evolution_is_enabled(spark, table):
    before = table.version()
    incoming_df = create_monthly_df(
        spark, [("2024-02", 7.0), ("2024-03", 8.0)]
    ).withColumn("airport_fee", F.lit(1.5))
    with pytest.raises(SchemaMismatchError, match="airport_fee"):
        corrections.append_new_months(table, incoming_df)
    assert table.version() == before
    for _ in range(2):
        after = corrections.append_new_months(table, incoming_df, evolve=True)
        assert_rows_equal(
            table.read(),
            [*[(*row, None) for row in INITIAL_ROWS], ("2024-03", 8.0, 1.5)],
        )
    assert all(
        after.folders[month] == folders for month, folders in before.folders.items()
    )
    assert table.read(0).columns == ["file_month", "total_amount"]


def test_time_travel_by_version_and_timestamp(table):
    table.delete(F.col("total_amount") < 2)
    time_after_delete = datetime.now(timezone.utc)
    table.update(
        F.isnull("total_amount"),
        {"total_amount": F.lit(0.0), "file_month": F.lit("2024-03")},
    )
    assert [version.operation for version in table.history(10)] == [
        "overwrite",
        "delete",
        "update",
    ]
    assert_rows_equal(table.read(0), INITIAL_ROWS)
    assert_rows_equal(table.read(time_after_delete), INITIAL_ROWS[1:])
    assert_rows_equal(table.read(), [("2024-02", 2.0), ("2024-03", 0.0)])
    for invalid_as_of in (3, time_after_delete - timedelta(days=1)):
        with pytest.raises(LookupError):
            table.read(invalid_as_of)


def test_delete_and_upsert_rewrite_only_affected_partitions(spark, table):
    january_folders = table.version().folders["2024-01"]
    table.delete(F.isnull("total_amount"))
    upsert_version = table.upsert(
        create_monthly_df(spark, [("2024-02", 7.0), ("2024-03", 8.0)]), ["file_month"]
    )
    assert upsert_version.folders["2024-01"] == january_folders
    assert_rows_equal(
        table.read(), [("2024-01", 1.0), ("2024-02", 7.0), ("2024-03", 8.0)]
    )


def test_partition_values_support_nulls_and_special_characters(spark, table):
    edge_case_rows = [(None, 3.0), ("a/b=c %20:*", 4.0)]
    table.append(create_monthly_df(spark, edge_case_rows))
    assert_rows_equal(
        table.read(partitions=[month for month, _ in edge_case_rows]), edge_case_rows
    )


def test_concurrent_write_conflict_fails_second_commit(spark, table):
    def combine_with_concurrent_commit(existing_df, incoming_df):
        VersionedTable(spark, table.root).delete(F.isnull("total_amount"))
        return incoming_df

    with pytest.raises(FileExistsError):
        table.merge(
            create_monthly_df(spark, [("2024-02", 7.0)]), combine_with_concurrent_commit
        )
    assert_rows_equal(table.read(), INITIAL_ROWS[:2])


def test_upsert_appends_to_partitions_without_matching_keys(spark, table):
    folders_before = table.version().folders
    incoming_rows = [("2024-01", 5.0), ("2024-02", None)]
    folders_after = table.upsert(
        create_monthly_df(spark, incoming_rows), ["file_month", "total_amount"]
    ).folders
    assert (
        folders_after["2024-01"][0] == folders_before["2024-01"][0]
        and folders_before["2024-02"][0] not in folders_after["2024-02"]
    )
    assert_rows_equal(table.read(), [*INITIAL_ROWS, incoming_rows[0]])


def test_appends_preserve_existing_files_until_compaction(spark, table):
    initial_folders = table.version().folders
    appended_rows = [("2024-01", float(amount)) for amount in range(40)]
    for row in appended_rows:
        assert (
            table.append(create_monthly_df(spark, [row])).folders["2024-01"][0]
            == initial_folders["2024-01"][0]
        )
    compacted_folders = table.compact().folders
    assert (
        len(compacted_folders["2024-01"]) == 1
        and compacted_folders["2024-02"] == initial_folders["2024-02"]
    )
    reopened_table = VersionedTable(spark, table.root)
    assert reopened_table.version().number == 41
    assert_rows_equal(reopened_table.read(), INITIAL_ROWS + appended_rows)


def test_writer_expires_only_its_own_versions(spark, table):
    second_writer = VersionedTable(spark, table.root)
    for amount in (5.0, 6.0, 7.0):
        second_writer.replace_partitions(
            create_monthly_df(spark, [("2024-02", amount)])
        )
    second_writer.expire(keep_versions=2)
    assert sum(count_rows_per_file(table.root).values()) == len(INITIAL_ROWS) + 2
    assert [version.number for version in table.history(9)] == [0, 2, 3]
    assert_rows_equal(table.read(0), INITIAL_ROWS)
    assert_rows_equal(
        table.read(datetime.now(timezone.utc)), [("2024-01", 1.0), ("2024-02", 7.0)]
    )
    with pytest.raises(LookupError, match="expired"):
        table.read(1)
    assert [Path(folder).name for folder in table.unused_folders(keep_versions=2)] == [
        "file_month=2024-02"
    ]


def test_catalog_table_exposes_latest_version_across_sessions(spark, schema, tmp_path):
    catalog_table = VersionedTable(spark, tmp_path / "a table", f"{schema}.trips")
    reader_session = spark.newSession()
    edge_case_rows = [(None, 3.0), ("a/b='c %20:*", 4.0)]
    operations = [
        lambda: catalog_table.reset(create_monthly_df(spark, []).schema, "file_month"),
        lambda: catalog_table.append(
            create_monthly_df(spark, INITIAL_ROWS + edge_case_rows)
        ),
        lambda: catalog_table.delete(F.col("total_amount") == 2),
        lambda: VersionedTable(spark, catalog_table.root, f"{schema}.trips").append(
            create_monthly_df(spark, edge_case_rows)
        ),
        lambda: catalog_table.expire(keep_versions=1),
    ]
    for operation in operations:
        operation()
        assert_rows_equal(
            reader_session.sql(f"SELECT * FROM {schema}.trips"),
            catalog_table.read().collect(),
        )
    catalog_table.append(
        create_monthly_df(spark, edge_case_rows).withColumn("airport_fee", F.lit(1.5)),
        evolve=True,
    )
    assert_rows_equal(spark.table(f"{schema}.trips"), catalog_table.read().collect())


def test_merge_corrections_upserts_trips_regardless_of_source_file(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "keyed")
    existing_rows = [
        yellow_trip(),
        yellow_trip(),
        yellow_trip(None),
        yellow_trip("2024-01-05"),
        yellow_trip(vendorid=None),
    ]
    corrections.write_keyed_trips(
        table, create_raw_df(spark, "yellow_tripdata", existing_rows), YELLOW
    )
    incoming_rows = [
        yellow_trip(file_month="2025-12", total_amount=None),
        yellow_trip(None),
        yellow_trip("2009-01-01"),
    ]
    incoming_df = create_raw_df(spark, "yellow_updates", incoming_rows)

    def apply_corrections():
        merged_df = corrections.merge_corrections(table, incoming_df, YELLOW)
        return merged_df.select("file_month", "total_amount", "merge_action")

    expected_existing = [
        ("2025-12", None, "updated"),
        ("2024-02", 10.0, "updated"),
        ("2024-01", 10.0, "kept"),
    ]
    assert_rows_equal(
        apply_corrections(), [*expected_existing, ("2009-01", 10.0, "inserted")]
    )
    assert_rows_equal(
        apply_corrections(), [*expected_existing, ("2009-01", 10.0, "updated")]
    )
