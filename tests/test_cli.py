"""End-to-end tests for the CLI commands and their exit codes."""

from __future__ import annotations

import shlex
import shutil

import pytest

from farebox.cli import get_commands, main, make_parser
from farebox.plans import discover_plans, streams_sql, warehouse_sql
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_raw_table
from farebox.streaming.messages import RIDES
from farebox.streaming.windows import HOURLY_TIPS
from farebox.warehouse.build import SOURCES
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    count_rows_per_file,
    run_sql,
)
from tests.made_up import (
    at,
    write_gzip,
    write_tables,
    make_yellow_csv_line,
    yellow_trip,
)


@pytest.fixture
def farebox(spark, capsys, small_dir, tmp_path, schema):
    """Return a function that runs a CLI command, asserts its exit code and returns the captured output."""
    placeholders = {
        "data": small_dir,
        "out": tmp_path,
        "schema": schema,
        "updates": f"{small_dir}/yellow_updates.parquet",
    }
    placeholders |= {
        service: f"{small_dir}/{service}_tripdata.parquet"
        for service in ("green", "yellow")
    }

    def run(line: str, exit_code: int = 0) -> str:
        capsys.readouterr()
        assert (
            main(
                ["--metastore", "in-memory", *shlex.split(line.format(**placeholders))]
            )
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def clean_dir(tmp_path_factory) -> str:
    """Return a data directory whose tables pass all data quality checks."""
    tables = {
        "yellow_tripdata": [
            yellow_trip("2019-01-15", payment_type=1),
            yellow_trip("2024-02-01"),
        ],
        "green_tripdata": [
            {"lpep_pickup_datetime": at("2024-02-01"), "file_month": "2024-02"}
        ],
        "fhv_tripdata": [{"pickup_datetime": at("2024-02-01")}],
        "taxi_zone_lookup": [{"locationid": 1, "zone": "Quay"}],
    }
    return write_tables(tmp_path_factory.mktemp("clean"), tables)


@pytest.mark.parametrize(
    "line",
    ["", "unknown", "land-months --service blue --source a --target b", "backfill"],
)
def test_invalid_arguments_exit_with_usage_error(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2 and "usage: farebox" in capsys.readouterr().err


def test_all_commands_and_plans_print_help(capsys):
    parser = make_parser()
    for args in (
        [],
        ["run"],
        *[[name] for name in get_commands()],
        *[["run", name] for name in discover_plans()],
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert capsys.readouterr().out.startswith(" ".join(["usage: farebox", *args]))


def test_invalid_request_prints_error_message(farebox):
    assert "has no version" in farebox("read-table --table {out}/nothing", exit_code=2)
    assert "would destroy" in farebox(
        "rewrite-files --source {out}/a --target {out} --files 1", exit_code=2
    )


def test_run_accepts_plan_parameters_and_prints_or_writes_result(
    spark, farebox, clean_dir, tmp_path
):
    assert "yellow" in farebox("run trips_by_service --data-dir {data}")
    farebox(
        f"run trips_on_day --day 2019-01-15 --data-dir {clean_dir} --output {{out}}/result"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(1,)])


def test_query_resolves_tables_in_data_dir(farebox, clean_dir):
    query = "SELECT zone FROM yellow_tripdata JOIN taxi_zone_lookup ON pulocationid = locationid"
    assert farebox(f"query --data-dir {clean_dir} --sql '{query}'").count("Quay") == 2


def test_import_commands_populate_data_dir(spark, farebox, small_dir, tmp_path):
    shutil.copy(
        f"{small_dir}/green_tripdata.parquet",
        tmp_path / "green_tripdata_2025-11.parquet",
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Isle,Quay,Boro\n"
    )
    (tmp_path / "pages/books/1").mkdir(parents=True)
    (tmp_path / "pages/books/1/1.json").write_text('{"docs": [{"title": "Made Up"}]}')
    assert "2025-11" in farebox(
        "import-months --service green --source {out} --data-dir {out}/data"
    )
    farebox(
        "import-lookup --name taxi_zone_lookup --file {out}/zones.csv --data-dir {out}/data"
    )
    farebox("import-pages --source {out}/pages --data-dir {out}/data")
    assert "Quay" in farebox("run dim_zones --data-dir {out}/data")
    assert "Made Up" in farebox("run load_book_search --data-dir {out}/data")


def test_csv_to_report_pipeline(spark, farebox, tmp_path, schema):
    for year in (2020, 2021):
        write_gzip(
            tmp_path / f"csv/yellow/{year}/01/a.csv.gz",
            ["header", make_yellow_csv_line(f"{year}-01-05 10:00:00")],
        )
        write_gzip(
            tmp_path / f"csv/green/{year}/01/a.csv.gz",
            ["header", f"2,{year}-01-06 10:00:00,,N,1,9"],
        )
    raw_args = "--raw-green {out}/csv/green --raw-yellow {out}/csv/yellow"
    farebox(
        f"report-from-csv {raw_args} --landed {{out}}/landed --output {{out}}/report"
    )
    assert list(count_rows_per_file(tmp_path / "report").values()) == [4]
    farebox(
        "land-months --service yellow --source {out}/csv/yellow --target {out}/landed/yellow"
    )
    input_args = "--input-green {out}/landed/green/*=2021/* --input-yellow {out}/landed/yellow/*=2021/*"
    farebox(f"write-report {input_args} --output {{out}}/report")
    farebox(f"publish-report {input_args} --table {{schema}}.revenue")
    farebox(
        f"export-report {input_args} --connector orc --options path={{out}}/exported"
    )
    reports = spark.read.parquet(f"{tmp_path}/report"), spark.read.orc(
        f"{tmp_path}/exported"
    )
    for report in (*reports, spark.table(f"{schema}.revenue")):
        actual_df = report.select(
            "revenue_zone", "revenue_month", "revenue_monthly_fare"
        )
        assert_rows_equal(
            actual_df, [(7, at("2021-01-01"), 9.5), (9, at("2021-01-01"), None)]
        )


def test_csv_commands_support_other_schemas(spark, farebox, tmp_path, schema):
    write_gzip(
        tmp_path / "csv/a.csv.gz",
        ["Licence,Base,Pickup", "HV0003,7,2021-01-05 10:00:00"],
    )
    assert "timestamp" in farebox("propose-schema --file {out}/csv/a.csv.gz")
    farebox("load-raw-table --source {out}/csv --table {schema}.raw")
    inferred_types = dict(spark.table(f"{schema}.raw").dtypes)
    assert inferred_types == {
        "licence": "string",
        "base": "bigint",
        "pickup": "timestamp_ntz",
    }
    farebox("land-dispatched --source {out}/csv --target {out}/landed --files 1")
    assert list(count_rows_per_file(tmp_path / "landed").values()) == [1]


def test_database_commands(spark, farebox, database, small_dir, tmp_path):
    write_gzip(
        tmp_path / "csv/2021/01/a.csv.gz",
        ["header", make_yellow_csv_line("2021-01-05 10:00:00")],
    )
    url_arg = f"--url '{database.url}'"
    farebox(
        f"load-database {url_arg} --source {{out}}/csv --year 2021 --month 1 --table typed --rejects {{out}}/rejects"
    )
    assert database.read(spark, "typed").count() == 1
    topic_arg = "--topic {data}/ride_messages.parquet"
    farebox(
        f"stream-to-database {url_arg} --rows rides {topic_arg} --table rides --checkpoint {{out}}/checkpoint"
    )
    assert_matches_sql(
        database.read(spark, "rides"), streams_sql.STREAM_RIDES_TO_TABLE, small_dir
    )
    upsert_cmd = f"stream-to-database {url_arg} --rows hourly-rides {topic_arg} --table hours --checkpoint {{out}}/hours"
    assert "set aside" in farebox(upsert_cmd)
    expected_sql = f"FROM ({streams_sql.STREAM_RIDES_HOURLY_REVENUE}) WHERE pulocationid IS NOT NULL"
    assert_matches_sql(
        database.read(spark, "hours").drop("window_end"), expected_sql, small_dir
    )


def test_loading_and_catalog_commands(farebox):
    month_args = "--first-month 2020-01 --last-month 2020-02"
    location_args = "--data-dir {data} --staging {out}/staging --schema {schema}"
    farebox(f"backfill {location_args} --services green {month_args} --monthly-tables")
    assert "loaded" in farebox(
        f"load-months --trips {{yellow}} {month_args} --dataset {{out}}/d --table {{schema}}.rides"
    )
    farebox("reload-table --trips {updates} --table {schema}.rides")
    farebox("expose-and-copy --folder {out}/d --schema {schema} --name copy")
    farebox("load-api-pages --pages {data}/api_pages.parquet --schema {schema}")
    output = farebox("count-rows --schema {schema} --unlike %ext%")
    assert all(
        name in output
        for name in (
            "green_tripdata_2020_02",
            "rides",
            "copy",
            "taxi_data",
            "book_authors",
        )
    )
    assert "_ext" not in output and "yellow" not in output
    assert farebox("describe --schema {schema}").count("CREATE TABLE") == 12


def test_lakehouse_commands(spark, farebox, schema):
    farebox("register-raw --data-dir {data} --schema {schema} --tables zip_trips")
    for command in (
        "ingest-bronze --ingestion-date 2024-01",
        "refine --ingestion-date 2024-01",
        "refresh-tables",
    ):
        farebox(command + " --source-table {schema}.zip_trips --schema {schema}")
    assert all(
        spark.table(f"{schema}.{name}").count()
        for name in ("bronze_trips", "gold_fare_by_zip", "fare_by_zip")
    )


@pytest.mark.parametrize(
    "test",
    [
        "not-null",
        "unique-trip-key",
        "accepted-values",
        "relationships",
        "unique-combination",
        "safe-casts",
    ],
)
def test_check_exits_non_zero_only_on_violations(farebox, awkward_dir, clean_dir, test):
    assert f"findings of the test {test}" in farebox(
        f"check --test {test} --data-dir {awkward_dir}", exit_code=1
    )
    farebox(f"check --test {test} --data-dir {clean_dir}")


def test_stale_sources_warn_and_then_fail(farebox, clean_dir):
    assert "warn" in farebox(
        f"check-freshness --data-dir {clean_dir} --at 2024-02-03T00:00"
    )
    assert "3 sources" in farebox(
        f"check-freshness --data-dir {clean_dir} --at 2024-02-03T00:01", exit_code=1
    )


def test_publish_exits_non_zero_only_on_fail_action_violations(farebox, awkward_dir):
    trips_arg = f"--trips {awkward_dir}/yellow_tripdata.parquet"
    assert "valid_vendor" in farebox(
        f"publish-trips {trips_arg} --table {{schema}}.published"
    )
    assert "valid_dt" in farebox(
        f"publish-files {trips_arg} --table {{schema}}.files", exit_code=1
    )


def test_versioned_table_commands(farebox):
    farebox("append-months --table {out}/t --delivery {yellow}")
    assert "airport_fee is not declared" in farebox(
        "append-months --table {out}/t --delivery {updates}", exit_code=1
    )
    farebox("append-months --table {out}/t --delivery {updates} --evolve")
    farebox("replace-month --table {out}/t --delivery {updates} --month 2025-12")
    assert farebox("table-history --table {out}/t").split()[2::3] == [
        "overwrite",
        "append",
        "replace",
    ]
    latest_month_cmd = (
        "read-table --table {out}/t --sql 'SELECT max(file_month) FROM stored'"
    )
    assert "2025-12" in farebox(latest_month_cmd) and "2025-11" in farebox(
        f"{latest_month_cmd} --version 0"
    )
    assert (
        farebox("unused-folders --table {out}/t --keep-versions 1").count("write=") == 1
    )
    farebox("compact-table --table {out}/t --name {schema}.trips")
    assert "2025-12" in farebox(
        "query --sql 'SELECT max(file_month) FROM {schema}.trips'"
    )


def test_merge_commands(spark, farebox, small_dir, tmp_path):
    farebox("merge-corrections --table {out}/t --delivery {yellow} --service yellow")
    assert "inserted" in farebox(
        "merge-corrections --table {out}/t --delivery {updates} --service yellow"
    )
    farebox(
        "update-facts --table {out}/facts --data-dir {data} --green {green} --yellow {yellow}"
    )
    farebox(
        "update-facts --table {out}/facts --data-dir {data} --yellow {updates} --lookback-days 7"
    )
    expected = run_sql(warehouse_sql.FCT_TRIPS_LOOKBACK, small_dir)
    assert_rows_equal(
        VersionedTable(spark, tmp_path / "facts").read().select(*expected.columns),
        expected.fetchall(),
    )


def test_commands_normalize_column_case_and_timezone_aware_timestamps(
    spark, farebox, clean_dir, tmp_path
):
    trips = read_raw_table(spark, clean_dir, "yellow_tripdata").withColumnRenamed(
        "vendorid", "VendorID"
    )
    tz_aware_df = trips.withColumn(
        "tpep_pickup_datetime", trips.tpep_pickup_datetime.cast("timestamp")
    )
    tz_aware_df.write.parquet(f"{tmp_path}/foreign")
    pickups = [at("2019-01-15"), at("2024-02-01")]
    farebox("update-facts --table {out}/facts --data-dir {data} --yellow {out}/foreign")
    assert_rows_equal(
        VersionedTable(spark, tmp_path / "facts").read().select("pickup_datetime"),
        zip(pickups),
    )
    farebox(
        "publish-messages --service yellow --trips {out}/foreign --topic {out}/topic"
    )
    assert_rows_equal(
        RIDES.events(spark.read.parquet(f"{tmp_path}/topic")), zip(pickups)
    )


def test_layout_commands(spark, farebox, schema):
    common_args = "--trips {updates} --table {schema}"
    farebox(
        f"partition-by-time {common_args}.by_time --time tpep_pickup_datetime --partition month --grain month"
    )
    farebox(
        f"partition-by-range {common_args}.by_range --column pulocationid --start 1 --end 266 --width 100"
    )
    farebox(
        "archive-messages --messages {data}/ride_messages.parquet --table {schema}.by_arrival"
    )
    assert all(
        spark.sql(f"SHOW PARTITIONS {schema}.by_{layout}").count() > 1
        for layout in ("time", "range", "arrival")
    )
    assert "avg_file_mb" in farebox(
        "rewrite-files --source {yellow} --target {out}/even --files 2"
    )


def test_tip_model_commands(spark, farebox, tmp_path):
    assert "coef_fare_amount" in farebox(
        "train-tips --trips {yellow} --model {schema}.tips"
    )
    farebox(
        "predict-tips --trips {updates} --model {schema}.tips --output {out}/scored"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored")
        .filter("predicted_tip_amount > 0")
        .count()
    )


def test_stream_commands(spark, farebox, small_dir, tmp_path, schema):
    rides = "{data}/ride_messages.parquet"
    green = "{data}/green_messages.parquet"
    farebox(
        f"keep-table --job hourly-tips --topic {green} --table {{out}}/tips --name {{schema}}.tips"
    )
    for results in (
        HOURLY_TIPS.results(VersionedTable(spark, tmp_path / "tips")),
        spark.table(f"{schema}.tips"),
    ):
        assert_matches_sql(
            results.drop("period"), streams_sql.STREAM_HOURLY_TIPS, small_dir
        )
    farebox(
        f"quarantine --rides-topic {rides} --green-topic {green} --table {{schema}}.bad --checkpoint {{out}}/bad"
    )
    assert_matches_sql(
        spark.table(f"{schema}.bad"), streams_sql.STREAM_REJECTED_MESSAGES, small_dir
    )
    farebox("publish-messages --service yellow --trips {yellow} --topic {out}/topic")
    location_args = "--topic {out}/topic --table {schema}.paid --checkpoint {out}/paid"
    predicate = "total_amount > 0"
    farebox(f"stream-to-table --rows rides {location_args} --drop-unless '{predicate}'")
    expected_sql = f"SELECT tpep_pickup_datetime AS pickup_datetime, total_amount FROM yellow_tripdata WHERE {predicate}"
    assert_matches_sql(
        spark.table(f"{schema}.paid").select("pickup_datetime", "total_amount"),
        expected_sql,
        small_dir,
    )
