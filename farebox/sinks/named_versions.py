"""Expose versioned tables in the catalog so that any session can query their current version with SQL.

The external table ``<name>_files`` has one partition per data directory, and the view ``<name>`` selects the partitions
of one version. Updating the view is an atomic catalog operation, so readers never see a partial update.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farebox.names import quote_qualified_name, quoted, quote_string_literal
from farebox.schemas import STRING, make_schema, get_field_types
from farebox.sinks.catalog import create_external_table, create_view
from farebox.sources.catalog import get_table_details
from farebox.storage import HadoopPath, path_of_uri

# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE_ID_COLUMN = "write"

# Identifies a data directory: (write ID, partition value as a string).
PartitionLocation = tuple[str, str]


class CatalogView:
    """The view ``name`` over the directories under ``data``, with support for partition pruning."""

    def __init__(self, spark: SparkSession, name: str, data: str):
        self._spark = spark
        self._name = name
        self._data = data
        self._files = quote_qualified_name(f"{name}_files")
        self._layout: tuple[StructType, str] | None = None
        self._known: set[PartitionLocation] = set()

    def show(
        self, schema: StructType, partition_by: str, partitions: set[PartitionLocation]
    ) -> None:
        """Create or update the view to expose exactly the given partitions."""
        if self._layout != (schema, partition_by):
            self._declare(schema, partition_by)
        if new_partitions := partitions - self._known:
            self._spark.sql(
                f"ALTER TABLE {self._files} ADD IF NOT EXISTS {' '.join(map(self._spec, new_partitions))}"
            )
        self._known = partitions
        columns = [
            f"cast({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        ]
        partition_filter = _build_partition_filter(partitions, quoted(partition_by))
        create_view(
            self._spark,
            self._name,
            f"SELECT {', '.join(columns)} FROM {self._files} WHERE {partition_filter}",
        )

    def forget(self, partitions: Collection[PartitionLocation]) -> None:
        """Drop expired partitions from the catalog."""
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self._files} DROP IF EXISTS {', '.join(map(self._spec, partitions))}"
            )

    def _declare(self, schema: StructType, partition_by: str) -> None:
        data_fields = {
            name: data_type
            for name, data_type in get_field_types(schema).items()
            if name != partition_by
        }
        expected_schema = make_schema(
            **data_fields, **{WRITE_ID_COLUMN: STRING, partition_by: STRING}
        )
        files_table = f"{self._name}_files"
        if not self._spark.catalog.tableExists(self._files) or not self._matches(
            expected_schema
        ):
            HadoopPath(self._spark, self._data).make_folder()
            create_external_table(
                self._spark,
                files_table,
                self._data,
                expected_schema,
                [WRITE_ID_COLUMN, partition_by],
            )
        self._layout, self._known = (schema, partition_by), set()

    def _matches(self, expected_schema: StructType) -> bool:
        location = path_of_uri(
            get_table_details(self._spark, f"{self._name}_files")["Location"]
        )
        location_matches = (
            HadoopPath(self._spark, location).absolute()
            == HadoopPath(self._spark, self._data).absolute()
        )
        return (
            location_matches
            and self._spark.table(self._files).schema == expected_schema
        )

    def _spec(self, partition: PartitionLocation) -> str:
        write_id, value = partition
        sql_literal = "NULL" if value == NULL_PARTITION else quote_string_literal(value)
        return f"PARTITION ({WRITE_ID_COLUMN} = '{write_id}', {quoted(self._layout[1])} = {sql_literal})"


def _build_partition_filter(
    partitions: Collection[PartitionLocation], column: str
) -> str:
    partition_literals = ", ".join(
        quote_string_literal(f"{write_id}/{value}")
        for write_id, value in sorted(partitions)
    )
    return f"concat({WRITE_ID_COLUMN}, '/', coalesce({column}, '{NULL_PARTITION}')) IN ({partition_literals or 'NULL'})"
