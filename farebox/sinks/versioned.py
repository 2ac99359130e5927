"""A partitioned Parquet table with atomic commits and time travel.

Plain Parquet has no transactions: an overwrite exposes partial results and destroys the previous data. Here each
change writes a new data folder, then commits a small manifest that lists the active partition folders::

    data/write=<random>/<column>=<value>/*.parquet
    versions/<number>.json

Readers rely only on the manifest, and unaffected partitions keep their folders. A table supports one writer
at a time; a concurrent writer fails when its version number has already been committed.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import VersionNotFoundError, PartitionMismatchError
from farebox.operators.checks import require_schema
from farebox.operators.merge import join_on_keys
from farebox.operators.partitioning import rebalance
from farebox.schemas import STRING, make_schema, get_field_types
from farebox.session import persisted
from farebox.sinks.named_versions import (
    NULL_PARTITION,
    WRITE_ID_COLUMN,
    CatalogView,
    PartitionLocation,
)
from farebox.sources.literals import create_literal_df
from farebox.storage import ScratchFolder, HadoopPath

# Maps each partition value, as a string, to its folders under ``data``.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` is writer-defined metadata, carried forward until overwritten."""

    schema: StructType
    partition_by: str
    folders: PartitionFolders = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    number: int = -1
    operation: str = ""
    committed_at: str = ""

    @property
    def partitions(self) -> list[str]:
        """The sorted non-null partition values, as strings."""
        return sorted(self.folders.keys() - {NULL_PARTITION})


class VersionedTable:
    """A versioned table stored under ``root``. Create it with ``overwrite`` or ``reset``.

    Except in ``merge``, input is written without repartitioning; prepare it with ``operators.partitioning``.
    If ``name`` is given, every commit is also published to the catalog under that name.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._data = f"{self.root}/data"
        self._name = CatalogView(spark, name, self._data) if name else None
        self._newest: Version | None = None
        self._own_versions: list[Version] = []
        self._own_writes: dict[str, ScratchFolder] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version_file(0).exists()

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if number is not None:
            if not self._version_file(number).exists():
                raise VersionNotFoundError(f"{self.root} has no version {number}")
            if not self._is_kept(number):
                raise VersionNotFoundError(
                    f"version {number} of {self.root} has expired"
                )
            manifest = json.loads(self._version_file(number).read_text())
            return Version(
                **manifest | {"schema": StructType.fromJson(manifest["schema"])}
            )
        if self._newest is None or self._version_file(self._newest.number + 1).exists():
            self._newest = self.version(self._newest_number())
        return self._newest

    def version_at(self, timestamp: datetime) -> Version:
        """Return the version that was current at ``timestamp``, which must be timezone-aware."""
        numbers = range(self.version().number + 1)
        retained = sorted(takewhile(self._is_kept, reversed(numbers)))
        index = bisect_right(
            retained,
            timestamp,
            key=lambda n: datetime.fromisoformat(self.version(n).committed_at),
        )
        if not index:
            raise VersionNotFoundError(
                f"{self.root} did not exist at {timestamp}, or versions since then have expired"
            )
        return self.version(retained[index - 1])

    def history(self, count: int) -> list[Version]:
        """Return the latest ``count`` versions, oldest first, excluding expired ones."""
        latest = self.version().number
        numbers = range(max(latest - count + 1, 0), latest + 1)
        return [self.version(number) for number in numbers if self._is_kept(number)]

    def read(
        self,
        as_of: int | datetime | None = None,
        partitions: Iterable[Any] | None = None,
    ) -> DataFrame:
        """Read a snapshot as of a version number or timestamp; later commits don't affect the returned DataFrame.

        Passing ``partitions`` prunes all others before file listing.
        """
        version = (
            self.version_at(as_of)
            if isinstance(as_of, datetime)
            else self.version(as_of)
        )
        folders = (
            version.folders
            if partitions is None
            else _select_partitions(version.folders, _to_partition_keys(partitions))
        )
        return self._load(folders, version.schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values_df = df.select(
            F.col(self.version().partition_by).cast("string")
        ).distinct()
        return _to_partition_keys(value for (value,) in values_df.collect())

    def partitions_where(self, condition: Column) -> list[str]:
        """Return the non-null partitions matching a predicate on the partition column, without reading data files."""
        version = self.version()
        partition_field = version.schema[version.partition_by]
        partitions_df = create_literal_df(
            self.spark, zip(version.partitions), make_schema(_name=STRING)
        )
        matched_df = partitions_df.withColumn(
            partition_field.name, F.col("_name").cast(partition_field.dataType)
        ).filter(condition)
        return [name for (name,) in matched_df.select("_name").collect()]

    def reset(
        self,
        schema: StructType,
        partition_by: str,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit an empty table, discarding any previous ``notes``."""
        return self._commit(self._blank(schema, partition_by), "reset", {}, notes)

    def overwrite(self, df: DataFrame, partition_by: str) -> Version:
        """Create the table, or replace its rows, schema and partitioning."""
        base = self._blank(df.schema, partition_by)
        return self._commit(base, "overwrite", self._write(df, base))

    def append(
        self,
        df: DataFrame,
        evolve: bool = False,
        replacing: Iterable[Any] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Append rows, dropping the existing rows of the ``replacing`` partitions in the same commit.

        Columns must match the table's unless ``evolve`` enables schema evolution, in which case columns missing
        from either side read as null.
        """
        df, base = self._evolved(df) if evolve else (df, self.version())
        folders = _merge_partition_folders(
            _exclude_partitions(base.folders, _to_partition_keys(replacing)),
            self._write(df, base),
        )
        return self._commit(base, "append", folders, notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Any] | None = None
    ) -> Version:
        """Overwrite the given partitions with ``df``, defaulting to the partitions present in ``df``.

        A listed partition with no input rows is emptied. Rows outside the list raise ``PartitionMismatchError``.
        """
        base = self.version()
        written = self._write(df, base)
        replaced = (
            written.keys() if partitions is None else _to_partition_keys(partitions)
        )
        if unexpected := sorted(written.keys() - replaced):
            raise PartitionMismatchError(
                f"rows with {base.partition_by} {', '.join(unexpected)} are outside the write"
            )
        return self._commit(
            base, "replace", _exclude_partitions(base.folders, replaced) | written
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        conflicts: Callable[[DataFrame], Iterable[Any]] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Replace the affected partitions with ``combine(existing_df, df)`` in a single write.

        Intended for aggregates, since the input is cached. ``conflicts(df)`` returns the affected partitions,
        which default to those present in ``df``.
        """
        base = self.version()
        with persisted(require_schema(df, base.schema)) as incoming_df:
            affected = (
                _to_partition_keys((conflicts or self.partitions_of)(incoming_df))
                if base.folders
                else set()
            )
            existing = _select_partitions(base.folders, affected)
            combined_df = (
                combine(self._load(existing, base.schema), incoming_df)
                if existing
                else incoming_df
            )
            written = self._write(rebalance(combined_df, [base.partition_by]), base)
        return self._commit(
            base,
            "merge",
            _merge_partition_folders(
                _exclude_partitions(base.folders, affected), written
            ),
            notes,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        evolve: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Insert rows, replacing existing rows with the same keys (null-safe). A key must determine its partition.

        Only partitions with a matching key are rewritten, using an anti join that avoids shuffling existing rows
        as long as the set of incoming keys is small. All other partitions are appended to.
        """
        df, base = self._evolved(df) if evolve else (df, self.version())
        added = self._write(df, base)
        incoming_df = self._load(added, base.schema)
        folders = base.folders
        if overlapping := _select_partitions(folders, added):
            matched = self.partitions_of(
                join_on_keys(
                    self._load(overlapping, base.schema), incoming_df, keys, "left_semi"
                )
            )
            unmatched_df = join_on_keys(
                self._load(_select_partitions(overlapping, matched), base.schema),
                incoming_df,
                keys,
                "left_anti",
            )
            folders = _exclude_partitions(folders, matched) | (
                self._write(unmatched_df, base) if matched else {}
            )
        return self._commit(
            base, "merge", _merge_partition_folders(folders, added), notes
        )

    def compact(self) -> Version:
        """Compact each partition that appends have fragmented across several folders into a single folder."""
        base = self.version()
        fragmented = {
            key: paths for key, paths in base.folders.items() if len(paths) > 1
        }
        rewritten = self._write(
            rebalance(self._load(fragmented, base.schema), [base.partition_by]), base
        )
        return self._commit(
            base, "compact", _exclude_partitions(base.folders, fragmented) | rewritten
        )

    def delete(self, condition: Column) -> Version:
        """Delete the rows for which the condition is true."""
        return self._rewrite(
            "delete", condition, lambda df: df.filter(~condition.eqNullSafe(True))
        )

    def update(self, condition: Column, values: Mapping[str, Column]) -> Version:
        """Update columns in the rows for which the condition is true."""
        assignments = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        return self._rewrite(
            "update", condition, lambda df: df.withColumns(assignments)
        )

    def show_newest(self) -> None:
        """Refresh the catalog view. Every commit does this, but a crash right after a commit leaves it stale."""
        if self._name:
            version = self.version()
            self._name.show(
                version.schema,
                version.partition_by,
                set(_get_partition_locations(version.folders).values()),
            )

    def expire(self, keep_versions: int) -> None:
        """Expire all but the latest ``keep_versions`` commits by this instance and delete files only they reference.

        Only files written by this instance are deleted; ``unused_folders`` lists those left by earlier runs.
        """
        num_retained = max(keep_versions, 1)
        expired, self._own_versions = (
            self._own_versions[:-num_retained],
            self._own_versions[-num_retained:],
        )
        for version in expired:
            self._version_file(version.number).truncate()
        referenced = {
            folder
            for version in self._own_versions
            for folder in _flatten_folders(version.folders)
        }
        unreferenced = {
            folder: location
            for version in expired
            for folder, location in _get_partition_locations(version.folders).items()
            if folder not in referenced
            and _get_write_folder(folder) in self._own_writes
        }
        if self._name:
            self._name.forget(unreferenced.values())
        for write_folder, name in (folder.split("/") for folder in unreferenced):
            self._own_writes[write_folder].remove(name)
        for write_folder in set(map(_get_write_folder, unreferenced)) - set(
            map(_get_write_folder, referenced)
        ):
            self._own_writes.pop(write_folder).remove()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the folders not referenced by the latest ``keep_versions`` versions, for manual cleanup.

        The result includes folders of uncommitted writes, so call this only while no writer is running.
        """
        referenced = {
            folder
            for version in self.history(max(keep_versions, 1))
            for folder in _flatten_folders(version.folders)
        }
        referenced_writes = set(map(_get_write_folder, referenced))
        unused = set(HadoopPath(self.spark, self._data).names()) - referenced_writes
        for write_folder in referenced_writes:
            unused |= {
                f"{write_folder}/{name}"
                for name in HadoopPath(
                    self.spark, f"{self._data}/{write_folder}"
                ).names()
            } - referenced
        return [f"{self._data}/{folder}" for folder in sorted(unused)]

    def _rewrite(
        self,
        operation: str,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Rewrite the partitions that have a matching row, file by file and without a shuffle."""
        base = self.version()
        affected = self.partitions_of(self.read(base.number).filter(condition))
        rewritten = self._write(
            transform(
                self._load(_select_partitions(base.folders, affected), base.schema)
            ),
            base,
        )
        return self._commit(
            base,
            operation,
            _merge_partition_folders(
                _exclude_partitions(base.folders, affected), rewritten
            ),
        )

    def _blank(self, schema: StructType, partition_by: str) -> Version:
        return Version(
            make_schema(**get_field_types(schema)),
            partition_by,
            number=self.version().number if self.exists() else -1,
        )

    def _evolved(self, df: DataFrame) -> tuple[DataFrame, Version]:
        """Return ``df`` and the latest version, both extended to the union of their columns."""
        base = self.version()
        table_types = get_field_types(base.schema)
        input_types = get_field_types(df.schema)
        new_fields = {
            name: dtype
            for name, dtype in input_types.items()
            if name not in table_types
        }
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in table_types.items()
            if name not in input_types
        }
        return df.withColumns(missing_columns), replace(
            base, schema=make_schema(**table_types, **new_fields)
        )

    def _write(self, df: DataFrame, base: Version) -> PartitionFolders:
        writer = require_schema(df, base.schema).write
        folder = ScratchFolder(self.spark, self._data, f"{WRITE_ID_COLUMN}=")
        self._own_writes[folder.name] = folder
        writer.parquet(str(folder), "append", base.partition_by)
        return {
            value: [f"{folder.name}/{name}"]
            for value, name in folder.partition_folders().items()
        }

    def _load(self, folders: PartitionFolders, schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            make_schema(**get_field_types(schema) | {WRITE_ID_COLUMN: STRING})
        ).option("basePath", self._data)
        return reader.parquet(
            *[f"{self._data}/{folder}" for folder in _flatten_folders(folders)]
        ).select(*schema.names)

    def _commit(
        self,
        base: Version,
        operation: str,
        folders: PartitionFolders,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        version = replace(
            base,
            folders=folders,
            notes={**base.notes, **(notes or {})},
            number=base.number + 1,
            operation=operation,
            committed_at=datetime.now(timezone.utc).isoformat(),
        )
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._version_file(version.number).create_text(json.dumps(manifest))
        self._newest = version
        self._own_versions.append(version)
        self.show_newest()
        return version

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search; streaming tables have too many versions to list."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return max(
            bisect_right(
                range(upper_bound),
                False,
                key=lambda n: not self._version_file(n).exists(),
            )
            - 1,
            0,
        )

    def _is_kept(self, number: int) -> bool:
        """Return whether a version is retained. Expired ones leave an empty manifest to keep numbering contiguous."""
        return self._version_file(number).size() > 0

    def _version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/versions/{number:012d}.json")


def _to_partition_keys(values: Iterable[Any]) -> set[str]:
    return {NULL_PARTITION if value in (None, "") else str(value) for value in values}


def _select_partitions(
    folders: PartitionFolders, keys: Collection[str]
) -> PartitionFolders:
    return {key: paths for key, paths in folders.items() if key in keys}


def _exclude_partitions(
    folders: PartitionFolders, keys: Collection[str]
) -> PartitionFolders:
    return {key: paths for key, paths in folders.items() if key not in keys}


def _merge_partition_folders(
    left: PartitionFolders, right: PartitionFolders
) -> PartitionFolders:
    return {key: left.get(key, []) + right.get(key, []) for key in left | right}


def _flatten_folders(folders: PartitionFolders) -> list[str]:
    return [folder for paths in folders.values() for folder in paths]


def _get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _get_partition_locations(folders: PartitionFolders) -> dict[str, PartitionLocation]:
    return {
        path: (_get_write_folder(path).partition("=")[2], key)
        for key, paths in folders.items()
        for path in paths
    }
