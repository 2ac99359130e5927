"""Run Arrow functions in Spark tasks with bounded memory, and materialize results so they survive executor loss."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.arrays import (
    TextBuffer,
    iter_chunk_bounds,
    lengths_to_offsets,
    mark_run_starts,
)
from farebox.llm.mapped import MemoryMappedValue, Value
from farebox.session import configured
from farebox.storage import ScratchFolder, HadoopPath
from farebox.workspace import Workspace, get_shared_folder

SLICE_BYTES = 1 << 20
# A step's shuffle files are no longer needed once its result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default, AQE skips skew join optimization if it would add a shuffle after the join.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it doesn't have to be installed on them."""
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    workspace = Workspace(spark, "code")
    zip_path = HadoopPath(spark, workspace.path(f"{workspace.name}.zip"))
    zip_path.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute())
    _contexts_with_package.add(spark.sparkContext)


class ScratchStorage:
    """Materializes intermediate tables in shared storage to truncate lineage and survive executor loss.

    Tables are deleted when the application ends or, if used as a context manager, when the ``with`` block exits.

    Aggregates are also materialized before being joined back to their rows. Spark splits a skewed partition only if
    the join is the sole consumer of both shuffles, not if it shares a stage with the aggregation.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(spark, get_shared_folder(spark), "farebox_corpus_")
        self._folder.remove_at_exit()
        self._tables = 0

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with configured(df.sparkSession, SHUFFLE_CLEANUP_CONF | SKEW_JOIN_CONF):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def share(self, value: Value) -> MemoryMappedValue[Value]:
        """Share a value with tasks through memory mapping, for arrays that are too large to broadcast."""
        scheme, _, path = self._folder.absolute().partition(":")
        return MemoryMappedValue(self._spark, value, path if scheme == "file" else None)


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` in shared storage and read it back. The files last until the application ends."""
    return ScratchStorage(df.sparkSession).store(df)


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def as_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [as_array(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the output columns in schema order."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (as_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def nest_columns(df: DataFrame, exclude_cols: Iterable[str] = ()) -> DataFrame:
    """Nest all columns except ``exclude_cols`` in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.drop(*exclude_cols).select(F.struct("*").alias("row"))


def slice_batches(
    batches: Batches, *field_path: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield slices with about ``size`` bytes of the string or binary column at ``field_path``, and at least one row."""
    for batch in batches:
        column = pc.struct_field(batch.to_struct_array(), list(field_path)).cast(
            pa.large_binary()
        )
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in iter_chunk_bounds(lengths_to_offsets(sizes + 1), size):
            yield batch.slice(start, end - start), TextBuffer.of(
                column.slice(start, end - start)
            )


def add_computed_columns(
    df: DataFrame,
    func: Callable[[TextBuffer], Columns],
    added_schema: str,
    input_col: str = "text",
) -> DataFrame:
    """Add columns computed from a string or binary column without a shuffle, replacing any with the same names."""
    fields = StructType.fromDDL(added_schema)
    nested_df = nest_columns(df, fields.names)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches, "row", input_col):
            yield [batch["row"], *func(texts)]

    return map_batches(
        nested_df, process_partition, StructType([*nested_df.schema, *fields])
    ).select("row.*", *fields.names)


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to tables of complete groups, sorted by key.

    ``tasks`` optionally sets the number of partitions. Unlike one call per group, this stays fast with millions of
    tiny groups. The caller must bound each group's size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            last_group_start = int(
                np.flatnonzero(mark_run_starts(batch[key_col].to_numpy()))[-1]
            )
            if last_group_start or (
                buffered and buffered[0][key_col][0] != batch[key_col][0]
            ):
                yield from func(
                    pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield from func(pa.Table.from_batches(buffered))

    partitioned_df = (
        df.repartition(tasks, key_col) if tasks else df.repartition(key_col)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(key_col), process_partition, schema
    )
