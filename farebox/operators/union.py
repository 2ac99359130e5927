"""DataFrame unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, regardless of column order."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # Build a balanced tree to avoid quadratic plan analysis time on long unions.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(union_by_name(dfs[middle:]))


def union_with_source_tag(
    dfs: Mapping[str | int, DataFrame], source_col: str
) -> DataFrame:
    """Union like ``union_by_name``, prepending a ``source_col`` column with each DataFrame's name."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``, matching columns case-insensitively. Missing columns are null and extra ones are dropped."""
    columns = {name.lower(): df[name] for name in df.columns}
    exprs = [
        columns.get(field.name.lower(), F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(*exprs)


def common_columns(first_df: DataFrame, *other_dfs: DataFrame) -> list[str]:
    """Return the columns of ``first_df`` that are present in all ``other_dfs``, ignoring case."""
    column_sets = [{name.lower() for name in df.columns} for df in other_dfs]
    return [
        name
        for name in first_df.columns
        if all(name.lower() in names for names in column_sets)
    ]


def union_on_common_columns(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames on their common columns, appending a ``source_col`` column with each DataFrame's name."""
    shared_cols = common_columns(*dfs.values())
    return union_by_name(
        df.select(*shared_cols, F.lit(name).alias(source_col))
        for name, df in dfs.items()
    )
