"""Ordinary least squares using a tall-and-skinny QR (TSQR) decomposition."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.values import finite_or_null

# Per-partition R factors are merged into this many groups to bound the data collected to the driver.
QR_MERGE_GROUPS = 256


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. With no training rows, its parameters and RMSE are ``None`` and it predicts null."""

    training_rows: int
    intercept: float | None
    coefficients: dict[str, float | None]
    rmse: float | None

    def prediction(self) -> Column:
        """Return the prediction as a column expression, which is null if any feature is null or not finite."""
        terms = [
            finite_or_null(F.col(name)) * F.lit(weight)
            for name, weight in self.coefficients.items()
        ]
        return sum(terms, F.lit(self.intercept).cast("double"))


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Regress ``label`` on ``features`` with an intercept, using the rows where all of them are finite.

    In one pass, each task reduces its rows to a small R factor that preserves the residual norm of any model. Unlike
    the normal equations, this doesn't square the condition number, so an extreme outlier doesn't cause the other rows
    to be lost to rounding. If the fit is not unique, one exact solution is returned.
    """
    values = [
        F.lit(1.0),
        *(finite_or_null(F.col(name)).cast("double") for name in (*features, label)),
    ]
    design_df = df.select(
        *[value.alias(f"x{i}") for i, value in enumerate(values)]
    ).dropna()
    r_factors_df = _compute_partition_r_factors(
        design_df.withColumn("rows", F.lit(1.0))
    )
    r_factors = np.array(
        _compute_partition_r_factors(
            r_factors_df.repartition(F.spark_partition_id() % QR_MERGE_GROUPS)
        ).collect()
    )
    if not len(r_factors):
        return LinearModel(0, None, dict.fromkeys(features), None)

    inputs = r_factors[:, :-2]
    labels = r_factors[:, -2]
    row_count = int(r_factors[:, -1].sum())
    # Scale each feature so it is treated as collinear only if it is linearly dependent up to rounding error.
    scales = np.abs(inputs).max(axis=0)
    scales[scales == 0] = 1
    solution = np.linalg.lstsq(inputs / scales, labels, rcond=None)[0] / scales
    rmse = math.hypot(*(inputs @ solution - labels)) / math.sqrt(row_count)
    intercept, *weights = solution.tolist()
    return LinearModel(row_count, intercept, dict(zip(features, weights)), rmse)


def _compute_partition_r_factors(matrix_df: DataFrame) -> DataFrame:
    """Reduce each partition to the R factor of its QR decomposition. The last column, a row count, is only summed."""

    def compute_r_factor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, len(column_names) - 1))
        row_count = 0.0
        for batch in batches:
            *columns, counts = (column.to_numpy() for column in batch.columns)
            r_factor = np.linalg.qr(
                np.vstack([r_factor, np.column_stack(columns)]), mode="r"
            )
            row_count += counts.sum()
        if len(r_factor):
            yield pa.record_batch(
                [*r_factor.T, row_count * (np.arange(len(r_factor)) == 0)], column_names
            )

    column_names = matrix_df.columns
    return matrix_df.mapInArrow(compute_r_factor, matrix_df.schema)
