"""Tests for the tip model against NumPy and holdout data, and for approximate distinct counts against exact counts."""

from __future__ import annotations

from math import inf, nan
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from farebox.functions.values import approx_distinct
from farebox.jobs import tips
from farebox.operators.regression import fit_linear
from farebox.plans import reports
from tests.comparing import assert_rows_equal, run_sql
from tests.made_up import create_df, write_tables, yellow_trip

FEATURES = list(tips.FEATURES)


def fit_least_squares(data_dir: str) -> tuple[int, np.ndarray, float]:
    values = pd.read_parquet(f"{data_dir}/yellow_tripdata.parquet")[
        [*FEATURES, tips.LABEL]
    ].to_numpy(float)
    values = values[np.isfinite(values).all(axis=1)]
    design_matrix = np.column_stack([np.ones(len(values)), values[:, :-1]])
    weights = np.linalg.lstsq(design_matrix, values[:, -1], rcond=1e-15)[0]
    return (
        len(values),
        weights,
        np.sqrt(np.mean((design_matrix @ weights - values[:, -1]) ** 2)),
    )


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def trips_dir(request, sample_dir, tmp_path_factory) -> str:
    """Provide the sample data, or synthetic trips with duplicates, refunds, outliers, nulls and non-finite values."""
    if request.param == "sample":
        return sample_dir
    rng = Random(5)
    amounts = [None, nan, inf, 0.0, -12.5, 1.5, 2.25, 7.0, 30.0, 900.0]
    trips = [
        yellow_trip(
            passenger_count=rng.choice([None, 0, 1, 1, 2, 6]),
            **{
                name: rng.choice(amounts)
                for name in ("trip_distance", "fare_amount", tips.LABEL)
            },
        )
        for _ in range(150)
    ]
    tables = {
        "yellow_tripdata": trips[:100] + trips[:30],
        "yellow_updates": trips[100:] * 2,
    }
    return write_tables(tmp_path_factory.mktemp("tipped"), tables)


def test_trained_model_matches_numpy_least_squares(spark, trips_dir):
    count, weights, rmse = fit_least_squares(trips_dir)
    assert list(reports.tip_model_train(spark, trips_dir).first()) == pytest.approx(
        [count, *weights, rmse], rel=1e-8
    )


def test_trained_model_matches_least_squares_with_extreme_outlier(
    spark, sample_dir, tmp_path
):
    trips = parquet.read_table(f"{sample_dir}/yellow_tripdata.parquet").to_pylist()
    outlier = yellow_trip(
        passenger_count=1, trip_distance=1e9, fare_amount=1e9, tip_amount=1.0
    )
    data_dir = write_tables(tmp_path, {"yellow_tripdata": [*trips, outlier]})
    count, weights, rmse = fit_least_squares(data_dir)
    assert list(reports.tip_model_train(spark, data_dir).first()) == pytest.approx(
        [count, *weights, rmse], rel=1e-6
    )


def test_predictions_match_model_or_are_null_for_invalid_features(spark, trips_dir):
    intercept, *weights = fit_least_squares(trips_dir)[1].tolist()

    def predict(features) -> float | None:
        is_valid = None not in features and np.isfinite(features).all()
        return intercept + float(np.dot(weights, features)) if is_valid else None

    trips = run_sql(
        f"SELECT vendorid, tpep_pickup_datetime, {', '.join(FEATURES)} FROM yellow_updates",
        trips_dir,
    )
    expected = [(*trip, predict(trip[2:])) for trip in trips.fetchall()]
    assert_rows_equal(reports.tip_model_predict(spark, trips_dir), expected)


def test_saved_model_holdout_rmse_matches_noise_level(spark, schema):
    rng = np.random.default_rng(4)
    features = rng.uniform([1, 0, 3], [6, 20, 90], (3000, 3))
    labels = 0.5 + features @ [-0.1, 0.05, 0.15] + rng.normal(0, 0.2, 3000)
    rows = np.column_stack([features, labels]).tolist()
    ddl = ", ".join(f"{name} double" for name in [*FEATURES, tips.LABEL])
    invalid_rows = [
        (None, 1.0, 1.0, 900.0),
        (1.0, nan, 1.0, 900.0),
        (1.0, 1.0, 1.0, inf),
    ]
    tips.train_tip_model(create_df(spark, ddl, rows[:5]), f"{schema}.model")
    model_df = tips.train_tip_model(
        create_df(spark, ddl, rows[:2000] + invalid_rows), f"{schema}.model"
    )
    assert model_df.first().training_rows == 2000
    scored_df = tips.predict_tips(
        create_df(spark, ddl, rows[2000:] + invalid_rows[:2]), f"{schema}.model"
    )
    error = F.col("predicted_tip_amount") - F.col(tips.LABEL)
    assert tuple(scored_df.agg(F.count(error), F.sqrt(F.avg(error**2))).first()) == (
        1000,
        pytest.approx(0.2, rel=0.1),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0, 5.0)],
        [(0.1, x, 3.0 * x + 1) for x in (1.0, 2.0, 4.0, 9.0)],
        [(x, 0.3 * x, x - 2) for x in (1.0, 2.0, 4.0, 9.0)],
        [(x * 1e-6, x * x * 1e6, x + x * x) for x in (1.0, 2.0, 4.0, 9.0)],
    ],
    ids=["one row", "constant feature", "dependent features", "very different scales"],
)
def test_fit_linear_finds_exact_fit_when_one_exists(spark, rows):
    trips = create_df(spark, "a double, b double, label double", rows)
    model = fit_linear(trips, ["a", "b"], "label")
    assert_rows_equal(trips.select("a", "b", model.prediction()), rows)
    assert model.rmse == pytest.approx(0, abs=1e-5)


def test_model_is_null_without_training_rows(spark, empty_dir):
    assert_rows_equal(
        reports.tip_model_train(spark, empty_dir), [(0, None, None, None, None, None)]
    )
    unlabeled_df = create_df(spark, "a double, label double", [(1.0, None)])
    assert_rows_equal(
        unlabeled_df.select(fit_linear(unlabeled_df, ["a"], "label").prediction()),
        [(None,)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts_sql = """
        SELECT file_month, count(*), count(DISTINCT pulocationid), count(DISTINCT pulocationid || '>' || dolocationid)
        FROM yellow_tripdata GROUP BY 1 ORDER BY 1
    """
    expected = [
        (
            month,
            row_count,
            *[pytest.approx(count, rel=0.02) for count in distinct_counts],
        )
        for month, row_count, *distinct_counts in run_sql(
            exact_counts_sql, data_dir
        ).fetchall()
    ]
    assert (
        sorted(map(tuple, reports.approx_distinct_counts(spark, data_dir).collect()))
        == expected
    )


def test_approx_distinct_handles_high_cardinality_and_nulls(spark):
    routes = spark.range(250_000).selectExpr(
        "id div 500 AS a", "id % 500 AS b", "cast(NULL AS bigint) AS unknown"
    )
    estimates = routes.agg(
        approx_distinct("a", "b"), approx_distinct("a", "unknown")
    ).first()
    assert tuple(estimates) == (pytest.approx(250_000, rel=0.03), 0)
