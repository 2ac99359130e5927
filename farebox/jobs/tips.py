"""Linear regression model for tips, stored as a single-row table so it can also be read and applied in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.names import quote_qualified_name
from farebox.operators.regression import LinearModel, fit_linear
from farebox.schemas import BIGINT, DOUBLE, make_schema
from farebox.sinks.catalog import save_table
from farebox.sources.literals import create_literal_df

FEATURES = ("passenger_count", "trip_distance", "fare_amount")
LABEL = "tip_amount"
COEFFICIENT_PREFIX = "coef_"


def train_tip_model(trips: DataFrame, table: str) -> DataFrame:
    """Fit the model, overwrite ``table`` with it and return the saved row."""
    model = fit_linear(trips, FEATURES, LABEL)
    weights = {
        COEFFICIENT_PREFIX + name: weight for name, weight in model.coefficients.items()
    }
    schema = make_schema(
        training_rows=BIGINT, **dict.fromkeys(["intercept", *weights, "rmse"], DOUBLE)
    )
    row = (model.training_rows, model.intercept, *weights.values(), model.rmse)
    return save_table(create_literal_df(trips.sparkSession, [row], schema), table)


def load_model(spark: SparkSession, table: str) -> LinearModel:
    """Load the model that ``train_tip_model`` saved to ``table``."""
    row = spark.table(quote_qualified_name(table)).first().asDict()
    weights = {
        name.removeprefix(COEFFICIENT_PREFIX): value
        for name, value in row.items()
        if name.startswith(COEFFICIENT_PREFIX)
    }
    return LinearModel(row["training_rows"], row["intercept"], weights, row["rmse"])


def predict_tips(trips: DataFrame, table: str) -> DataFrame:
    """Add a ``predicted_tip_amount`` column using the saved model."""
    return trips.withColumn(
        f"predicted_{LABEL}", load_model(trips.sparkSession, table).prediction()
    )
