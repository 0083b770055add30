"""Helpers to fit, apply and evaluate models on named feature columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, make_date, sqrt

# Just enough to keep the normal equations solvable when features are constant or collinear.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model (``None`` without training data), its predictions and held-out metrics."""

    model: PipelineModel | None
    predictions: DataFrame
    scores: Mapping[str, float | None]


def build_ridge_regression() -> LinearRegression:
    """Build a ridge regression estimator that is solved in a single pass over the data."""
    return LinearRegression(solver="normal", regParam=RIDGE_PENALTY)


def fit(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> PipelineModel | None:
    """Fit a pipeline to predict ``label`` from ``features``. Return ``None`` for empty input."""
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(train_df)


def predict(model: PipelineModel | None, df: DataFrame, default: float) -> DataFrame:
    """Add a ``prediction`` column, falling back to ``default`` if there is no model."""
    if model is None:
        return df.withColumn("prediction", lit(default))
    return model.transform(df).drop("features")


def before_year(year: int) -> Column:
    """Return the training split predicate: ``obs_date`` is before the start of ``year``."""
    return col("obs_date") < make_date(lit(year), lit(1), lit(1))


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def evaluate_metrics(test_df: DataFrame, **metrics: Column) -> dict[str, float | None]:
    """Compute the aggregate ``metrics`` and the row count of the held-out data."""
    columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        test_df.agg(count("*").cast("double").alias("held_out_rows"), *columns)
        .first()
        .asDict()
    )
