"""Forecast the next day's mean temperature from a station's recent history.

Temperature reverts to its recent mean, so the model predicts the day-over-day change from the
deviations of trailing means from the previous day's value (the ``pull_*`` columns). Each deviation
is split into a clipped part and an excess, which lets a single linear model decay real anomalies
slowly and correct a faulty spike immediately.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    least,
    lit,
    signum,
    unix_date,
    when,
    zeroifnull,
)

from isotherm.functions.numbers import from_tenths
from isotherm.functions.windows import sliding_mean
from isotherm.models.common import (
    TrainingResult,
    before_year,
    fit,
    build_ridge_regression,
    evaluate_metrics,
    predict,
    root_mean_square,
)
from isotherm.operators.readings import station_days
from isotherm.workspace import materialize

# Each lookback window starts this many days before the forecast date and ends two days before it.
LOOKBACK_DAYS = (2, 7, 21)
ORDINARY_PULL_DEGREES = 6.0

FEATURES = [
    f"{part}_{days}" for days in LOOKBACK_DAYS for part in ("ordinary", "excess")
]


def build_day_pairs(observations: DataFrame) -> DataFrame:
    """Return station-days that have a previous-day value, with deviations from past days only."""
    window = Window.partitionBy("station_id").orderBy("day")
    previous = when(lag("day").over(window) == col("day") - 1, lag("tmp").over(window))
    trailing_means = {
        days: sliding_mean("tenths", window, -days, -2) for days in LOOKBACK_DAYS
    }
    deviations = [
        zeroifnull(from_tenths(mean) - previous).alias(f"pull_{days}")
        for days, mean in trailing_means.items()
    ]
    return (
        station_days(observations)
        .withColumns({"day": unix_date("obs_date"), "tmp": from_tenths("tenths")})
        .select(
            "station_id", "obs_date", "tmp", previous.alias("previous_tmp"), *deviations
        )
        .filter("previous_tmp IS NOT NULL")
    )


def _with_features(day_pairs: DataFrame) -> DataFrame:
    features = {}
    for days in LOOKBACK_DAYS:
        deviation = col(f"pull_{days}")
        clipped = signum(deviation) * least(
            F.abs(deviation), lit(ORDINARY_PULL_DEGREES)
        )
        features |= {f"ordinary_{days}": clipped, f"excess_{days}": deviation - clipped}
    return day_pairs.withColumns(features)


def forecast(model: PipelineModel | None, day_pairs: DataFrame) -> DataFrame:
    """Add ``forecast_tmp``, falling back to the previous day's value if there is no model."""
    forecast_tmp = col("previous_tmp") + col("prediction")
    return predict(model, _with_features(day_pairs), default=0.0).select(
        "station_id",
        "obs_date",
        "tmp",
        "previous_tmp",
        forecast_tmp.alias("forecast_tmp"),
    )


def learn(observations: DataFrame, test_year: int) -> TrainingResult:
    """Train on years before ``test_year``, then forecast and evaluate on held-out years."""
    day_pairs = materialize(build_day_pairs(observations))
    change = col("tmp") - col("previous_tmp")
    train_df = _with_features(day_pairs.filter(before_year(test_year))).withColumn(
        "label", change
    )
    model = fit(build_ridge_regression(), train_df, FEATURES)
    forecasts = forecast(model, day_pairs.filter(~before_year(test_year)))
    metrics = evaluate_metrics(
        forecasts,
        model_rmse=root_mean_square(col("tmp") - col("forecast_tmp")),
        yesterday_rmse=root_mean_square(change),
    )
    return TrainingResult(model, forecasts, metrics)
