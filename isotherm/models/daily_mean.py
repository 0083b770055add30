"""Estimate the daily mean temperature from the daily maximum and minimum.

The midpoint of the two is biased, because temperature stays near one extreme for longer than the
other. The model learns that bias from the daily range, the midpoint and the season.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, expr, greatest, least, sin

from isotherm.functions.dates import season_angle
from isotherm.functions.numbers import from_tenths
from isotherm.models.common import (
    TrainingResult,
    before_year,
    fit,
    build_ridge_regression,
    evaluate_metrics,
    predict,
)
from isotherm.operators.readings import pivot_daily_elements
from isotherm.schemas import TEMPERATURE_ELEMENTS
from isotherm.workspace import materialize

FEATURES = ["day_range", "midpoint", "season_cos", "season_sin"]


def get_days_with_extremes(observations: DataFrame) -> DataFrame:
    """Return the station-days where ``tmax >= tmin``, with temperatures in degrees."""
    return (
        pivot_daily_elements(observations, TEMPERATURE_ELEMENTS)
        .filter("tmax >= tmin")
        .withColumns({name: from_tenths(name) for name in ("tmax", "tmin", "tavg")})
    )


def _with_features(daily_df: DataFrame) -> DataFrame:
    tmax = col("tmax")
    tmin = col("tmin")
    angle = season_angle("obs_date")
    feature_exprs = [tmax - tmin, (tmax + tmin) / 2, cos(angle), sin(angle)]
    return daily_df.withColumns(dict(zip(FEATURES, feature_exprs)))


def estimate(model: PipelineModel | None, daily_df: DataFrame) -> DataFrame:
    """Add ``estimated_tavg``, clipped to [tmin, tmax]. Use the midpoint if there is no model."""
    corrected = col("midpoint") + col("prediction")
    clipped = least(greatest(corrected, "tmin"), "tmax")
    return predict(model, _with_features(daily_df), default=0.0).select(
        "station_id",
        "obs_date",
        "tmax",
        "tmin",
        "tavg",
        clipped.alias("estimated_tavg"),
    )


def learn(observations: DataFrame, test_year: int) -> TrainingResult:
    """Train on years before ``test_year``, estimate every day and evaluate on held-out years."""
    daily_df = materialize(get_days_with_extremes(observations))
    # A mean outside the day's extremes is a faulty reading, so exclude it from training.
    valid_df = daily_df.filter(before_year(test_year)).filter(
        "tavg BETWEEN tmin AND tmax"
    )
    train_df = _with_features(valid_df).withColumn("label", expr("tavg - midpoint"))
    model = fit(build_ridge_regression(), train_df, FEATURES)
    estimates = estimate(model, daily_df)
    metrics = evaluate_metrics(
        estimates.filter(~before_year(test_year)).filter("tavg IS NOT NULL"),
        model_mae=expr("avg(abs(estimated_tavg - tavg))"),
        midpoint_mae=expr("avg(abs((tmax + tmin) / 2 - tavg))"),
    )
    return TrainingResult(model, estimates, metrics)
