"""Estimate monthly temperature from coordinates, elevation and season where there is no station."""

import math
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    isnull,
    lit,
    month,
    pmod,
    radians,
    signum,
    sin,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from isotherm.concurrency import map_concurrently
from isotherm.models.common import (
    TrainingResult,
    fit,
    build_ridge_regression,
    evaluate_metrics,
    predict,
    root_mean_square,
)
from isotherm.operators.readings import monthly_means
from isotherm.operators.stations import station_elevations, station_positions
from isotherm.workspace import materialize

# The Earth's mean surface temperature in degrees, used as the fallback when there is no model.
GLOBAL_MEAN = 14.0


def _build_features() -> dict[str, Column]:
    """Build features for position, elevation and seasonality, which reverses across the equator."""
    lat, lon = radians("lat"), radians("lon")
    angle = month("month_start") * (2 * math.pi / 12)
    features = {
        "north": sin(lat),
        "polar": F.abs(lat),
        "polar_squared": lat * lat,
        "towards_greenwich": cos(lat) * cos(lon),
        "towards_east": cos(lat) * sin(lon),
        "height_km": zeroifnull("elevation") / 1000,
        "height_unknown": isnull("elevation").cast("double"),
    }
    for suffix, harmonic in (("cos", cos(angle)), ("sin", sin(angle))):
        features[f"season_{suffix}"] = harmonic
        features[f"hemisphere_{suffix}"] = harmonic * signum(lat)
        features[f"latitude_{suffix}"] = harmonic * lat
    return features


def estimate(model: PipelineModel | None, locations: DataFrame) -> DataFrame:
    """Add ``predicted_tmp`` to rows of ``lat``, ``lon``, ``elevation`` and ``month_start``."""
    predictions = predict(
        model, locations.withColumns(_build_features()), default=GLOBAL_MEAN
    )
    return predictions.select(
        *locations.columns, col("prediction").alias("predicted_tmp")
    )


def learn(
    observations: DataFrame, stations: DataFrame, num_folds: int = 5
) -> TrainingResult:
    """Train on all stations and cross-validate by station, returning out-of-fold predictions."""
    monthly_df = materialize(
        monthly_means(observations)
        .join(station_positions(stations), "station_id")
        .join(station_elevations(stations), "station_id")
        .withColumn("fold", pmod(xxhash64("station_id"), lit(num_folds)))
    )
    features = _build_features()
    train_df = monthly_df.withColumns(features | {"label": col("mean_tmp")})

    def fit_excluding_fold(fold: int | None) -> PipelineModel | None:
        return fit(
            build_ridge_regression(),
            train_df.filter(~col("fold").eqNullSafe(fold)),
            list(features),
        )

    *fold_models, model = map_concurrently(
        monthly_df.sparkSession, fit_excluding_fold, [*range(num_folds), None]
    )
    fold_predictions = [
        estimate(fold_model, monthly_df.filter(col("fold") == fold))
        for fold, fold_model in enumerate(fold_models)
    ]
    predictions = reduce(DataFrame.union, fold_predictions).select(
        "station_id", "month_start", "mean_tmp", "predicted_tmp"
    )
    metrics = evaluate_metrics(
        predictions,
        model_rmse=root_mean_square(col("predicted_tmp") - col("mean_tmp")),
        temperature_stddev=stddev_pop("mean_tmp"),
    )
    return TrainingResult(model, predictions, metrics)
