"""Persist trained models, their holdout scores and the climate zones."""

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isotherm.frames import create_small_dataframe
from isotherm.models import zones
from isotherm.models.common import TrainingResult
from isotherm.sources.warehouse import Warehouse

SCORE_TABLE = "model_scores"
SCORE_SCHEMA = "model string, version string, metric string, value double"
ZONE_TABLE = "climate_zone_centres"


def _versions_folder(warehouse: Warehouse, model_name: str) -> str:
    return f"{warehouse.location}/saved-models/{model_name}"


def save_model(
    warehouse: Warehouse, model_name: str, result: TrainingResult
) -> DataFrame:
    """Save a new model version in the warehouse folder, log its scores and return its predictions.

    Scores are written last, so any version with scores was saved completely.
    """
    version = None
    if result.model is not None:
        version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        result.model.save(f"{_versions_folder(warehouse, model_name)}/{version}")
    scores = [
        (model_name, version, metric, value) for metric, value in result.scores.items()
    ]
    warehouse.append(
        SCORE_TABLE, create_small_dataframe(warehouse.spark, scores, SCORE_SCHEMA)
    )
    return result.predictions


def load_model(warehouse: Warehouse, model_name: str) -> PipelineModel | None:
    """Load the latest version of a model for inference, or return ``None`` if none was saved."""
    if not warehouse.exists(SCORE_TABLE):
        return None
    scores = warehouse.table(SCORE_TABLE).filter(col("model") == model_name)
    version = scores.agg(F.max("version")).first()[0]
    return (
        PipelineModel.load(f"{_versions_folder(warehouse, model_name)}/{version}")
        if version
        else None
    )


def publish_climate_zones(
    observations: DataFrame, warehouse: Warehouse, num_zones: int = 5
) -> DataFrame:
    """Cluster the stations, write the zone centroids and return each station's zone."""
    station_zones, centroids = zones.cluster(
        zones.build_station_profiles(observations), num_zones
    )
    warehouse.replace(ZONE_TABLE, centroids)
    return station_zones
