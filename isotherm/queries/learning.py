"""Machine learning jobs. Each job saves its model and its metrics on held-out data.

Predictions cannot be reproduced in SQL, so the statements here return only the other columns.
"""

from pyspark.sql import DataFrame, SparkSession

from isotherm.models import daily_mean, flags, forecast, location
from isotherm.plans.training import save_model, publish_climate_zones
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import LATEST_YEAR, Sandbox


def estimate_missing_tavg(
    spark: SparkSession, data_dir: str, test_year: int = LATEST_YEAR
) -> DataFrame:
    """Estimate the mean temperature for every station-day that has both TMAX and TMIN."""
    env = Sandbox(spark, data_dir)
    training_result = daily_mean.learn(env.snapshot.observations(), test_year)
    return save_model(env.warehouse, "daily_mean", training_result)


DAYS_WITH_EXTREMES_SQL = f"""
WITH {sql.build_days_cte("TAVG", "TMAX", "TMIN")}, {sql.WIDE_CTE}
SELECT station_id, obs_date, tmax, tmin, tavg FROM wide WHERE tmax >= tmin
"""


def forecast_next_day(
    spark: SparkSession, data_dir: str, test_year: int = LATEST_YEAR
) -> DataFrame:
    """Forecast each station's mean temperature one day ahead, from ``test_year`` on."""
    env = Sandbox(spark, data_dir)
    training_result = forecast.learn(env.snapshot.observations(), test_year)
    return save_model(env.warehouse, "next_day", training_result)


FORECAST_DAYS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT station_id, today.obs_date, today.tmp, yesterday.tmp AS previous_tmp
FROM days today JOIN days yesterday USING (station_id)
WHERE yesterday.obs_date = today.obs_date - 1 AND today.obs_year >= {LATEST_YEAR}
"""


def predict_quality_flags(
    spark: SparkSession, data_dir: str, test_year: int = LATEST_YEAR
) -> DataFrame:
    """Score each temperature reading's likelihood of a quality flag, from ``test_year`` on."""
    env = Sandbox(spark, data_dir)
    training_result = flags.learn(env.snapshot.observations(), test_year)
    return save_model(env.warehouse, "quality_flags", training_result)


SCORED_READINGS_SQL = f"""
SELECT station_id, {sql.PARSED_DATE_SQL} AS obs_date, element, obs_value, count(q_flag) > 0 AS flagged
FROM observations
WHERE element IN ('TAVG', 'TMAX', 'TMIN') AND station_id IS NOT NULL AND isfinite(obs_value)
  AND obs_value <> -9999 AND year(obs_date) >= {LATEST_YEAR}
GROUP BY ALL
"""


def temperature_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's monthly means from its location, holding it out from training."""
    env = Sandbox(spark, data_dir)
    training_result = location.learn(
        env.snapshot.observations(), env.snapshot.stations()
    )
    return save_model(env.warehouse, "location", training_result)


PLACED_MONTHS_SQL = f"""
WITH {sql.MONTHS_CTE}, {sql.POSITIONS_CTE}
SELECT station_id, month_start, mean_tmp FROM months JOIN positions USING (station_id)
"""


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate zones by their monthly temperature profiles."""
    env = Sandbox(spark, data_dir)
    return publish_climate_zones(env.snapshot.observations(), env.warehouse)


FULL_PROFILES_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT station_id, avg(month_mean) AS mean_tmp
FROM (SELECT station_id, avg(tmp) AS month_mean FROM days
      GROUP BY station_id, obs_month HAVING count(*) >= 10)
GROUP BY ALL HAVING count(*) = 12
"""
