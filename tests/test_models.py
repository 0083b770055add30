"""Check that models beat their baselines on held-out data, without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from isotherm.frames import create_small_dataframe
from isotherm.models import daily_mean, flags, forecast, location, zones
from isotherm.plans import training
from tests.builders import to_multiset, make_table_df, make_observation
from tests.comparison import assert_same_table

TEST_YEAR = 2023
PROFILE_SCHEMA = "station_id string, profile array<double>"


def replace_values_where(df, column, condition, replacement):
    updated_col = when(expr(condition), expr(replacement)).otherwise(col(column))
    return df.withColumn(column, updated_col)


def assert_same_dataframe(left_df, right_df):
    assert_same_table(left_df.toArrow(), right_df.toArrow())


def rmse(errors):
    return np.sqrt((errors**2).mean())


class TestDailyMean:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, sample):
        return daily_mean.learn(sample.observations(), TEST_YEAR)

    def test_beats_midpoint_baseline(self, outcome):
        test_pdf = outcome.predictions.where(
            "year(obs_date) >= 2023 AND tavg IS NOT NULL"
        ).toPandas()
        model_mae = (test_pdf.estimated_tavg - test_pdf.tavg).abs().mean()
        baseline_mae = (
            ((test_pdf.tmax + test_pdf.tmin) / 2 - test_pdf.tavg).abs().mean()
        )
        assert model_mae < baseline_mae / 2
        assert list(outcome.scores.values()) == pytest.approx(
            [len(test_pdf), model_mae, baseline_mae]
        )

    def test_held_out_labels_do_not_affect_predictions(self, sample, outcome):
        holdout_filter = "element = 'TAVG' AND date_str >= '2023'"
        perturbed_df = replace_values_where(
            sample.observations(), "obs_value", holdout_filter, "obs_value + 9"
        )
        perturbed_outcome = daily_mean.learn(perturbed_df, TEST_YEAR)
        assert_same_dataframe(
            perturbed_outcome.predictions.drop("tavg"), outcome.predictions.drop("tavg")
        )

    def test_saved_model_reproduces_predictions(self, sample, outcome, warehouse):
        assert training.load_model(warehouse, "daily_mean") is None
        training.save_model(warehouse, "daily_mean", outcome)
        days_df = daily_mean.get_days_with_extremes(sample.observations())
        predictions_df = daily_mean.estimate(
            training.load_model(warehouse, "daily_mean"), days_df
        )
        assert_same_dataframe(predictions_df, outcome.predictions)
        metrics_df = warehouse.table(training.SCORE_TABLE).select("metric", "value")
        assert dict(metrics_df.collect()) == outcome.scores

    def test_falls_back_to_midpoint_without_training_data(self, spark):
        values = {"TMAX": 300, "TMIN": 200, "TAVG": 210}
        rows = [
            make_observation("VM1", date(2023, 1, 1), value, element)
            for element, value in values.items()
        ]
        outcome = daily_mean.learn(
            make_table_df(spark, "observations", rows), TEST_YEAR
        )
        assert (outcome.model, outcome.predictions.first().estimated_tavg) == (None, 25)


class TestForecast:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, sample):
        return forecast.learn(sample.observations(), TEST_YEAR)

    def test_beats_persistence_baseline(self, outcome):
        test_pdf = outcome.predictions.toPandas()
        model_rmse = rmse(test_pdf.forecast_tmp - test_pdf.tmp)
        baseline_rmse = rmse(test_pdf.previous_tmp - test_pdf.tmp)
        assert model_rmse < 0.97 * baseline_rmse
        assert list(outcome.scores.values()) == pytest.approx(
            [len(test_pdf), model_rmse, baseline_rmse]
        )

    def test_does_not_use_same_day_or_future_data(self, sample, outcome):
        future_filter = "date_str >= '20230615'"
        perturbed_df = replace_values_where(
            sample.observations(), "obs_value", future_filter, "-obs_value"
        )
        results = (outcome, forecast.learn(perturbed_df, TEST_YEAR))
        assert_same_dataframe(
            *[
                r.predictions.where("obs_date <= '2023-06-15'").drop("tmp")
                for r in results
            ]
        )

    def test_falls_back_to_persistence_without_training_data(self, spark):
        rows = [
            make_observation("VM1", date(2023, 1, day), 10 * day) for day in (1, 2, 4)
        ]
        outcome = forecast.learn(make_table_df(spark, "observations", rows), TEST_YEAR)
        assert outcome.predictions.collect() == [("VM1", date(2023, 1, 2), 2, 1, 1)]


class TestFlags:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, sample):
        return flags.learn(sample.observations(), TEST_YEAR)

    def test_flagged_readings_score_higher_than_unflagged(self, outcome):
        test_pdf = outcome.predictions.toPandas()
        flagged_count = test_pdf.flagged.sum()
        mann_whitney_u = (
            test_pdf.score.rank()[test_pdf.flagged].sum()
            - flagged_count * (flagged_count + 1) / 2
        )
        roc_auc = mann_whitney_u / (flagged_count * (len(test_pdf) - flagged_count))
        assert roc_auc > 0.85
        assert test_pdf.score.between(0, 1).all()
        assert list(outcome.scores.values()) == pytest.approx(
            [len(test_pdf), flagged_count, roc_auc]
        )

    def test_held_out_labels_do_not_affect_predictions(self, sample, outcome):
        perturbed_df = replace_values_where(
            sample.observations(), "q_flag", "date_str >= '2023'", "NULL"
        )
        perturbed_outcome = flags.learn(perturbed_df, TEST_YEAR)
        assert perturbed_outcome.scores["area_under_roc"] is None
        assert_same_dataframe(
            perturbed_outcome.predictions.drop("flagged"),
            outcome.predictions.drop("flagged"),
        )


class TestLocation:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, sample):
        return location.learn(sample.observations(), sample.stations())

    def test_generalizes_to_unseen_stations(self, outcome):
        monthly_pdf = outcome.predictions.toPandas()
        model_rmse = rmse(monthly_pdf.predicted_tmp - monthly_pdf.mean_tmp)
        assert model_rmse < 0.25 * monthly_pdf.mean_tmp.std()
        assert outcome.scores["model_rmse"] == pytest.approx(model_rmse)

    def test_station_prediction_does_not_use_own_readings(self, sample, outcome):
        station_filter = "station_id = 'VMA00099000'"
        perturbed_df = replace_values_where(
            sample.observations(), "obs_value", station_filter, "-obs_value"
        )
        results = (outcome, location.learn(perturbed_df, sample.stations()))
        assert not outcome.predictions.where(station_filter).isEmpty()
        assert_same_dataframe(
            *[
                result.predictions.where(station_filter).drop("mean_tmp")
                for result in results
            ]
        )

    def test_final_model_predicts_for_locations_without_stations(self, spark, outcome):
        july = date(2024, 7, 1)
        rows = [
            (45.0, 10.0, 0.0, july),
            (45.0, 10.0, 2000.0, july),
            (-45.0, 10.0, None, july),
        ]
        schema = "lat double, lon double, elevation double, month_start date"
        locations_df = create_small_dataframe(spark, rows, schema)
        sea_level_temp, mountain_temp, southern_temp = (
            location.estimate(outcome.model, locations_df).toPandas().predicted_tmp
        )
        assert sea_level_temp - 8 > max(mountain_temp, southern_temp)


class TestZones:
    def test_zones_are_compact_and_ordered_by_temperature(self, sample, warehouse):
        stations_df = training.publish_climate_zones(sample.observations(), warehouse)
        stations_pdf = stations_df.join(
            zones.build_station_profiles(sample.observations()), "station_id"
        ).toPandas()
        profiles = np.stack(stations_pdf.profile)
        centroids = np.stack(
            [profiles[stations_pdf.zone == zone].mean(axis=0) for zone in range(1, 6)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        zones_pdf = warehouse.table(training.ZONE_TABLE).orderBy("zone").toPandas()
        assert np.allclose(np.stack(zones_pdf.profile), centroids)
        assert (np.diff(centroids.mean(axis=1)) > 0).all()
        assert np.allclose(stations_pdf.mean_tmp, profiles.mean(axis=1))
        assert np.allclose(stations_pdf.distance, distances.min(axis=1))
        assert (stations_pdf.distance**2).sum() < 0.25 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

    def test_zone_count_is_capped_by_distinct_profiles(self, spark):
        rows = [(f"S{i}", [0.1 * (i % 3)] * 12) for i in range(9)]
        stations_df, centroids_df = zones.cluster(
            create_small_dataframe(spark, rows, PROFILE_SCHEMA)
        )
        assert to_multiset(stations_df.select("zone")) == {(1,): 3, (2,): 3, (3,): 3}
        assert centroids_df.count() == 3

    def test_empty_clusters_are_filled_with_the_farthest_profiles(self, spark):
        rows = [
            (f"S{i}", [float(temp)] * 12)
            for i, temp in enumerate([0, 1, 2, 30, 30, -90])
        ]
        assignments_df = create_small_dataframe(spark, rows, PROFILE_SCHEMA).withColumn(
            "cluster", lit(2)
        )
        _, centroids = zones.fill_empty_clusters(assignments_df, 3)
        assert [(c.profile[0], c.station_count) for c in centroids] == [
            (-90, 1),
            (1, 3),
            (30, 2),
        ]

    def test_refinement_converges_to_nearest_centroid_assignments(self, spark):
        temps = [0, 1, 2, 3, 4, 20, 21]
        rows = [(f"S{temp}", [float(temp)] * 12, int(temp > 0)) for temp in temps]
        _, centroids = zones.refine_clusters(
            create_small_dataframe(spark, rows, f"{PROFILE_SCHEMA}, cluster int"), 2
        )
        assert [(c.profile[0], c.station_count) for c in centroids] == [
            (2, 5),
            (20.5, 2),
        ]
