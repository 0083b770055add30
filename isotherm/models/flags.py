"""Predict the probability that the source flags a temperature reading, using values alone.

The features are small integers, such as the jump from neighbouring days, how often the value
repeats, and whether it is inconsistent with the day's other elements. Readings with identical
features are aggregated into weighted rows, so the decision tree trains on every reading while
iterating over a table whose size is bounded regardless of the input size.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    dayofmonth,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    transform,
    trunc,
    when,
)

from isotherm.functions.numbers import is_finite, sorted_median
from isotherm.models.common import TrainingResult, before_year, fit, predict
from isotherm.operators.readings import dated, pivot_monthly_elements
from isotherm.schemas import MISSING_VALUE, TEMPERATURE_ELEMENTS
from isotherm.workspace import materialize

READING = ["station_id", "obs_date", "element", "obs_value"]
FEATURES = ["magnitude", "jump", "departure", "repeats", "disorder"]

# Number of days on each side that a reading is compared with, within the same month.
CONTEXT_DAYS = 2

TREE_DEPTH = 8
MIN_LEAF_SHARE = 2e-5


def build_reading_features(observations: DataFrame) -> DataFrame:
    """Return deduplicated temperature readings with ``flagged`` and flag-independent features."""
    value = col("obs_value")
    temperatures = observations.filter(
        col("element").isin(*TEMPERATURE_ELEMENTS)
        & col("station_id").isNotNull()
        & is_finite(value)
        & (value != MISSING_VALUE)
    )
    readings = (
        dated(temperatures)
        .groupBy(*READING)
        .agg(bool_or(col("q_flag").isNotNull()).alias("flagged"))
    )
    return (
        readings.withColumn("month_start", trunc("obs_date", "month"))
        .join(_build_month_context(observations), ["station_id", "month_start"], "left")
        .withColumns(
            {
                "slot": dayofmonth("obs_date") - 1,
                "own": _select_by_element(col("tavg"), col("tmax"), col("tmin")),
                "usual": _select_by_element(*[col("medians")[i] for i in range(3)]),
            }
        )
        .withColumns(_build_features())
        .select(*READING, "flagged", *FEATURES)
    )


def _build_month_context(observations: DataFrame) -> DataFrame:
    """Return the daily TAVG, TMAX and TMIN series and their medians for each station-month.

    The result is rebalanced so that the join can split skewed station-months.
    """
    medians = transform(
        array("tavg", "tmax", "tmin"),
        lambda series: sorted_median(sort_array(array_compact(series))),
    )
    monthly_df = pivot_monthly_elements(
        observations, TEMPERATURE_ELEMENTS, keep_flagged=True
    )
    return monthly_df.withColumn("medians", medians).hint("rebalance")


def _select_by_element(if_tavg: Column, if_tmax: Column, if_tmin: Column) -> Column:
    element = col("element")
    return (
        when(element == "TAVG", if_tavg)
        .when(element == "TMAX", if_tmax)
        .otherwise(if_tmin)
    )


def _log_bucket(tenths: Column) -> Column:
    """Map a magnitude in tenths to a bucket from 0 to 20 (two per doubling), or -1 if null."""
    return least(coalesce(floor(2 * log2(1 + tenths)), lit(-1)), lit(20))


def _build_features() -> dict[str, Column]:
    value = col("obs_value")
    day_index = col("slot")
    offsets = [offset for offset in range(-CONTEXT_DAYS, CONTEXT_DAYS + 1) if offset]
    neighbours = [get("own", day_index + offset) for offset in offsets]
    tavg, tmax, tmin = (get(name, day_index) for name in ("tavg", "tmax", "tmin"))
    order_violation = _select_by_element(
        greatest(value - tmax, tmin - value),
        greatest(tavg, tmin) - value,
        value - least(tavg, tmax),
    )
    return {
        "magnitude": least(floor(F.abs(value) / 200), lit(5)),
        "jump": _log_bucket(least(*[F.abs(value - other) for other in neighbours])),
        "departure": _log_bucket(F.abs(value - col("usual"))),
        "repeats": sum(value.eqNullSafe(other).cast("int") for other in neighbours),
        "disorder": when(tmin > tmax, _select_by_element(lit(1), lit(3), lit(3)))
        .when(order_violation > 0, 2)
        .otherwise(0),
    }


def score(model: PipelineModel | None, readings: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of being flagged, or 0 if there is no model."""
    prob = least(greatest("prediction", lit(0.0)), lit(1.0))
    return (
        predict(model, readings, default=0.0)
        .withColumn("score", prob)
        .drop("prediction")
    )


def learn(observations: DataFrame, test_year: int) -> TrainingResult:
    """Train on the flags before ``test_year``, then score the held-out readings."""
    readings = materialize(build_reading_features(observations))
    counts = materialize(
        readings.groupBy(
            before_year(test_year).alias("known"), *FEATURES, "flagged"
        ).agg(count("*").alias("weight"))
    )
    flag_rate = F.sum(col("flagged").cast("int") * col("weight")) / F.sum("weight")
    train_df = (
        counts.filter("known")
        .groupBy(*FEATURES)
        .agg(flag_rate.alias("label"), F.sum("weight").alias("weight"))
    )
    tree = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=TREE_DEPTH,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=0,
    )
    model = fit(tree, train_df, FEATURES)
    test_df = readings.filter(~before_year(test_year))
    scored_df = score(model, test_df).select(*READING, "flagged", "score")
    return TrainingResult(
        model, scored_df, _compute_auc(score(model, counts.filter("NOT known")))
    )


def _compute_auc(test_df: DataFrame) -> dict[str, float | None]:
    """Return the reading counts and weighted ROC AUC (``None`` unless both classes are present)."""
    weight = col("weight")
    total, flagged = test_df.agg(
        F.sum(weight), F.sum(when(col("flagged"), weight))
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    )
    labelled_df = test_df.withColumn("label", col("flagged").cast("double"))
    return {
        "held_out_rows": float(total or 0),
        "held_out_flagged": float(flagged or 0),
        "area_under_roc": (
            evaluator.evaluate(labelled_df) if flagged and flagged < total else None
        ),
    }
