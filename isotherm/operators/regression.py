"""Grouped least-squares regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, sqrt, try_divide


def fit_plane(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    x1: Column,
    x2: Column,
    also: Sequence[Column] = (),
    ridge: float = 0.0,
) -> DataFrame:
    """Fit ``target = intercept + first_slope * x1 + second_slope * x2`` for each group.

    The coefficients and ``rmse`` are derived from covariances, which support partial aggregation,
    so a group's rows are never collected into one task. They are null if the predictors are
    constant or collinear, unless a ``ridge`` penalty is added to their variances. ``also`` lists
    additional aggregates to return.
    """
    moments = (
        df.withColumns({"_y": target, "_a": x1, "_b": x2})
        .groupBy(*keys)
        .agg(
            *[avg(f"_{name}").alias(f"_{name}") for name in "yab"],
            *[
                covar_pop(f"_{left}", f"_{right}").alias(f"_{left}{right}")
                for left, right in ("aa", "ab", "bb", "ay", "by", "yy")
            ],
            *also,
        )
    )
    y, a, b, aa, ab, bb, ay, by, yy = map(
        col, "_y _a _b _aa _ab _bb _ay _by _yy".split()
    )
    determinant = (aa + ridge) * (bb + ridge) - ab * ab
    first_slope = try_divide(ay * (bb + ridge) - by * ab, determinant)
    second_slope = try_divide(by * (aa + ridge) - ay * ab, determinant)
    beta1 = col("first_slope")
    beta2 = col("second_slope")
    mse = yy - beta1 * ay - beta2 * by - ridge * (beta1 * beta1 + beta2 * beta2)
    return (
        moments.withColumns({"first_slope": first_slope, "second_slope": second_slope})
        .withColumns({"intercept": y - beta1 * a - beta2 * b, "rmse": sqrt(F.abs(mse))})
        .drop(y, a, b, aa, ab, bb, ay, by, yy)
    )
