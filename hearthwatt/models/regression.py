"""Regress each room's power on physical activity, controlling for time of day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import time_of_day_angle
from hearthwatt.functions.numeric import zero_if_below
from hearthwatt.plans.correlation import join_room_power_and_activity
from hearthwatt.plans.readings import ROOM_KEYS

NUMERICAL_TOLERANCE = 1e-6


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Fit one ridge regression per key: ``rows``, ``intercept``, ``<feature>_slope`` and ``rmse``.

    A single aggregation computes each group's centred cross-products, and the normal equations are
    solved in column expressions. No group is ever collected, and all fits share one shuffle. The
    intercept is not penalised, and ``penalty`` must be positive.
    """
    num_features = len(features)
    variables = [*features, target]

    def entry(row: int, column: int) -> Column:
        return F.col(f"_m{row}_{column}")

    def sum_cross_products(row: int, column: int) -> Column:
        ridge = penalty if row == column < num_features else 0.0
        return F.covar_pop(variables[row], variables[column]) * F.count("*") + ridge

    upper_triangle = [
        (row, column)
        for row in range(num_features + 1)
        for column in range(row, num_features + 1)
    ]
    equations = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *(F.avg(name).alias(name) for name in variables),
        *(
            sum_cross_products(row, column).alias(f"_m{row}_{column}")
            for row, column in upper_triangle
        ),
    )

    # Gaussian elimination; the matrix is positive definite, so it needs no pivoting. The target's
    # diagonal entry ends up as the minimum penalised sum of squares.
    for pivot in range(num_features):
        equations = equations.withColumns(
            {
                f"_m{r}_{c}": entry(r, c)
                - entry(pivot, r) / entry(pivot, pivot) * entry(pivot, c)
                for r, c in upper_triangle
                if r > pivot
            }
        )
    slopes = [f"{name}_slope" for name in features]
    for row in reversed(range(num_features)):
        solved_sum = sum(
            entry(row, column) * F.col(slopes[column])
            for column in range(row + 1, num_features)
        )
        equations = equations.withColumn(
            slopes[row], (entry(row, num_features) - solved_sum) / entry(row, row)
        )

    explained = sum(
        F.col(slope) * F.col(name) for slope, name in zip(slopes, features, strict=True)
    )
    squared_error = entry(num_features, num_features) - penalty * sum(
        F.col(slope) ** 2 for slope in slopes
    )
    return equations.select(
        *keys,
        "rows",
        (F.col(target) - explained).alias("intercept"),
        *slopes,
        F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.col("rows")).alias("rmse"),
    )


def power_from_activity_fit(
    electricity: DataFrame, activity: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Regress each room's per-minute power on resident activity and cyclical time-of-day terms."""
    angle = time_of_day_angle("timestamp")
    features = {
        "activity": F.col("intensity"),
        "sin": F.sin(angle),
        "cos": F.cos(angle),
    }
    examples = join_room_power_and_activity(electricity, activity).withColumns(features)
    fits = fit_ridge(examples, ROOM_KEYS, "power", list(features), penalty=1.0)
    result_cols = ["intercept", *(f"{name}_slope" for name in features), "rmse"]
    return fits.filter(F.col("rows") >= min_minutes).select(
        *ROOM_KEYS,
        F.col("rows").alias("minutes"),
        *(zero_if_below(name, NUMERICAL_TOLERANCE).alias(name) for name in result_cols),
    )
