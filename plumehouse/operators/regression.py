"""Least squares for millions of groups at once, solved from aggregated moments using column expressions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when

from plumehouse.functions.values import has_variance

# A predictor is treated as collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each group's row count (`rows`), means (`mean_NAME`) and covariances for `solve_least_squares`."""
    covariances = (
        when(has_variance(x) & has_variance(y), covar_pop(x, y))
        .otherwise(0.0)
        .alias(_covariance_column_name(x, y))
        for x, y in combinations_with_replacement(variables, 2)
    )
    means = (avg(name).alias(f"mean_{name}") for name in variables)
    return df.groupBy(*keys).agg(count("*").alias("rows"), *means, *covariances)


def pool_moments(
    subgroup_moments: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Pool subgroup results from `compute_moments` by `keys`.

    Only within-subgroup variation is included, as if each subgroup had its own intercept (fixed effects).
    """
    moment_cols = [f"mean_{name}" for name in variables]
    moment_cols += [
        _covariance_column_name(x, y)
        for x, y in combinations_with_replacement(variables, 2)
    ]
    weighted_means = (
        (F.sum(col(name) * col("rows")) / F.sum("rows")).alias(name)
        for name in moment_cols
    )
    return subgroup_moments.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), *weighted_means
    )


def solve_least_squares(
    moments: DataFrame, predictors: Sequence[str], response: str
) -> DataFrame:
    """Add `slope_NAME`, `intercept`, `rmse` and `r_squared` to `moments`. All are null if the fit is not unique.

    Uses Gaussian elimination on the covariance matrix, which is positive semi-definite and so needs no pivoting.
    """
    variables = [*predictors, response]
    matrix = {
        (x, y): _covariance_column_name(x, y) for x in variables for y in variables
    }
    for step, pivot in enumerate(predictors):
        remaining = variables[step + 1 :]
        unexplained_variance = col(matrix[pivot, pivot])
        divisor = when(
            unexplained_variance
            > _COLLINEARITY_TOLERANCE * col(_covariance_column_name(pivot, pivot)),
            unexplained_variance,
        )
        multipliers = {
            f"_{name}_per_{pivot}": col(matrix[pivot, name]) / divisor
            for name in remaining
        }
        reduced_entries = {}
        for x, y in combinations_with_replacement(remaining, 2):
            name = f"_{x}_{y}_given_{pivot}"
            reduced_entries[name] = col(matrix[x, y]) - col(f"_{x}_per_{pivot}") * col(
                matrix[pivot, y]
            )
            matrix[x, y] = name
        moments = moments.withColumns(multipliers).withColumns(reduced_entries)

    for step, pivot in reversed(list(enumerate(predictors))):
        solved_terms = sum(
            col(f"_{name}_per_{pivot}") * col(f"slope_{name}")
            for name in predictors[step + 1 :]
        )
        moments = moments.withColumn(
            f"slope_{pivot}", col(f"_{response}_per_{pivot}") - solved_terms
        )

    residual_variance = F.abs(matrix[response, response])
    explained_mean = sum(
        col(f"slope_{name}") * col(f"mean_{name}") for name in predictors
    )
    fitted_df = moments.withColumns(
        {
            "intercept": col(f"mean_{response}") - explained_mean,
            "rmse": sqrt(residual_variance),
            "r_squared": 1
            - try_divide(
                residual_variance, col(_covariance_column_name(response, response))
            ),
        }
    )
    return fitted_df.drop(*(name for name in fitted_df.columns if name.startswith("_")))


def _covariance_column_name(x: str, y: str) -> str:
    return "covariance_" + "_".join(sorted((x, y)))
