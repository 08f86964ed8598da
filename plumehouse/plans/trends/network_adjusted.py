"""Gas trends adjusted for site churn with a two-way fixed effects model: annual mean = site effect + year effect.

The raw mean across sites rises when a polluted site opens, even if air quality is unchanged. The least-squares fit
estimates year effects from within-site changes only. The site effects, potentially millions of them, are eliminated
by aggregation, leaving one equation per year for each gas.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
)

from plumehouse.plans.trends.annual import SITE_GAS_KEYS

_TREND_SCHEMA = "parameter_code int, extracted_year int, sites bigint, raw_mean double, year_effect double"


def estimate_year_effects(annual_means: DataFrame) -> DataFrame:
    """Estimate year effects relative to each gas's first year from `compute_annual_means` output.

    The effect is null for years not connected to the first year by a chain of shared sites.
    """

    def solve(terms: pd.DataFrame) -> pd.DataFrame:
        """Solve the normal equations for one gas. Nested so that it is serialised by value to the executors."""
        years = terms[terms.extracted_year == terms.other_year].sort_values(
            "extracted_year"
        )
        weights = (
            terms.pivot(index="extracted_year", columns="other_year", values="weight")
            .fillna(0)
            .to_numpy()
        )
        is_connected = weights[0] > 0
        for _ in range(len(years)):
            is_connected = weights[is_connected].any(axis=0)
        free_idx = np.flatnonzero(is_connected)[1:]
        matrix = np.diag(years.sites.to_numpy()) - weights
        effects = np.where(is_connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            matrix[np.ix_(free_idx, free_idx)], years.deviation.to_numpy()[free_idx]
        )
        return years[["parameter_code", "extracted_year", "sites", "raw_mean"]].assign(
            year_effect=effects
        )

    return (
        _compute_equation_terms(annual_means)
        .groupBy("parameter_code")
        .applyInPandas(solve, _TREND_SCHEMA)
    )


def _compute_equation_terms(annual_means: DataFrame) -> DataFrame:
    """Compute the normal equation terms per gas and pair of years, summed over the sites those years share.

    Sites with the same set of reporting years have the same weights, so they are pre-aggregated before the explode.
    """
    site_window = Window.partitionBy(*SITE_GAS_KEYS)
    centred = annual_means.withColumns(
        {
            "deviation": col("mean_value") - avg("mean_value").over(site_window),
            "record": sort_array(collect_list("extracted_year").over(site_window)),
        }
    )
    partial_sums = centred.groupBy("parameter_code", "extracted_year", "record").agg(
        count("*").alias("sites"),
        F.sum("mean_value").alias("total"),
        F.sum("deviation").alias("deviation"),
    )
    return (
        partial_sums.withColumn("other_year", explode("record"))
        .groupBy("parameter_code", "extracted_year", "other_year")
        .agg(
            F.sum("sites").alias("sites"),
            (F.sum("total") / F.sum("sites")).alias("raw_mean"),
            F.sum("deviation").alias("deviation"),
            F.sum(col("sites") / size("record")).alias("weight"),
        )
    )
