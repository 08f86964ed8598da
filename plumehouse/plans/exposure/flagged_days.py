"""Exceedance day counts before and after excluding flagged readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from plumehouse.plans.readings import find_exceedances
from plumehouse.schemas import EVENT_FLAG, MAINTENANCE_FLAG, SITE_KEY, SUSPECT_FLAG


def count_exceedance_days(gases: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the GMT days with a reading above the limit, per site, gas and year.

    `valid_days` excludes readings that are suspect or were taken during maintenance. `attributable_days` also
    excludes readings from exceptional events such as wildfires, which local controls could not have prevented.
    """
    site_year_keys = (*SITE_KEY, "parameter_code", "extracted_year")
    flag = coalesce("qualifier", lit(""))
    is_valid = ~flag.isin(SUSPECT_FLAG, MAINTENANCE_FLAG)
    daily_exceedances = (
        find_exceedances(gases, limits, *SITE_KEY, "date_gmt")
        .groupBy(*site_year_keys, "date_gmt")
        .agg(
            bool_or(is_valid).alias("is_valid"),
            F.max(when(is_valid & (flag != EVENT_FLAG), col("ratio"))).alias(
                "attributable_ratio"
            ),
        )
    )
    return daily_exceedances.groupBy(*site_year_keys).agg(
        count("*").cast("int").alias("exceedance_days"),
        count_if("is_valid").cast("int").alias("valid_days"),
        count("attributable_ratio").cast("int").alias("attributable_days"),
        F.max("attributable_ratio").alias("attributable_peak_ratio"),
    )
