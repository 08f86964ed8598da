"""Yearly site churn: new, continuing, returning and newly inactive sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    zeroifnull,
)

from plumehouse.functions.values import all_present
from plumehouse.operators.joins import union_all
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.scratch import materialize


def compute_site_churn(readings: DataFrame) -> DataFrame:
    """Count active, new, continuing, returning and newly inactive sites for every state and year in the data."""
    year = col("extracted_year")
    active = materialize(
        readings.filter(all_present(*SITE_KEY, "date_gmt"))
        .select(*SITE_KEY, year)
        .distinct()
    )
    site_years = active.withColumn(
        "last_active", lag(year).over(Window.partitionBy(*SITE_KEY).orderBy(year))
    )
    # Add a placeholder row with no site for every state and year, so that years with no active sites are reported too.
    state_year_spine = (
        active.select("state_code")
        .distinct()
        .withColumn("years", active.agg(collect_set(year)).scalar())
        .select("state_code", explode("years").alias("extracted_year"))
    )
    years_since_active = year - col("last_active")
    state_counts = (
        union_all([site_years, state_year_spine])
        .groupBy("state_code", year)
        .agg(
            count("site_num").alias("active_sites"),
            (count("site_num") - count("last_active")).alias("new_sites"),
            count_if(years_since_active == 1).alias("continuing_sites"),
            count_if(years_since_active > 1).alias("returning_sites"),
        )
    )
    previous_year_window = (
        Window.partitionBy("state_code").orderBy(year).rangeBetween(-1, -1)
    )
    previous_active_count = zeroifnull(F.sum("active_sites").over(previous_year_window))
    return state_counts.withColumn(
        "silent_sites", previous_active_count - col("continuing_sites")
    )
