"""Check whether each monitor reported enough data in each calendar quarter for its statistics to be valid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_diff,
    explode,
    expr,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from plumehouse.plans.monitors.summaries import MIN_HOURS_PER_COMPLETE_DAY
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import MONITOR_KEY

_MONTHS_PER_QUARTER = 3


def quarterly_completeness(
    readings: DataFrame, min_completeness: float = 0.75
) -> DataFrame:
    """Count each monitor's hours and complete days in every quarter from its first to its last, including empty ones.

    `completeness` is the fraction of the quarter's days that are complete. `sufficient` is true when that fraction
    is at least `min_completeness`.
    """
    daily = (
        filter_measured(readings, *MONITOR_KEY, "date_gmt", "time_gmt")
        .groupBy(*MONITOR_KEY, "date_gmt")
        .agg(expr("bit_count(bit_or(shiftleft(1, hour(time_gmt))))").alias("hours"))
    )
    reported_quarters = daily.groupBy(
        *MONITOR_KEY, trunc("date_gmt", "quarter").alias("quarter")
    ).agg(
        F.sum("hours").alias("hours"),
        count_if(col("hours") >= MIN_HOURS_PER_COMPLETE_DAY).alias("complete_days"),
    )

    next_reported = lead("quarter").over(
        Window.partitionBy(*MONITOR_KEY).orderBy("quarter")
    )
    gap_quarters = zeroifnull(
        months_between(next_reported, "quarter") / _MONTHS_PER_QUARTER - 1
    ).cast("int")
    counts = (
        when(col("step") == 0, col(name)).otherwise(0).alias(name)
        for name in ("hours", "complete_days")
    )
    all_quarters = (
        reported_quarters.withColumn("silent_after", gap_quarters)
        .withColumn("step", explode(sequence(lit(0), "silent_after")))
        .select(
            *MONITOR_KEY,
            add_months("quarter", col("step") * _MONTHS_PER_QUARTER).alias(
                "quarter_start"
            ),
            *counts
        )
    )
    completeness = col("complete_days") / date_diff(
        add_months("quarter_start", _MONTHS_PER_QUARTER), "quarter_start"
    )
    return all_quarters.withColumns(
        {"completeness": completeness, "sufficient": completeness >= min_completeness}
    )
