"""Detect signs of instrument faults: stuck values, spikes, and disagreement with collocated instruments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    sign,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from plumehouse.functions.clock import HOURS_PER_DAY, gmt_month, hours_to_timestamp
from plumehouse.functions.values import let, median_of_sorted
from plumehouse.operators.joins import join_skew_aware
from plumehouse.operators.series import find_consecutive_runs
from plumehouse.plans.readings import (
    aggregate_monitor_days,
    aggregate_monitor_hours,
    explode_hours,
)
from plumehouse.schemas import MONITOR_KEY
from plumehouse.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745


def find_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours in which a monitor reports an identical value."""
    runs = find_consecutive_runs(
        aggregate_monitor_hours(readings),
        MONITOR_KEY,
        "hour",
        "extracted_year",
        constant=["hourly_value"],
        min_length=min_hours,
    )
    return runs.select(
        *MONITOR_KEY,
        hours_to_timestamp(col("first")).alias("first_hour"),
        hours_to_timestamp(col("last")).alias("last_hour"),
        col("length").cast("int").alias("hours"),
        col("hourly_value").alias("stuck_value"),
    )


def find_spikes(
    gases: DataFrame, threshold: float = 3.5, min_hours: int = 24
) -> DataFrame:
    """Find hourly values whose absolute modified z-score, per monitor and month, exceeds `threshold`.

    The score uses the median and the median absolute deviation, which are robust to the spikes themselves. A month
    has at most 744 hourly values, so both are computed exactly from arrays.
    """
    sorted_values = sort_array(array_compact(flatten("days.hourly_values")))
    monthly = (
        aggregate_monitor_days(gases)
        .groupBy(*MONITOR_KEY, gmt_month())
        .agg(collect_list(struct("date_gmt", "hourly_values")).alias("days"))
        .select(
            "*",
            inline(
                array(
                    let(
                        sorted_values, lambda values: _median_and_mad(values, min_hours)
                    )
                )
            ),
        )
    )
    z_score = try_divide(
        MAD_PER_SIGMA * (col("hourly_value") - col("month_median")), col("month_mad")
    )
    hourly = explode_hours(
        monthly.select(*MONITOR_KEY, "month_median", "month_mad", inline("days"))
    )
    return hourly.filter(F.abs(z_score) > threshold).select(
        *MONITOR_KEY,
        hours_to_timestamp(col("hour")).alias("hour_start"),
        "hourly_value",
        "month_median",
        "month_mad",
        z_score.alias("score"),
    )


def compute_peer_agreement(gases: DataFrame) -> DataFrame:
    """Compute each monitor's yearly agreement with the mean of the other instruments with the same site, gas and unit.

    To avoid a pairwise self-join, the peer sum is the hourly total minus the monitor's own value, so a test site with
    hundreds of instruments costs no more per row than any other. The largest-magnitude values are tracked separately
    from the sum of the rest, because an extreme outlier would cause catastrophic cancellation.
    """
    peer_day_keys = [*(name for name in MONITOR_KEY if name != "poc"), "date_gmt"]

    def agg_by_hour(name: str, template: str) -> Column:
        exprs = (
            template.format(value=f"hourly_values[{i}]", peak=f"peaks[{i}]")
            for i in range(HOURS_PER_DAY)
        )
        return expr(f"array({', '.join(exprs)}) AS {name}")

    daily = aggregate_monitor_days(gases)
    peer_stats = daily.groupBy(*peer_day_keys).agg(
        agg_by_hour("counts", "count({value})"),
        agg_by_hour("peaks", "max(abs({value}))"),
    )
    daily = materialize(
        join_skew_aware(
            daily, peer_stats.filter(array_max("counts") > 1), peer_day_keys
        )
    )
    sums = daily.groupBy(*peer_day_keys).agg(
        agg_by_hour("rests", "sum(IF(abs({value}) < {peak}, {value}, 0))"),
        agg_by_hour("peak_signs", "sum(IF(abs({value}) = {peak}, sign({value}), 0))"),
    )
    hourly = explode_hours(join_skew_aware(daily, sums, peer_day_keys))

    value = col("hourly_value").cast("double")
    hour = col("hour_of_day")
    peak, non_peak_sum, sign_sum = (
        col(name)[hour] for name in ("peaks", "rests", "peak_signs")
    )
    peer_count = col("counts")[hour] - 1
    peer_sum = when(
        F.abs(value) == peak, non_peak_sum + (sign_sum - sign(value)) * peak
    ).otherwise(non_peak_sum - value + sign_sum * peak)
    peer_mean = peer_sum / peer_count
    return (
        hourly.filter(peer_count > 0)
        .groupBy(*MONITOR_KEY, "extracted_year")
        .agg(
            count("*").cast("int").alias("paired_hours"),
            avg(value).alias("own_mean"),
            avg(peer_mean).alias("peer_mean"),
            sqrt(avg((value - peer_mean) * (value - peer_mean))).alias(
                "rms_difference"
            ),
        )
    )


def _median_and_mad(sorted_values: Column, min_hours: int) -> Column:
    """Return a struct of the median and median absolute deviation, or null with fewer than `min_hours` values."""

    def with_mad(median: Column) -> Column:
        deviations = sort_array(
            transform(sorted_values, lambda value: F.abs(value - median))
        )
        return struct(
            median.alias("month_median"),
            let(deviations, median_of_sorted).alias("month_mad"),
        )

    return when(
        size(sorted_values) >= min_hours, let(median_of_sorted(sorted_values), with_mad)
    )
