"""Detect level shifts in an instrument's time series, e.g. after a recalibration, method change or relocation.

Daily means are asinh-transformed (a log-like scale), so shifts are multiplicative. Two anomaly series are derived:
one adjusted for the gas's monthly seasonal baseline, and one further adjusted for the same-day anomalies of the
nearest sites measuring that gas. A real air quality change appears only in the first, and a faulty neighbour only in
the second. A shift must appear in both, unless no neighbour data is available.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    crc32,
    exp,
    inline,
    lag,
    least,
    log,
    month,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from plumehouse.operators.joins import join_skew_aware
from plumehouse.plans.network.neighbours import (
    NEIGHBOUR_KEYS,
    find_nearest_sites_per_day,
)
from plumehouse.plans.readings import (
    count_site_coordinates,
    convert_to_base_units,
    resolve_site_positions,
)
from plumehouse.schemas import COORDINATE_COLUMNS, INSTRUMENT_KEY, SITE_KEY
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize

MIN_READINGS_PER_DAY = 12
NUM_NEIGHBOURS = 5
NEIGHBOUR_RADIUS_KM = 100

_GAS_DAY_KEYS = ("parameter_code", "date_gmt")
_SHIFT_COLUMNS = (
    "previous_date",
    "mean_before",
    "mean_after",
    "ratio",
    "score",
    "method_changed",
)
_COVERAGE_COLUMNS = ("neighbour_days_before", "neighbour_days_after", "confirmed")

# The transform is linear below this fraction of an instrument's mean level, so zero and negative means stay defined.
_LINEAR_SHARE = 0.1

# Effective sample size correction: with a lag-1 autocorrelation of about 0.5, this many days count as one observation.
_DAYS_PER_OBSERVATION = 3


def find_level_shifts(
    gases: DataFrame,
    conversions: DataFrame,
    window_days: int = 45,
    min_days: int = 6,
    min_score: float = 4,
    min_ratio: float = 1.15,
) -> DataFrame:
    """Return one row per instrument and level shift, where `shift_date` is the first day at the new level.

    For each day, the `window_days` reported days starting on it are compared with the `window_days` before it;
    `min_days` is enough at either end of the series. `ratio` is the factor between the two windows after adjusting for
    season and neighbours, and `score` is its t-statistic. A shift is a day whose score is a local maximum and that
    meets both thresholds. `mean_before` and `mean_after` are unadjusted means in base units, and `method_changed`
    indicates whether the method code changes within the windows.

    `neighbour_days_before` and `neighbour_days_after` count the days in each window that have neighbour data.
    If either is below `min_days`, the shift is tested against the seasonal baseline only and is not `confirmed`: it
    may be a real air quality change.
    """
    scans = (
        _aggregate_instrument_days(gases, conversions),
        resolve_site_positions(count_site_coordinates(gases)),
    )
    daily, sites = run_concurrently(
        gases.sparkSession, (partial(materialize, scan) for scan in scans)
    )

    # Each window partition has only one row per day for one instrument.
    time_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("date_gmt")
    frames = before, after = time_window.rowsBetween(
        -window_days, -1
    ), time_window.rowsBetween(0, window_days - 1)
    combined_frame = time_window.rowsBetween(-window_days, window_days - 1)

    def mean_difference(series: str) -> Column:
        return avg(series).over(after) - avg(series).over(before)

    def t_statistic(series: str) -> Column:
        variance = sum(
            try_divide(var_samp(series).over(frame), count(series).over(frame))
            for frame in frames
        )
        return mean_difference(series) / sqrt(_DAYS_PER_OBSERVATION * variance + 1e-9)

    days_compared = least(count("*").over(before), count("*").over(after))
    neighbour_day_counts = [count("against_neighbours").over(frame) for frame in frames]
    has_neighbours = least(*neighbour_day_counts) >= min_days

    def with_seasonal_fallback(statistic: Callable[[str], Column]) -> Column:
        return when(has_neighbours, statistic("against_neighbours")).otherwise(
            statistic("against_season")
        )

    window_stats = _with_anomalies(daily, sites).withColumns(
        {
            "previous_date": lag("date_gmt").over(time_window),
            "mean_before": avg("level").over(before),
            "mean_after": avg("level").over(after),
            "ratio": exp(with_seasonal_fallback(mean_difference)),
            "t_season": when(days_compared >= min_days, t_statistic("against_season")),
            "t_neighbours": with_seasonal_fallback(t_statistic),
            "method_changed": ~F.min("method")
            .over(combined_frame)
            .eqNullSafe(F.max("method").over(combined_frame)),
            **dict(zip(_COVERAGE_COLUMNS, (*neighbour_day_counts, has_neighbours))),
        }
    )
    score = when(
        col("t_season") * col("t_neighbours") > 0,
        least(F.abs("t_season"), F.abs("t_neighbours")),
    )
    return (
        window_stats.withColumn("score", score)
        .withColumn("is_peak", col("score") == F.max("score").over(combined_frame))
        .filter(
            col("is_peak")
            & (col("score") >= min_score)
            & (F.abs(log("ratio")) >= math.log(min_ratio))
        )
        .select(
            *INSTRUMENT_KEY,
            col("date_gmt").alias("shift_date"),
            *_SHIFT_COLUMNS,
            *_COVERAGE_COLUMNS
        )
    )


def _aggregate_instrument_days(gases: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute each instrument's daily mean `level` and its deviation from the instrument mean on the asinh scale."""
    daily = (
        convert_to_base_units(gases, conversions, *INSTRUMENT_KEY, "date_gmt")
        .groupBy(*INSTRUMENT_KEY, "date_gmt")
        .agg(
            count("*").alias("readings"),
            avg("base_value").alias("level"),
            F.max(crc32("method_code")).alias("method"),
        )
        .filter(col("readings") >= MIN_READINGS_PER_DAY)
    )
    window = Window.partitionBy(*INSTRUMENT_KEY)
    scaled = asinh(
        try_divide("level", _LINEAR_SHARE * avg(F.abs("level")).over(window))
    )
    return daily.withColumn("scaled", scaled).withColumn(
        "anomaly", col("scaled") - avg("scaled").over(window)
    )


def _with_anomalies(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the `against_season` and `against_neighbours` anomalies. The latter is null when no neighbour reports."""
    with_month = daily.withColumn("month", month("date_gmt"))
    seasonal_baseline = with_month.groupBy("parameter_code", "month").agg(
        avg("anomaly").alias("season")
    )
    adjusted = join_skew_aware(
        with_month, seasonal_baseline, ["parameter_code", "month"]
    )
    adjusted = adjusted.withColumn("against_season", col("anomaly") - col("season"))

    site_days = adjusted.groupBy(*SITE_KEY, *_GAS_DAY_KEYS).agg(avg("against_season"))
    active_sites = materialize(
        join_skew_aware(
            daily.select(*SITE_KEY, *_GAS_DAY_KEYS).distinct(), sites, SITE_KEY
        )
    )
    nearest_sites = find_nearest_sites_per_day(
        active_sites,
        active_sites,
        NEIGHBOUR_RADIUS_KM,
        NUM_NEIGHBOURS + 1,
        "date_gmt",
        per=["parameter_code"],
    )
    neighbours = F.filter(
        "nearest",
        lambda site: array(*(site[name] for name in NEIGHBOUR_KEYS))
        != array(*SITE_KEY),
    )
    regional = (
        join_skew_aware(
            active_sites, nearest_sites, [*COORDINATE_COLUMNS, *_GAS_DAY_KEYS]
        )
        .select(
            *SITE_KEY, *_GAS_DAY_KEYS, inline(F.slice(neighbours, 1, NUM_NEIGHBOURS))
        )
        .join(
            site_days.toDF(*NEIGHBOUR_KEYS, *_GAS_DAY_KEYS, "seen"),
            [*NEIGHBOUR_KEYS, *_GAS_DAY_KEYS],
        )
        .groupBy(*SITE_KEY, *_GAS_DAY_KEYS)
        # A mean over few neighbours is noisy, so shrink it towards zero with a pseudocount of 0.5.
        .agg((F.sum("seen") / (count("seen") + 0.5)).alias("regional"))
    )
    residual = col("against_season") - col("regional")
    return join_skew_aware(
        adjusted, regional, [*SITE_KEY, *_GAS_DAY_KEYS], "left"
    ).withColumn("against_neighbours", residual)
