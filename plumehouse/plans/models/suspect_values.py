"""Score hourly gas values by how often values with similar features were flagged as suspect in earlier years.

Flagged values tend to be stuck values or spikes, so each value is binned by how many adjacent readings equal it and
by how far it deviates from them. A bin's score is its flag rate, smoothed towards the rate of its parent bin when it
has few examples. Training is a single aggregation that produces at most a few hundred counts, and is fully
deterministic.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    greatest,
    lead,
    least,
    lit,
    try_divide,
)

from plumehouse.functions.clock import hours_to_timestamp
from plumehouse.plans.readings import aggregate_monitor_days, explode_hours
from plumehouse.schemas import MONITOR_KEY, SUSPECT_FLAG

# Bin edges for each feature, ordered from the most informative feature to the least.
FEATURE_BIN_EDGES = {
    "equal_neighbours": (0.5, 1.5, 2.5, 3.5),
    "leap_in_steps": (0.5, 1, 2, 3, 4.5, 7, 12),
    "leap_in_levels": (0.1, 0.25, 0.5, 1, 2),
}

_NEIGHBOURS_EACH_SIDE = 3
_PRIOR_WEIGHT = 5


def score_values(gases: DataFrame, first_scored_year: int) -> DataFrame:
    """Train on the flags before `first_scored_year`, then give each remaining monitor-hour a score from 0 to 1."""
    is_scored = col("extracted_year") >= first_scored_year
    training = _build_hourly_features(gases.filter(~is_scored))
    bin_counts = (
        training.groupBy(*FEATURE_BIN_EDGES)
        .agg(count("*"), count_if("is_suspect"))
        .collect()
    )
    rates_sql = ", ".join(f"{rate!r}D" for rate in _compute_flag_rates(bin_counts))

    flat_index = lit(0)
    for feature, edges in FEATURE_BIN_EDGES.items():
        flat_index = flat_index * (len(edges) + 1) + col(feature)
    return _build_hourly_features(gases.filter(is_scored)).select(
        *MONITOR_KEY,
        hours_to_timestamp(col("hour")).alias("hour_start"),
        "hourly_value",
        "is_suspect",
        expr(f"array({rates_sql})")[flat_index].alias("score"),
    )


def _build_hourly_features(gases: DataFrame) -> DataFrame:
    """Build the label and binned features for each monitor-hour. Features are derived from measurements only."""
    flagged_hours = expr(
        f"bit_or(IF(qualifier = '{SUSPECT_FLAG}', shiftleft(1, hour_of_day), 0))"
    )
    daily = aggregate_monitor_days(gases, flagged_hours=flagged_hours).repartition(
        *MONITOR_KEY, "extracted_year"
    )
    time_window = Window.partitionBy(*MONITOR_KEY, "extracted_year").orderBy("hour")
    value = col("hourly_value").cast("double")
    offsets = [
        offset
        for offset in range(-_NEIGHBOURS_EACH_SIDE, _NEIGHBOURS_EACH_SIDE + 1)
        if offset
    ]
    neighbours = {
        offset: lead("hourly_value", offset).over(time_window).cast("double")
        for offset in offsets
    }
    hourly = explode_hours(daily).withColumns(
        {
            "is_suspect": getbit("flagged_hours", "hour_of_day") == 1,
            "equal_neighbours": sum(
                value.eqNullSafe(neighbour).cast("int")
                for neighbour in neighbours.values()
            ),
            "step": F.abs(value - neighbours[-1]),
            "lower": least(neighbours[-1], neighbours[1]),
            "upper": greatest(neighbours[-1], neighbours[1]),
        }
    )
    year_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spike_size = greatest(value - col("upper"), col("lower") - value)
    features = hourly.withColumn(
        "usual_step", avg("step").over(year_window)
    ).withColumns(
        {
            "leap_in_steps": try_divide(spike_size, col("usual_step")),
            "leap_in_levels": try_divide(
                spike_size, F.abs("upper") + col("usual_step")
            ),
        }
    )
    return features.withColumns(
        {
            feature: _bin_index(feature, edges)
            for feature, edges in FEATURE_BIN_EDGES.items()
        }
    )


def _bin_index(feature: str, edges: Sequence[float]) -> Column:
    """Return the number of bin edges the feature exceeds, or 0 if it is null."""
    return coalesce(sum((col(feature) > edge).cast("int") for edge in edges), lit(0))


def _compute_flag_rates(bin_counts: Sequence[Sequence[int]]) -> list[float]:
    """Compute the smoothed flag rate for every combination of bins, in lexicographic order."""
    total_counts = Counter()
    flagged_counts = Counter()
    for *bins, hours, suspect_hours in bin_counts:
        for depth in range(len(bins) + 1):
            total_counts[tuple(bins[:depth])] += hours
            flagged_counts[tuple(bins[:depth])] += suspect_hours

    def smoothed_rate(bins: tuple[int, ...]) -> float:
        prior = smoothed_rate(bins[:-1]) if bins else 0.5
        return (flagged_counts[bins] + _PRIOR_WEIGHT * prior) / (
            total_counts[bins] + _PRIOR_WEIGHT
        )

    return [
        smoothed_rate(bins)
        for bins in product(
            *(range(len(edges) + 1) for edges in FEATURE_BIN_EDGES.values())
        )
    ]
