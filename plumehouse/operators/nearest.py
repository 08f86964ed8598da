"""Exact k-nearest-neighbour search on the globe, without a cross join.

Targets are indexed in a grid of cubes as wide as the search radius, and each query probes the cubes around it.
If any cube holds too many targets, the grid is subdivided level by level. At each level a query prunes the cubes that
cannot contain one of its nearest targets, so it joins against only a few small cubes even next to a dense cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    rank,
    sequence,
    sqrt,
    when,
)

from plumehouse.functions.geo import cartesian_km, chord_km, distance_km

QUERY = ("latitude", "longitude")
TARGET = ("target_latitude", "target_longitude")
TARGETS_PER_CUBE = 128

_AXES = ("_x", "_y", "_z")
_CUBE = ("_cube_x", "_cube_y", "_cube_z")
_BITS_PER_LEVEL = 2
_MAX_LEVEL = 14
_TOLERANCE_KM = 1e-9


def find_nearest_targets(
    queries: DataFrame,
    targets: DataFrame,
    radius_km: float,
    k: int = 1,
    per: Sequence[str] = (),
    targets_per_cube: int = TARGETS_PER_CUBE,
) -> DataFrame:
    """Pair each query position with its `k` nearest target positions within the radius. All ties are kept.

    `queries` holds distinct (latitude, longitude) and `targets` distinct (target_latitude, target_longitude);
    `targets` is read several times. `per` names optional grouping columns of `targets`; each group is searched
    separately. Returns both positions, the `per` columns and `distance_km`.
    """
    max_chord = chord_km(radius_km) + _TOLERANCE_KM
    targets = targets.select(*TARGET, *per).withColumns(
        dict(zip(_AXES, cartesian_km(*TARGET)))
    )
    frontier = queries.select(*QUERY).withColumns(
        dict(zip(_AXES, cartesian_km(*QUERY)))
    )
    for name, cube_index in _cube_at_level(0, max_chord).items():
        frontier = frontier.withColumn(
            name, explode(sequence(cube_index - 1, cube_index + 1))
        )

    join_keys = list(_CUBE)
    depth = _choose_index_level(targets, per, max_chord, targets_per_cube)
    for level in range(1, depth + 1):
        frontier = _prune_cubes(
            frontier.join(
                _group_cubes_by_parent(targets, per, max_chord, level), join_keys
            ),
            per,
            max_chord,
            k,
        )
        join_keys = [*_CUBE, *per]

    candidates = frontier.drop(*_AXES).join(
        targets.withColumns(_cube_at_level(depth, max_chord)), join_keys
    )
    return (
        candidates.withColumn("distance_km", distance_km(*map(col, (*QUERY, *TARGET))))
        .filter(col("distance_km") <= radius_km)
        .withColumn(
            "_rank",
            rank().over(Window.partitionBy(*QUERY, *per).orderBy("distance_km")),
        )
        .filter(col("_rank") <= k)
        .select(*QUERY, *TARGET, *per, "distance_km")
    )


def _cube_at_level(level: Column | int, max_chord: float) -> dict[str, Column]:
    """Return the cube coordinates of a row's point. Scaling by a power of two is exact, so the levels nest exactly."""
    divisions = F.pow(lit(2.0), lit(level) * _BITS_PER_LEVEL)
    return {
        cube: floor(col(axis) / max_chord * divisions)
        for cube, axis in zip(_CUBE, _AXES)
    }


def _choose_index_level(
    targets: DataFrame, per: Sequence[str], max_chord: float, targets_per_cube: int
) -> int:
    """Return the first level where no cube exceeds `targets_per_cube`, or else the deepest (sub-millimetre) level."""
    all_levels = targets.withColumn(
        "_level", explode(sequence(lit(0), lit(_MAX_LEVEL - 1)))
    )
    counts = (
        all_levels.withColumns(_cube_at_level(col("_level"), max_chord))
        .groupBy("_level", *_CUBE, *per)
        .count()
    )
    max_overfull_level = (
        counts.filter(col("count") > targets_per_cube).agg(F.max("_level")).first()[0]
    )
    return 0 if max_overfull_level is None else max_overfull_level + 1


def _group_cubes_by_parent(
    targets: DataFrame, per: Sequence[str], max_chord: float, level: int
) -> DataFrame:
    """Return the target count and bounding box of each non-empty cube at `level`, keyed by its parent cube."""
    children = {
        f"{name}_child": cube for name, cube in _cube_at_level(level, max_chord).items()
    }
    return (
        targets.withColumns({**_cube_at_level(level - 1, max_chord), **children})
        .groupBy(*_CUBE, *children, *per)
        .agg(
            count("*").alias("_targets"),
            *(F.min(axis).alias(f"{axis}_low") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_high") for axis in _AXES),
        )
    )


def _prune_cubes(
    boxes: DataFrame, per: Sequence[str], max_chord: float, k: int
) -> DataFrame:
    """Drop cubes that are outside a query's search radius or entirely farther away than `k` targets in other cubes."""
    below = [col(f"{axis}_low") - col(axis) for axis in _AXES]
    above = [col(axis) - col(f"{axis}_high") for axis in _AXES]
    min_distance = sqrt(
        sum(greatest(low, high, lit(0.0)) ** 2 for low, high in zip(below, above))
    )
    max_distance = sqrt(sum(least(low, high) ** 2 for low, high in zip(below, above)))
    query_window = Window.partitionBy(*QUERY, *per)
    kth_distance_bound = F.min(
        when(col("_targets_within") >= k, col("_farthest"))
    ).over(query_window)
    return (
        boxes.withColumns({"_nearest": min_distance, "_farthest": max_distance})
        .filter(col("_nearest") <= max_chord)
        .withColumn(
            "_targets_within", F.sum("_targets").over(query_window.orderBy("_farthest"))
        )
        .withColumn(
            "_bound", coalesce(kth_distance_bound + _TOLERANCE_KM, lit(max_chord))
        )
        .filter(col("_nearest") <= col("_bound"))
        .select(
            *QUERY, *_AXES, *per, *(col(f"{name}_child").alias(name) for name in _CUBE)
        )
    )
