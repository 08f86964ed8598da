"""Nearest-neighbour searches between sites. Positions shared by several sites are deduplicated before searching."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from plumehouse.functions.geo import cartesian_km, chord_km
from plumehouse.functions.values import all_present
from plumehouse.operators.components import with_components, with_node_ids
from plumehouse.operators.joins import join_skew_aware, union_all
from plumehouse.operators.nearest import TARGET, find_nearest_targets
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.readings import count_site_coordinates, resolve_site_positions
from plumehouse.schemas import COORDINATE_COLUMNS, GASES, MET, SITE_KEY
from plumehouse.sources.scratch import materialize

WEATHER_SITE_KEYS = tuple(f"weather_{name}" for name in SITE_KEY)
NEIGHBOUR_KEYS = tuple(f"neighbour_{name}" for name in SITE_KEY)

_DAYS_PER_MASK = 64
_SEARCH_EXPANSION_FACTOR = 6


def find_nearest_weather_sites(
    readings: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Match each gas site that has coordinates to the nearest weather site within `radius_km`, or to nulls if none.

    A site that reports its own weather data is matched to itself.
    """
    in_feed = {feed: col("feed") == feed for feed in (GASES, MET)}
    coordinate_counts = materialize(
        readings.filter(all_present(*SITE_KEY))
        .groupBy(*SITE_KEY, *COORDINATE_COLUMNS)
        .agg(
            count("*").alias("pair_rows"),
            *(bool_or(condition).alias(feed) for feed, condition in in_feed.items()),
        )
    )
    site_feeds = coordinate_counts.groupBy(*SITE_KEY).agg(
        *(bool_or(feed).alias(feed) for feed in in_feed)
    )
    sites = materialize(
        resolve_site_positions(coordinate_counts).join(site_feeds, list(SITE_KEY))
    )

    has_weather = col(MET)
    nearest = find_nearest_sites(
        sites.filter(~has_weather), sites.filter(has_weather), radius_km, 1
    )
    return join_skew_aware(
        sites.filter(GASES), nearest, COORDINATE_COLUMNS, "left"
    ).select(
        *SITE_KEY,
        *(
            when(has_weather, col(site_col))
            .otherwise(col(neighbour_col))
            .alias(weather_col)
            for site_col, neighbour_col, weather_col in zip(
                SITE_KEY, NEIGHBOUR_KEYS, WEATHER_SITE_KEYS
            )
        ),
        when(has_weather, 0.0).otherwise(col("distance_km")).alias("distance_km"),
    )


def find_nearest_other_sites(
    sites: DataFrame, radius_km: float, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Pair each site with up to `k` nearest other sites, identified by the `NEIGHBOUR_KEYS` columns.

    `sites` should be materialized and have coordinates. `per` lists additional columns of `sites` on which a site
    and its neighbours must match.
    """
    pairs = join_skew_aware(
        sites,
        find_nearest_sites(sites, sites, radius_km, k + 1, per),
        [*COORDINATE_COLUMNS, *per],
    )
    neighbours = pairs.filter(array(*SITE_KEY) != array(*NEIGHBOUR_KEYS))
    return top_n_per_group(
        neighbours, [*SITE_KEY, *per], ["distance_km", *NEIGHBOUR_KEYS], k
    ).select(*SITE_KEY, *per, *NEIGHBOUR_KEYS)


def group_sites_by_proximity(readings: DataFrame, link_km: float = 1) -> DataFrame:
    """Group sites into connected components, linking those within `link_km`. Add each group's lead site and size.

    Space is divided into cubic grid cells with a diagonal under `link_km`, so all sites in a cell are linked without
    pairwise comparison. Two cells are linked if any position in one is within `link_km` of its nearest in the other.
    """
    cell_size_km = 0.999 * chord_km(link_km) / math.sqrt(3)
    cell = array(
        *(floor(axis / cell_size_km) for axis in cartesian_km(*COORDINATE_COLUMNS))
    )
    sites = materialize(
        resolve_site_positions(count_site_coordinates(readings)).withColumn(
            "cube", cell
        )
    )
    cells = with_node_ids(sites.select("cube").distinct())
    positions = materialize(
        sites.select(*COORDINATE_COLUMNS, "cube")
        .distinct()
        .join(cells, "cube")
        .drop("cube")
    )

    links = find_nearest_targets(
        positions, positions.toDF(*TARGET, "other"), link_km, per=["other"]
    )
    members = sites.join(
        with_components(cells, links.join(positions, list(COORDINATE_COLUMNS))), "cube"
    )
    groups = members.groupBy("component").agg(
        F.min(struct(*SITE_KEY)).alias("lead"), count("*").alias("group_size")
    )
    lead_columns = (col("lead")[name].alias(f"lead_{name}") for name in SITE_KEY)
    return join_skew_aware(members, groups, ["component"]).select(
        *SITE_KEY, *lead_columns, "group_size"
    )


def find_nearest_sites(
    origins: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    k: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find the `k` nearest candidates for each origin position and `per` value, in the `NEIGHBOUR_KEYS` columns.

    Distance ties are broken by the smallest site key. Only the `k` smallest candidates at any one position can
    therefore be selected, so the rest are pruned early.
    """
    group_keys = [*COORDINATE_COLUMNS, *per]
    pruned_candidates = top_n_per_group(candidates, group_keys, SITE_KEY, k).select(
        *group_keys, *SITE_KEY
    )
    targets = candidates.select(*group_keys).distinct().toDF(*TARGET, *per)
    nearest = find_nearest_targets(
        origins.select(*COORDINATE_COLUMNS).distinct(), targets, radius_km, k, per
    )
    with_sites = nearest.join(
        pruned_candidates.toDF(*TARGET, *per, *NEIGHBOUR_KEYS), [*TARGET, *per]
    ).drop(*TARGET)
    return top_n_per_group(with_sites, group_keys, ["distance_km", *NEIGHBOUR_KEYS], k)


def find_nearest_sites_per_day(
    origins: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    k: int,
    date_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find the `k` nearest candidates for each origin position, matching on `date_col` and the `per` columns.

    Matches are returned in `nearest`, an array of structs of `distance_km` and the `NEIGHBOUR_KEYS` columns, sorted
    in that order. Days with no match are omitted.

    Positions are searched once for all days, with each site's days encoded as bitmasks. Only days on which too few of
    the closest positions report are searched again, with more positions each time, until the radius is exhausted.
    """
    block_keys = [*COORDINATE_COLUMNS, *per, "_block"]
    epoch_day = unix_date(date_col)
    block = floor(epoch_day / _DAYS_PER_MASK).alias("_block")
    mask = bit_or(_bit_mask(pmod(epoch_day, lit(_DAYS_PER_MASK))))

    def encode_day_masks(daily: DataFrame) -> DataFrame:
        return materialize(
            daily.groupBy(*COORDINATE_COLUMNS, *per, block).agg(mask.alias("_wanted"))
        )

    pruned_candidates = top_n_per_group(
        candidates, [*COORDINATE_COLUMNS, *per, date_col], SITE_KEY, k
    )
    candidate_masks = pruned_candidates.groupBy(
        *COORDINATE_COLUMNS, *SITE_KEY, *per, block
    ).agg(mask)
    candidate_masks = materialize(
        candidate_masks.toDF(*TARGET, *NEIGHBOUR_KEYS, *per, "_block", "_offered")
    )
    targets = materialize(candidate_masks.select(*TARGET).distinct())

    def has_day(day_mask: Column) -> Column:
        return day_mask.bitwiseAND(_bit_mask(col("_offset"))) != 0

    def search(origin_masks: DataFrame, max_positions: int) -> DataFrame:
        nearest = materialize(
            find_nearest_targets(
                origin_masks.select(*COORDINATE_COLUMNS).distinct(),
                targets,
                radius_km,
                max_positions,
            )
        )
        limit_flags = nearest.groupBy(*COORDINATE_COLUMNS).agg(
            (count("*") >= max_positions).alias("_has_more")
        )
        matches = (
            origin_masks.join(nearest.hint("merge"), list(COORDINATE_COLUMNS))
            .join(candidate_masks.hint("shuffle_hash"), [*TARGET, *per, "_block"])
            .filter("(_wanted & _offered) != 0")
            .select(
                *block_keys,
                struct(
                    struct("distance_km", *NEIGHBOUR_KEYS).alias("site"), "_offered"
                ).alias("_option"),
            )
            .repartition(*block_keys)
            .groupBy(*block_keys)
            .agg(sort_array(collect_list("_option")).alias("_options"))
        )
        daily = origin_masks.join(
            limit_flags.hint("merge"), list(COORDINATE_COLUMNS)
        ).join(matches.hint("merge"), block_keys, "left")
        daily = daily.withColumn(
            "_offset", explode(sequence(lit(0), lit(_DAYS_PER_MASK - 1)))
        )
        active_sites = F.filter(
            "_options", lambda candidate: has_day(candidate["_offered"])
        )
        date = date_from_unix_date(
            (col("_block") * _DAYS_PER_MASK + col("_offset")).cast("int")
        )
        return daily.filter(has_day(col("_wanted"))).select(
            *COORDINATE_COLUMNS,
            *per,
            date.alias(date_col),
            "_has_more",
            F.slice(active_sites, 1, k)["site"].alias("nearest"),
        )

    needs_wider_search = col("_has_more") & (zeroifnull(array_size("nearest")) < k)
    resolved, pending, max_positions = [], origins, k
    while not resolved or not pending.isEmpty():
        max_positions *= _SEARCH_EXPANSION_FACTOR
        results = materialize(search(encode_day_masks(pending), max_positions))
        resolved.append(
            results.filter(~needs_wider_search & (array_size("nearest") > 0))
        )
        pending = results.filter(needs_wider_search)
    return union_all(resolved).drop("_has_more").hint("merge")


def _bit_mask(offset: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), offset)
